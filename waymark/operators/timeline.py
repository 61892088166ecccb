"""Every version of each place's promoted record, with the time span in which it held.

Only a snapshot that holds a place can change its record, so the job works on
one row per place and snapshot time. Times are cut into blocks; windows run
inside (place, block), and one summary row per block carries on what the next
blocks need: the last full position, the last record, and the next change. A
place that is in every snapshot is spread over all blocks. Blocks are long, so
that most places have few summary rows beside their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.columns import both_present, priority_rank
from waymark.functions.ordering import block_width, blocked, with_row_number
from waymark.operators.survivorship import coordinate_fallback
from waymark.session import checkpoint_dir

VALUES = ("type", "name", "latitude", "longitude")

#: Snapshot times in a block at least, and so the rows of a place that a window may have to sort.
BLOCK_TIMES = 500_000


def _carried(rows: DataFrame, summary: DataFrame, name: str, forward: bool = True) -> DataFrame:
    """Adds ``name``: its last value in the earlier blocks of the place, or with ``forward=False`` the first in later ones."""
    if forward:
        others = Window.partitionBy("cid").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        value = F.last(name, ignorenulls=True).over(others)
    else:
        others = Window.partitionBy("cid").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
        value = F.first(name, ignorenulls=True).over(others)
    return rows.join(summary.withColumn(name, value), ["cid", "block"])


def _block_of(moments: DataFrame, block_times: int) -> Callable[[str], Column]:
    """A function for the block of a column of snapshot times; only the first time of each block reaches the driver."""
    times = with_row_number(moments.where(F.col("created_at").isNotNull()).select("created_at").distinct(), ["created_at"], "tseq")
    width = max(block_times, block_width(times.count()))
    blocks = times.groupBy(blocked("tseq", width).alias("block")).agg(F.min("created_at").alias("start"))
    starts = np.sort(np.array([r.start for r in blocks.select("start").collect()], dtype=np.int64))

    @F.pandas_udf("long")
    def block(created_at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, created_at.to_numpy(dtype=np.int64), side="right") - 1)

    return block


def _records(history: DataFrame, entries: DataFrame, priority: Sequence[str], lookup_swapped: bool, block_of: Callable[[str], Column]) -> DataFrame:
    """The promoted record (NULL while unlocated) of every place after each snapshot time that holds it."""
    rank = F.struct(priority_rank("type", priority).alias("p"), (-F.col("archive_id")).alias("a"), F.col("type").alias("y"))
    newest = F.struct((-F.col("archive_id")).alias("a"), F.col("type").alias("y"), "latitude", "longitude")
    steps = (
        history.where(F.col("created_at").isNotNull())
        .withColumn("block", block_of("created_at"))
        .repartition("cid", "block")  # serves the windows below as well
        .groupBy("cid", "block", "created_at")
        .agg(
            F.min_by(F.struct("type", "name"), rank).alias("best"),
            F.min(newest).alias("any"),
            F.min(F.when(both_present(), newest)).alias("full"),
        )
    )
    so_far = Window.partitionBy("cid", "block").orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("full_here", F.last("full", ignorenulls=True).over(so_far)).checkpoint()
    last = steps.groupBy("cid", "block").agg(F.max_by("full_here", "created_at").alias("full_before"))
    position = F.coalesce("full_here", "full_before", "any")
    merged = _carried(steps, last, "full_before").select(
        "cid", "block", "created_at", "best.type", "best.name", position["latitude"].alias("latitude"), position["longitude"].alias("longitude")
    )
    filled = coordinate_fallback(merged, entries, lookup_swapped)
    return filled.select("cid", "block", "created_at", F.when(both_present(), F.struct(*VALUES)).alias("record"))


def golden_timeline(
    history: DataFrame,
    entries: DataFrame,
    priority: Sequence[str] = schemas.DEFAULT_PRIORITY,
    lookup_swapped: bool = True,
    moments: DataFrame | None = None,
    block_times: int = BLOCK_TIMES,
) -> DataFrame:
    """One row per place and longest span of time in which promotion gives it the same record.

    ``valid_from`` is the snapshot time from which the record holds and
    ``valid_to`` the one from which it no longer does, NULL if it still holds.
    The rows in force at a moment are what promotion makes of the snapshots
    taken up to then, with the whole lookup. Spans in which a place has no
    position have no row, and a record that comes back has a new one.

    ``moments`` may name any table with the ``created_at`` of every row of the
    history, so that listing them need not build the history.
    """
    checkpoint_dir(history.sparkSession)
    here = Window.partitionBy("cid", "block").orderBy("created_at")
    # A struct around the record tells an unlocated place from none before.
    block_of = _block_of(history if moments is None else moments, block_times)
    held = _records(history, entries, priority, lookup_swapped, block_of).withColumn("now", F.struct("record"))
    held = held.withColumn("before_here", F.lag("now").over(here)).checkpoint()
    last = held.groupBy("cid", "block").agg(F.max_by("now", "created_at").alias("before"))
    before = F.coalesce("before_here", "before")["record"]
    changes = _carried(held, last, "before").where(~F.col("record").eqNullSafe(before)).select("cid", "block", "created_at", "record")
    changes = changes.withColumn("next_here", F.lead("created_at").over(here)).checkpoint()
    first = changes.groupBy("cid", "block").agg(F.min("created_at").alias("next"))
    return (
        _carried(changes, first, "next", forward=False)
        .where(F.col("record").isNotNull())
        .select("cid", F.col("created_at").alias("valid_from"), F.coalesce("next_here", "next").alias("valid_to"), "record.*")
    )
