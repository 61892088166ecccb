"""Ordered work that must not funnel every row into one task.

A window with no partition (a global row number) or a window partitioned by a
hot key puts an unbounded group into one task. These helpers do the same work
in bounded pieces:

* :func:`with_row_number` numbers rows 1..n in a total order. Rows are range
  partitioned and sorted by Spark, each partition is numbered locally, and
  only one count per partition (a table bounded by the partition count) is
  combined into offsets.
* :func:`block_width` and :func:`blocked` split an ordered sequence into
  blocks of about sqrt(n) positions, so a per-key running computation becomes
  a window over (key, block) plus a window over one summary row per block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.session import checkpoint_dir

_PART = "__part"
_POS = "__pos"


def with_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_no") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, computed without a global window.

    The sorted, locally numbered rows are checkpointed to the session's
    checkpoint folder so that the partition counts and the final numbering
    read the same partitions, whatever adaptive execution or a retried task
    would otherwise change.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the size of this table is bounded by the partition count.
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("__offset") + local + F.lit(1)).cast("long"))
        .drop(_PART, _POS, "__offset")
    )


def block_width(n: int) -> int:
    """Block length for a sequence of ``n`` positions: about sqrt(n), at least 1."""
    return max(1, math.isqrt(max(n, 0)) + 1)


def blocked(seq: str | Column, width: int) -> Column:
    """0-based block of a 1-based sequence number."""
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.floor((s - F.lit(1)) / F.lit(width)).cast("long")
