"""Append-only staging of observations and of the coordinate lookup.

The history keeps exactly one row per (cid, type, archive_id): the first
record of its member. The records are dealt by archive, then reduced with
``min_by``. An archive is one file, so a place that is in every archive never
piles up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.columns import is_canonical_cid, null_if_nan

HISTORY_KEY = ("cid", "type", "archive_id")
HISTORY_COLUMNS = tuple(f.name for f in schemas.HISTORY.fields)


class LoadRejected(Exception):
    """A batch failed validation; nothing was written."""


def member_position(member: str | Column = "member") -> Column:
    """0-based position of a member in the requested order; unknown members come last."""
    m = F.col(member) if isinstance(member, str) else member
    expr = None
    for i, name in enumerate(schemas.REQUESTED_MEMBERS):
        expr = F.when(m == name, F.lit(i)) if expr is None else expr.when(m == name, F.lit(i))
    return expr.otherwise(F.lit(len(schemas.REQUESTED_MEMBERS)))


def normalize_missing(observations: DataFrame) -> DataFrame:
    """NaN coordinates become NULL; every other value and every row is kept."""
    return observations.withColumn("latitude", null_if_nan("latitude")).withColumn(
        "longitude", null_if_nan("longitude")
    )


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``key``: the values of the row that comes first by ``order``."""
    order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return rows.groupBy(*key).agg(F.min_by(F.struct(*values), order_key).alias("__first")).select(
        *key, *[F.col(f"__first.{v}").alias(v) for v in values]
    )


def by_archive(rows: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The columns that staging needs, with the records of an archive in one partition.

    Few records share a history key, so combining them before the shuffle
    would sort the whole log, and spill, to save next to nothing.
    """
    return rows.select(*HISTORY_KEY, *carried, "member_pos", "ordinal").repartition("archive_id")


def dedupe_observations(observations: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """The staged history of a batch: first record per (cid, type, archive_id).

    "First" is the lowest member position, then the lowest ordinal, so exact
    re-extracted copies collapse and later repeats of a key in a member are
    skipped. NaN coordinates are stored as NULL. ``values`` limits the carried
    value columns to those a consumer needs, so the scan can skip the others.
    """
    rows = normalize_missing(observations) if values is None or {"latitude", "longitude"} & set(values) else observations
    if "member_pos" not in rows.columns:
        rows = rows.withColumn("member_pos", member_position("member"))
    carried = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY and (values is None or c in values)]
    if not carried:
        staged = rows.select(*HISTORY_KEY).distinct()
    else:
        staged = first_per_key(by_archive(rows, carried), HISTORY_KEY, ["member_pos", "ordinal"], carried)
    return staged.select(*[c for c in HISTORY_COLUMNS if c in HISTORY_KEY or c in carried])


def repair_keys(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staged history with damaged place keys repaired, and the records whose key cannot be.

    A further URL parameter that stuck to a key is cut off (``12&hl`` becomes
    ``12``). Rows that then share a key are staged like any others: the first
    record stays. ``old_cid`` is the key before the repair.
    """
    cut = F.split_part("cid", F.lit("&"), F.lit(1))
    repaired = F.when(is_canonical_cid("cid"), F.col("cid")).when(is_canonical_cid(cut), cut)
    rows = normalize_missing(observations).withColumn("old_cid", F.col("cid")).withColumn("cid", repaired)
    values = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY] + ["old_cid"]
    sound = rows.where(F.col("cid").isNotNull())
    dealt = by_archive(sound.withColumn("member_pos", member_position("member")), values)
    staged = first_per_key(dealt, HISTORY_KEY, ["member_pos", "ordinal"], values)
    hopeless = rows.where(F.col("cid").isNull()).withColumn("cid", F.col("old_cid")).select(*observations.columns).distinct()
    return staged.select(*HISTORY_COLUMNS, "old_cid"), hopeless


def of_archives(history: DataFrame, batch: DataFrame) -> DataFrame:
    """The history rows of the archives that a batch holds.

    The ids of a batch's archives are few, so they go to where the history
    lies, and no row of another archive is shuffled.
    """
    ids = batch.select(F.col("archive_id").alias("__archive")).distinct()
    return history.join(F.broadcast(ids), F.col("archive_id").eqNullSafe(F.col("__archive")), "left_semi")


def of_places(history: DataFrame, batch: DataFrame) -> DataFrame:
    """The history rows of the places that a batch holds, however they are stored.

    Only hashes of the batch's keys travel. Should two keys ever share one,
    a further place comes along whole, which changes nothing for the others.
    """
    keys = batch.where(F.col("cid").isNotNull()).select(F.xxhash64("cid").alias("__place")).distinct()
    return history.join(F.broadcast(keys), F.xxhash64("cid") == F.col("__place"), "left_semi")


def rows_to_append(history: DataFrame | None, observations: DataFrame) -> DataFrame:
    """History rows a batch adds: its first row per key, minus keys already stored."""
    staged = dedupe_observations(observations)
    if history is None:
        return staged
    return staged.join(history.select(*HISTORY_KEY), list(HISTORY_KEY), "left_anti")


def stage_places(observations: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The history after appending a batch: stored rows plus the new keys' first rows."""
    new_rows = rows_to_append(history, observations)
    if history is None:
        return new_rows
    return history.select(*HISTORY_COLUMNS).unionByName(new_rows)


def load_counts(observations: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Per (archive_id, member): records offered, inserted as new keys, and skipped.

    A record is inserted when it is the first of its (cid, type, archive_id)
    and that key is not stored yet; every other record is skipped.
    """
    offered = observations.groupBy("archive_id", "member").agg(F.count(F.lit(1)).alias("offered"))
    keyed = observations.select("archive_id", "member", "cid", "type").distinct()
    if history is not None:
        keyed = keyed.join(history.select(*HISTORY_KEY), list(HISTORY_KEY), "left_anti")
    inserted = keyed.groupBy("archive_id", "member").agg(F.count(F.lit(1)).alias("inserted"))
    return (
        offered.join(inserted, ["archive_id", "member"], "left")
        .select(
            "archive_id",
            "member",
            "offered",
            F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        )
        .withColumn("skipped", F.col("offered") - F.col("inserted"))
    )


def first_lookup_entries(entries: DataFrame) -> DataFrame:
    """The lookup as promotion sees it: per cid, the entry with the smallest entry_id."""
    return first_per_key(entries, ["cid"], ["entry_id"], ["latitude", "longitude", "entry_id"])


def load_coordinates(entries: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Rows a load of hand-entered entries adds to the lookup, with per-cid counts.

    Per cid the entry with the smallest entry_id is kept; later entries are
    skipped, and so are cids the lookup already holds. Values are kept as
    entered: the stored axes stay swapped.
    """
    kept = first_lookup_entries(entries)
    counts = entries.groupBy("cid").agg(F.count(F.lit(1)).alias("__n"))
    out = kept.join(counts, "cid").select(
        "cid",
        "latitude",
        "longitude",
        "entry_id",
        F.lit(1).cast("long").alias("inserted"),
        (F.col("__n") - 1).alias("skipped"),
    )
    if lookup is not None:
        out = out.join(lookup.select("cid"), "cid", "left_anti")
    return out


def check_lookup_entries(entries: DataFrame) -> None:
    """Fail the whole load when any entry lacks a coordinate."""
    bad = entries.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select("cid").limit(5).collect()
    if bad:
        raise LoadRejected(f"lookup entries without a coordinate, e.g. cid {[r.cid for r in bad]}")
