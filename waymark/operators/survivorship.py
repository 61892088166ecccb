"""Golden-record survivorship: the best list, name and position per place.

Two rankings run over the staged history, both per cid:

* the *type row* -- newest snapshot first, list priority only breaking ties
  in time, then archive_id descending, then type ascending; it supplies the
  list and the name;
* the *position row* -- rows with both coordinates first, then newest, then
  archive_id descending, then type ascending; it supplies the position.

Both are written as ``min_by`` over a struct sort key inside one
``groupBy('cid')``: one shuffle, partial aggregation before it, so the hot
place that holds a large share of all rows is reduced on the map side instead
of landing whole in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.columns import both_present, priority_rank
from waymark.operators.staging import first_lookup_entries

CANDIDATE_COLUMNS = ("cid", "type", "name", "latitude", "longitude")


def type_sort_key(priority: Sequence[str] = schemas.DEFAULT_PRIORITY) -> Column:
    return F.struct(
        (-F.col("created_at")).alias("t"),
        priority_rank("type", priority).alias("p"),
        (-F.col("archive_id")).alias("a"),
        F.col("type").alias("y"),
    )


def coords_sort_key() -> Column:
    return F.struct(
        F.when(both_present(), F.lit(0)).otherwise(F.lit(1)).alias("i"),
        (-F.col("created_at")).alias("t"),
        (-F.col("archive_id")).alias("a"),
        F.col("type").alias("y"),
    )


def _type_row() -> Column:
    return F.struct("type", "name", "created_at", "archive_id")


def _coords_row() -> Column:
    return F.struct("type", "latitude", "longitude", "created_at", "archive_id")


def best_type_per_place(history: DataFrame, priority: Sequence[str] = schemas.DEFAULT_PRIORITY) -> DataFrame:
    """Per cid, the newest row, list priority breaking ties in time."""
    return history.groupBy("cid").agg(F.min_by(_type_row(), type_sort_key(priority)).alias("b")).select(
        "cid", "b.type", "b.name", "b.created_at", "b.archive_id"
    )


def best_coords_per_place(history: DataFrame) -> DataFrame:
    """Per cid, the newest row with both coordinates, else the newest of any kind."""
    return history.groupBy("cid").agg(F.min_by(_coords_row(), coords_sort_key()).alias("b")).select(
        "cid", "b.type", "b.latitude", "b.longitude", "b.created_at", "b.archive_id"
    )


def merge_type_and_coords(
    history: DataFrame, priority: Sequence[str] = schemas.DEFAULT_PRIORITY, with_source: bool = False
) -> DataFrame:
    """Per cid, list and name from the type row and position from the position row.

    Both rows are picked in one aggregation; they may come from different
    lists and archives. The position may be NULL or half present. What is
    needed of a row stands behind its sort key, so nothing is shuffled twice.
    ``with_source`` adds ``from_history``: whether the position row has both
    coordinates.
    """
    merged = history.groupBy("cid").agg(
        F.min(F.struct(type_sort_key(priority).alias("key"), "name")).alias("t"),
        F.min(F.struct(coords_sort_key().alias("key"), "latitude", "longitude")).alias("c"),
    )
    extra = [both_present("c.latitude", "c.longitude").alias("from_history")] if with_source else []
    return merged.select(
        "cid",
        F.col("t.key.y").alias("type"),
        F.col("t.name").alias("name"),
        F.col("c.latitude").alias("latitude"),
        F.col("c.longitude").alias("longitude"),
        *extra,
    )


def coordinate_fallback(merged: DataFrame, entries: DataFrame, lookup_swapped: bool = True) -> DataFrame:
    """Fill each missing axis from the lookup, which never overrides an extracted value.

    The lookup's first entry per cid is used. Its columns hold swapped axes
    (``lookup_swapped``, the default): latitude falls back to the lookup's
    longitude column and longitude to its latitude column. Each axis falls
    back on its own, and zero is a value. Spark picks a broadcast join when
    the lookup's estimated size is below the broadcast threshold, and a
    co-partitioned sort-merge join on cid otherwise.
    """
    lookup = first_lookup_entries(entries).select(
        "cid", F.col("latitude").alias("__l_lat"), F.col("longitude").alias("__l_lon")
    )
    lat_source, lon_source = ("__l_lon", "__l_lat") if lookup_swapped else ("__l_lat", "__l_lon")
    return (
        merged.join(lookup, "cid", "left")
        .withColumn("latitude", F.coalesce("latitude", lat_source))
        .withColumn("longitude", F.coalesce("longitude", lon_source))
        .drop("__l_lat", "__l_lon")
    )


def promote(
    history: DataFrame,
    entries: DataFrame,
    priority: Sequence[str] = schemas.DEFAULT_PRIORITY,
    lookup_swapped: bool = True,
    located_only: bool = True,
) -> DataFrame:
    """Golden-record candidates: one row per place with a position.

    Names may be NULL; :func:`waymark.operators.golden.upsert` decides what
    happens to such candidates.
    """
    filled = coordinate_fallback(merge_type_and_coords(history, priority), entries, lookup_swapped)
    if located_only:
        filled = filled.where(both_present())
    return filled.select(*CANDIDATE_COLUMNS)


def promote_with_source(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Every place with its filled position and ``from_history``: whether the history alone located it."""
    return coordinate_fallback(merge_type_and_coords(history, with_source=True), entries)


def promotion_rejects(candidates: DataFrame) -> DataFrame:
    """Candidates the golden table cannot accept: the winning row has no name."""
    return candidates.where(F.col("name").isNull()).select(
        "cid", "type", "latitude", "longitude", F.lit("name_null").alias("reason")
    )


def as_of(history: DataFrame, moment_ms: int) -> DataFrame:
    """The history as it stood at a past moment: snapshots taken up to then."""
    return history.where(F.col("created_at") <= F.lit(moment_ms))
