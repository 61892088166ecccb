"""Repair of the hand-entered lookup, whose entries mostly hold their axes the wrong way round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.operators.nearest import closest_places
from waymark.operators.staging import first_per_key
from waymark.operators.survivorship import best_coords_per_place


def _possible(latitude: str, longitude: str) -> Column:
    """Whether two columns can be read as a latitude and a longitude; false for NULL and NaN."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def repair_lookup(entries: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lookup with all axes as labelled, one row per place, and the entries that cannot be read either way.

    The first usable entry of a place counts. Where only one reading of it is
    possible, that holds. Where both are, the one closer to any position that
    the history knows holds; if neither is, the swapped one, as most entries are.
    ``was_swapped`` tells which it was.
    """
    swapped, straight = _possible("longitude", "latitude"), _possible("latitude", "longitude")
    first = first_per_key(entries.where(swapped | straight), ["cid"], ["entry_id"], ["latitude", "longitude", "entry_id"])
    unsure = first.where(swapped & straight).select("cid", F.explode(F.array(F.lit(True), F.lit(False))).alias("swap"), "latitude", "longitude")
    readings = unsure.select(
        F.lit(None).cast("string").alias("cid"),  # any place may be near, also the same one
        F.col("cid").alias("entry"),
        "swap",
        F.when(F.col("swap"), F.col("longitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(F.col("swap"), F.col("latitude")).otherwise(F.col("longitude")).alias("longitude"),
    )
    known = best_coords_per_place(history).withColumn("name", F.lit(None).cast("string"))
    closer = closest_places(readings, known).groupBy(F.col("entry").alias("cid")).agg(
        F.min_by("swap", F.struct("distance_m", (~F.col("swap")).alias("straight"))).alias("closer")
    )
    was_swapped = F.when(~straight, F.lit(True)).when(~swapped, F.lit(False)).otherwise(F.coalesce("closer", F.lit(True)))
    read = first.join(closer, "cid", "left").withColumn("was_swapped", was_swapped)
    repaired = read.select(
        "cid",
        F.when(F.col("was_swapped"), F.col("longitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(F.col("was_swapped"), F.col("latitude")).otherwise(F.col("longitude")).alias("longitude"),
        "entry_id",
        "was_swapped",
    )
    return repaired, entries.where(~(swapped | straight))
