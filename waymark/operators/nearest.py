"""The closest of many places on the globe, found without comparing all with all.

Positions become points of a cube around the globe, so that poles and the
180th meridian are places like any other. The cube is cut into cells, each
into 4 x 4 x 4 smaller ones, and so on. The search goes from large cells to
small ones and works on pairs of cells, one holding places to find a neighbour
for and one holding possible neighbours. A pair is dropped as soon as another
cell is certain to hold a closer neighbour. What is left at the smallest cells
is compared place by place.

A cell counts once however many places it holds, so a crowded city costs no
more pairs than its area, and a position shared by very many places is one
possible neighbour.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark import schemas
from waymark.session import checkpoint_dir

EARTH_RADIUS_M = 6371000.0
#: Times the cube is cut, each time into 4 parts an axis; the last cells are about 12 m wide.
CUTS = 10

_AXES = ("x", "y", "z")


def has_real_position(latitude: str | Column = "latitude", longitude: str | Column = "longitude") -> Column:
    """Whether a position is possible: within the degree ranges, no NaN, and not the (0, 0) of a missing one."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    # NaN is greater than any number.
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres, as exact for close places as for opposite ones."""
    across = F.radians(lon_b - lon_a) / 2
    level = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))

    def squared_half_chord(latitudes: Column, turn: Column) -> Column:
        return F.pow(F.sin(F.radians(latitudes) / 2), F.lit(2)) + level * F.pow(turn, F.lit(2))

    to_place, to_its_opposite = squared_half_chord(lat_b - lat_a, F.sin(across)), squared_half_chord(lat_b + lat_a, F.cos(across))
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(to_place), F.sqrt(to_its_opposite))


def _placed(places: DataFrame) -> DataFrame:
    """Places with a real position, written in one way (``lat``, ``lon``), and their smallest cell ``x``, ``y``, ``z``."""
    lon = F.when(F.abs("latitude") == 90, F.lit(0.0)).when(F.col("longitude") == -180, F.lit(180.0)).otherwise(F.col("longitude"))
    lat, lon_rad = F.radians("lat"), F.radians("lon")
    point = {"x": F.cos(lat) * F.cos(lon_rad), "y": F.cos(lat) * F.sin(lon_rad), "z": F.sin(lat)}
    cells = 4**CUTS
    cell = {a: F.least(F.floor((v + 1) / 2 * cells), F.lit(cells - 1)).cast("bigint") for a, v in point.items()}
    return places.where(has_real_position()).withColumn("lat", F.col("latitude") + F.lit(0.0)).withColumn("lon", lon + F.lit(0.0)).withColumns(cell)


def _cell(level: int) -> list[Column]:
    return [F.shiftright(a, 2 * (CUTS - level)).alias(a) for a in _AXES]


def _within(pairs: DataFrame, seekers: DataFrame, targets: DataFrame, level: int) -> DataFrame:
    """Pairs of cells one cut smaller. Distances are squares in units of the cell's width, and so exact."""
    parts = seekers.select(*_cell(level)).distinct()
    held = targets.groupBy(*_cell(level)).agg(F.when(F.min("low") < F.max("high"), F.lit(2)).otherwise(F.lit(1)).alias("held"))
    parts = parts.select(*[F.col(a).alias(f"s{a}") for a in _AXES], *[F.shiftright(a, 2).alias(f"from_s{a}") for a in _AXES])
    held = held.select("held", *[F.col(a).alias(f"t{a}") for a in _AXES], *[F.shiftright(a, 2).alias(f"from_t{a}") for a in _AXES])
    smaller = pairs.join(parts, [f"from_s{a}" for a in _AXES]).join(held, [f"from_t{a}" for a in _AXES])
    apart = [F.abs(F.col(f"s{a}") - F.col(f"t{a}")) for a in _AXES]
    nearest = functools.reduce(Column.__add__, [F.pow(F.greatest(d - 1, F.lit(0)), F.lit(2)) for d in apart])
    farthest = functools.reduce(Column.__add__, [F.pow(d + 1, F.lit(2)) for d in apart])
    smaller = smaller.select(
        *[f"s{a}" for a in _AXES], *[f"t{a}" for a in _AXES], "held", nearest.alias("nearest"), farthest.alias("farthest"), (F.col("bound") * 16).alias("bound")
    ).where(F.col("nearest") <= F.col("bound"))
    # Within the distance by which two different places are certain, at least one is not the seeker itself.
    cell = Window.partitionBy(*[f"s{a}" for a in _AXES])
    certain = F.sum("held").over(cell.orderBy("farthest", *[f"t{a}" for a in _AXES]).rowsBetween(Window.unboundedPreceding, 0))
    bound = F.least("bound", F.min(F.when(F.col("certain") >= 2, F.col("farthest"))).over(cell))
    bounded = smaller.withColumn("certain", certain).withColumn("bound", bound).where(F.col("nearest") <= F.col("bound"))
    return bounded.select(*[F.col(f"s{a}").alias(f"from_s{a}") for a in _AXES], *[F.col(f"t{a}").alias(f"from_t{a}") for a in _AXES], "bound")


def _spots(targets: DataFrame) -> DataFrame:
    """One row per position: the place with the smallest cid there, and the one with the next."""
    place = F.struct("cid", "name")
    spots = targets.groupBy("lat", "lon", *_AXES).agg(F.min(place).alias("first"), F.min("cid").alias("low"), F.max("cid").alias("high"))
    crowded = spots.where(F.col("low") < F.col("high")).select("lat", "lon", "low")
    others = targets.join(crowded, ["lat", "lon"]).where(F.col("cid") > F.col("low")).groupBy("lat", "lon").agg(F.min(place).alias("second"))
    return spots.join(others, ["lat", "lon"], "left")


def closest_places(seekers: DataFrame, targets: DataFrame) -> DataFrame:
    """For every place of ``seekers`` the closest place of ``targets`` that has another cid.

    Both have ``cid``, ``name``, ``latitude`` and ``longitude``; places without
    a real position take no part. Returns the columns of ``seekers`` with
    ``closest_cid``, ``closest_name`` and ``distance_m``; of equally distant
    places the one with the smallest cid. Without any other place to go to, a
    seeker has no row. Equal rows of ``seekers`` give one row; a seeker with a
    null cid may meet any place, and targets without a cid are passed over.
    """
    spark = seekers.sparkSession
    checkpoint_dir(spark)
    seeking = _placed(seekers).checkpoint()
    spots = _spots(_placed(targets.where(F.col("cid").isNotNull()).select("cid", "name", "latitude", "longitude"))).checkpoint()
    # All are in the one uncut cell, none farther apart than its corners.
    pairs = spark.range(1).select(*[F.lit(0).cast("bigint").alias(f"from_{side}{a}") for side in "st" for a in _AXES], F.lit(3.0).alias("bound"))
    for level in range(1, CUTS + 1):
        pairs = _within(pairs, seeking, spots, level)
        if level % 5 == 0:
            pairs = pairs.checkpoint()
    left = seeking.select(F.struct(*seekers.columns).alias("seeker"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), *[F.col(a).alias(f"from_s{a}") for a in _AXES])
    right = spots.select("lat", "lon", "first", "second", *[F.col(a).alias(f"from_t{a}") for a in _AXES])
    met = pairs.join(left, [f"from_s{a}" for a in _AXES]).join(right, [f"from_t{a}" for a in _AXES])
    place = F.when(F.col("first.cid").eqNullSafe(F.col("seeker.cid")), F.col("second")).otherwise(F.col("first"))
    away = distance_m(F.col("lat_a"), F.col("lon_a"), F.col("lat"), F.col("lon"))
    best = (
        met.select("seeker", F.struct(away.alias("distance_m"), place.alias("place")).alias("found"))
        .where(F.col("found.place").isNotNull())
        .groupBy("seeker")
        .agg(F.min("found").alias("found"))
    )
    return best.select(
        "seeker.*", F.col("found.place.cid").alias("closest_cid"), F.col("found.place.name").alias("closest_name"), "found.distance_m"
    )


def nearest_favourite(golden: DataFrame) -> DataFrame:
    """For every wishlist place of a golden table the closest favourite under another key, with the distance in metres."""
    columns = ("cid", "name", "latitude", "longitude")
    wishes = golden.where(F.col("type") == schemas.WISHLIST).select(*columns)
    favourites = golden.where(F.col("type") == schemas.FAVOURITE).select(*columns)
    return closest_places(wishes, favourites).select(
        "cid", "name", F.col("closest_cid").alias("favourite_cid"), F.col("closest_name").alias("favourite_name"), "distance_m"
    )
