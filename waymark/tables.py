"""Readers for the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader selects the declared columns only, so the scan reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark import schemas

TABLE_COLUMNS = {
    "archive_registry": [f.name for f in schemas.ARCHIVES.fields],
    "place_observations": [f.name for f in schemas.OBSERVATIONS.fields],
    "takeout_files": [f.name for f in schemas.TAKEOUT_FILES.fields],
    "coordinate_entries": [f.name for f in schemas.COORDINATE_ENTRIES.fields],
    "published_places": [f.name for f in schemas.GOLDEN.fields],
    "manual_places": [f.name for f in schemas.MANUAL_PLACES.fields],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared columns."""
    return spark.read.parquet(table_path(folder, name)).select(*TABLE_COLUMNS[name])


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "place_observations")


def archive_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_registry")


def takeout_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "takeout_files")


def coordinate_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coordinate_entries")


def published_places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_places")


def manual_places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manual_places")


def takeout_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files dropped in a folder, shaped like the ``takeout_files`` table."""
    from pyspark.sql import functions as F

    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            "path",
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("size_bytes"),
            "content",
        )
    )
