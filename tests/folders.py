"""Small data folders written by a test: the tables it names, all others empty."""

from __future__ import annotations

from waymark import schemas, tables

SCHEMAS = {
    "archive_registry": schemas.ARCHIVES,
    "place_observations": schemas.OBSERVATIONS,
    "takeout_files": schemas.TAKEOUT_FILES,
    "coordinate_entries": schemas.COORDINATE_ENTRIES,
    "published_places": schemas.GOLDEN,
    "manual_places": schemas.MANUAL_PLACES,
}


def write_folder(spark, folder, **rows) -> str:
    """Write a data folder with the given rows per table and return its path."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(tables.table_path(str(folder), name))
    return str(folder)
