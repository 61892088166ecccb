"""Place observations from archive members, and the checks that gate them.

Everything here starts from the records table of :func:`read_records`: every
record of every requested member of every archive file, read and parsed once.
Checks, counts, observations and the records that extraction refuses are all
taken from it. A file that fails any check contributes no observation at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.columns import (
    cid_from_hex,
    cid_from_url,
    classify_list,
    is_cid_url,
    is_hex_row,
    snapshot_time,
)
from waymark.session import checkpoint_dir
from waymark.sources.members import scan_members

OBSERVATION_COLUMNS = (
    "path",
    "hash",
    "member",
    "member_pos",
    "ordinal",
    "cid",
    "type",
    "name",
    "latitude",
    "longitude",
)

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_record(feature: Column) -> Column:
    """A GeoJSON feature as a record: latitude is coordinates[1]."""
    url, coordinates = feature["properties"]["google_maps_url"], feature["geometry"]["coordinates"]
    valid = is_cid_url(url)
    return F.struct(
        url.alias("url"),
        feature["properties"]["location"]["name"].alias("name"),
        F.get(coordinates, 1).try_cast("double").alias("latitude"),
        F.get(coordinates, 0).try_cast("double").alias("longitude"),
        valid.alias("valid"),
        F.when(valid, cid_from_url(url)).alias("cid"),
        (valid & coordinates.isNull()).alias("broken"),
    )


def _csv_record(row: Column) -> Column:
    """A CSV row as a record: the key is converted from hex, and there are no coordinates."""
    nothing = F.lit(None).cast("double")
    return F.struct(
        row["url"].alias("url"),
        row["title"].alias("name"),
        nothing.alias("latitude"),
        nothing.alias("longitude"),
        is_hex_row(row["url"]).alias("valid"),
        cid_from_hex(row["url"]).alias("cid"),
        F.lit(False).alias("broken"),
    )


def read_records(files: DataFrame, requested: Sequence[str] = schemas.REQUESTED_MEMBERS) -> DataFrame:
    """Every record of every requested member of a set of archive files, written to the checkpoint folder.

    One row per record with its 0-based ``ordinal``: ``url``, ``name``,
    position, whether it is ``valid`` and its ``cid``. A valid feature without
    coordinates is ``broken``. A member without records has one row with a
    NULL ordinal; ``found`` and ``parsed`` tell whether it is there and can be
    read. The bytes are read and each member is parsed once, here.
    """
    checkpoint_dir(files.sparkSession)
    is_json = F.col("member").endswith(".json")
    document = F.when(is_json & F.col("json_ok"), F.from_json("text", schemas.GEOJSON_DOCUMENT, JSON_OPTIONS))
    parsed = scan_members(files, requested, split=True).withColumn("features", document["features"])
    records = F.when(is_json, F.transform("features", _json_record)).otherwise(F.transform("rows", _csv_record))
    listed = parsed.select(
        "path", "hash", "zip_ok", "member", "member_pos", F.col("entry").isNotNull().alias("found"), records.alias("records")
    )
    rows = listed.select("*", F.col("records").isNotNull().alias("parsed"), F.posexplode_outer("records").alias("ordinal", "r"))
    return rows.select(
        "path", "hash", "zip_ok", "member", "member_pos", "found", "parsed", F.col("ordinal").cast("long").alias("ordinal"), "r.*"
    ).checkpoint(eager=True)


def json_features(records: DataFrame) -> DataFrame:
    """The GeoJSON features among the records."""
    return records.where(F.col("member").endswith(".json") & F.col("ordinal").isNotNull())


def csv_rows(records: DataFrame) -> DataFrame:
    """The CSV rows among the records."""
    return records.where(F.col("member").endswith(".csv") & F.col("ordinal").isNotNull())


def observations(records: DataFrame) -> DataFrame:
    """The valid records as observations; a key above 2^64 - 1 is none."""
    rows = records.where(F.col("valid") & F.col("cid").isNotNull())
    return rows.withColumn("type", classify_list("member")).select(*OBSERVATION_COLUMNS)


def geojson_places(records: DataFrame) -> DataFrame:
    """Observations from valid GeoJSON features."""
    return observations(json_features(records))


def csv_places(records: DataFrame) -> DataFrame:
    """Observations from valid CSV records."""
    return observations(csv_rows(records))


def member_counts(records: DataFrame) -> DataFrame:
    """Total and valid records per file and requested member; NULL when missing or unparsable."""
    counts = records.groupBy("path", "member").agg(
        F.bool_and("parsed").alias("parsed"), F.count("ordinal").alias("total"), F.count_if("valid").alias("valid")
    )
    return counts.select("path", "member", *[F.when(F.col("parsed"), F.col(c)).alias(c) for c in ("total", "valid")])


def file_status(records: DataFrame) -> DataFrame:
    """One row per file: hash, snapshot time and which checks its content fails."""
    bad = F.col("found") & (~F.col("parsed") | F.coalesce("broken", F.lit(False)))
    return (
        records.groupBy("path")
        .agg(
            F.first("hash").alias("hash"),
            F.bool_and("zip_ok").alias("zip_ok"),
            F.bool_or(~F.col("found")).alias("missing_member"),
            F.bool_or(bad & F.col("member").endswith(".json")).alias("bad_json"),
            F.bool_or(bad & F.col("member").endswith(".csv")).alias("bad_csv"),
        )
        .select("path", "hash", snapshot_time("path").alias("created_at"), "zip_ok", "missing_member", "bad_json", "bad_csv")
    )


def failure_reason(status: DataFrame) -> DataFrame:
    """Adds ``reason``, the first failed check in order, and ``content_ok``."""
    reason = (
        F.when(F.col("created_at").isNull(), F.lit("no_timestamp"))
        .when(~F.col("path").endswith(".zip") | ~F.col("zip_ok"), F.lit("not_zip"))
        .when(F.col("missing_member"), F.lit("missing_member"))
        .when(F.col("bad_json"), F.lit("bad_json"))
        .when(F.col("bad_csv"), F.lit("bad_csv"))
    )
    content_ok = F.col("zip_ok") & ~F.col("missing_member") & ~F.col("bad_json") & ~F.col("bad_csv")
    return status.withColumn("reason", reason).withColumn("content_ok", content_ok)


def quarantine(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Files that cannot be loaded, with the first reason; files of registered hashes are not failures."""
    return (
        failure_reason(status)
        .where(F.col("reason").isNotNull())
        .join(registry.select("hash"), "hash", "left_anti")
        .select("path", "reason")
    )


def loadable_files(status: DataFrame, registry: DataFrame) -> DataFrame:
    """Files whose content passes every check and which are registered or have a valid name."""
    known = registry.select("hash").distinct().withColumn("registered", F.lit(True))
    return (
        failure_reason(status)
        .join(known, "hash", "left")
        .where(F.col("content_ok") & (F.col("reason").isNull() | F.col("registered").isNotNull()))
        .select("path", "hash")
    )


def union_sources(records: DataFrame, loadable: DataFrame) -> DataFrame:
    """All observations of every loadable file, in requested-member order; not deduplicated."""
    return observations(records).join(loadable.select("path"), "path", "left_semi")


def attach_archive(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Stamp observations with the registered archive of their bytes: archive_id and created_at."""
    archives = registry.select("hash", F.col("id").alias("archive_id"), "created_at")
    return rows.join(archives, "hash")
