"""Archive files against what the history holds of them, and what extraction leaves out.

All of these start from the records of :func:`waymark.sources.places.read_records`.
A file passes when none of the checks that set archives aside fails, whether
or not its archive is registered. Files with the same bytes are one archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.columns import classify_list, snapshot_time
from waymark.operators.staging import HISTORY_COLUMNS, HISTORY_KEY, dedupe_observations
from waymark.sources.places import failure_reason, file_status, observations

VALUES = ("name", "latitude", "longitude")


def passing_files(records: DataFrame) -> DataFrame:
    """``path`` and ``hash`` of the files that pass every check."""
    return failure_reason(file_status(records)).where(F.col("reason").isNull()).select("path", "hash")


def registered_files(records: DataFrame, registry: DataFrame) -> DataFrame:
    """The registered archives of which a passing file is there: ``archive_id``, ``path`` as registered, ``created_at``, ``file``."""
    files = passing_files(records).groupBy("hash").agg(F.min("path").alias("file"))
    return registry.join(files, "hash").select(F.col("id").alias("archive_id"), "path", "created_at", "file")


def extracted_records(records: DataFrame, archives: DataFrame) -> DataFrame:
    """The observations in the files of these archives, stamped like those of any load."""
    return observations(records).join(archives.select(F.col("file").alias("path"), "archive_id", "created_at"), "path")


def extracted_again(records: DataFrame, archives: DataFrame) -> DataFrame:
    """The history rows that the files of these archives give, staged like any load."""
    return dedupe_observations(extracted_records(records, archives))


def _digests(rows: DataFrame, side: str) -> DataFrame:
    """Number of rows per archive and two digests of them that do not depend on their order."""
    shown = ["cid", "type", *VALUES, *[F.col(c).isNull() for c in VALUES]]
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), *shown)) for seed in (1, 2)]
    return rows.groupBy("archive_id").agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.array(*digests).alias(f"{side}_digest"))


def compare_archives(records: DataFrame, registry: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare the stored history with the archive files it came from.

    Returns the registered archives whose file passes, with their number of
    stored rows, and the keys that differ: ``archive_id``, ``cid``, ``type``
    and ``difference`` (``changed``, ``missing`` in the history, or ``extra``
    there). Archives are compared by digest first; only the rows of those that
    differ are joined key by key.
    """
    archives = registered_files(records, registry).checkpoint()
    filed = extracted_again(records, archives)
    stored = history.join(archives.select("archive_id"), "archive_id", "left_semi")
    compared = (
        archives.join(_digests(filed, "file"), "archive_id", "left")
        .join(_digests(stored, "stored"), "archive_id", "left")
        .select(
            "archive_id",
            "path",
            F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
            (F.col("file_rows").eqNullSafe(F.col("stored_rows")) & F.col("file_digest").eqNullSafe(F.col("stored_digest"))).alias("same"),
        )
        .checkpoint()
    )
    differing = compared.where(~F.col("same")).select("archive_id")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(differing, "archive_id", "left_semi").select(*HISTORY_KEY, F.struct(*VALUES).alias(name))

    difference = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("filed").isNull(), F.lit("extra"))
        .when(~F.col("stored").eqNullSafe(F.col("filed")), F.lit("changed"))
    )
    keys = side(filed, "filed").join(side(stored, "stored"), list(HISTORY_KEY), "full_outer")
    return compared, keys.select("archive_id", "cid", "type", difference.alias("difference")).where(F.col("difference").isNotNull())


def audit_summary(compared: DataFrame, differences: DataFrame) -> DataFrame:
    """One row per compared archive: how many keys match, changed, are missing or extra."""
    kinds = ("changed", "missing", "extra")
    found = differences.groupBy("archive_id").agg(*[F.count_if(F.col("difference") == k).alias(k) for k in kinds])
    counts = {k: F.coalesce(k, F.lit(0)) for k in kinds}
    matched = F.col("stored_rows") - counts["changed"] - counts["extra"]
    return compared.join(found, "archive_id", "left").select(
        "archive_id", "path", matched.alias("matched"), *[c.alias(k) for k, c in counts.items()]
    )


def reloaded_history(records: DataFrame, registry: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history with the rows of every archive whose file is there taken from that file, and the rows this replaces."""
    archives = registered_files(records, registry).checkpoint()
    old = history.select(*HISTORY_COLUMNS)
    kept = old.join(archives.select("archive_id"), "archive_id", "left_anti").select(*HISTORY_COLUMNS).withColumn("reloaded", F.lit(False))
    fresh = extracted_again(records, archives).withColumn("reloaded", F.lit(True))
    return kept.unionByName(fresh), old.join(archives.select("archive_id"), "archive_id", "left_semi").select(*HISTORY_COLUMNS)


def ingest_report(records: DataFrame, registry: DataFrame, history: DataFrame) -> DataFrame:
    """One row per archive file: what a load makes of it, and its records extracted, inserted and skipped.

    ``outcome`` is ``failed`` (with the first failed check as ``reason``),
    ``duplicate`` of a file with a smaller path, ``reloaded`` when the archive
    was registered before, or ``loaded``.
    """
    files = failure_reason(file_status(records)).select("path", "hash", "reason")
    firsts = files.where(F.col("reason").isNull()).groupBy("hash").agg(F.min("path").alias("first_path"))
    known = registry.groupBy("hash").agg(F.min("id").alias("archive_id"))
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("failed"))
        .when(F.col("path") != F.col("first_path"), F.lit("duplicate"))
        .when(F.col("archive_id").isNotNull(), F.lit("reloaded"))
        .otherwise(F.lit("loaded"))
    )
    judged = files.join(firsts, "hash", "left").join(known, "hash", "left").withColumn("outcome", outcome).checkpoint()
    extracted = observations(records).groupBy("path").agg(F.count(F.lit(1)).alias("extracted"))
    keys = observations(records).select("path", "cid", "type").distinct().join(judged.select("path", "outcome", "archive_id"), "path")
    stored = history.select(*HISTORY_KEY)
    new = keys.where(F.col("outcome") == "loaded").select("path")
    again = keys.where(F.col("outcome") == "reloaded").join(stored, list(HISTORY_KEY), "left_anti").select("path")
    inserted = new.unionByName(again).groupBy("path").agg(F.count(F.lit(1)).alias("inserted"))
    counted = judged.join(extracted, "path", "left").join(inserted, "path", "left")
    n_extracted = F.when(F.col("outcome") == "failed", F.lit(0)).otherwise(F.coalesce("extracted", F.lit(0)))
    n_inserted = F.coalesce("inserted", F.lit(0))
    return counted.select(
        "path",
        "hash",
        "outcome",
        "reason",
        n_extracted.cast("bigint").alias("extracted"),
        n_inserted.cast("bigint").alias("inserted"),
        (n_extracted - n_inserted).cast("bigint").alias("skipped"),
    )


def _has_text(name: str) -> Column:
    return F.coalesce(F.col(name).rlike(r"[^\s\p{Z}\x1C-\x1F\x85]"), F.lit(False))


def dropped_places(records: DataFrame) -> DataFrame:
    """Named records that extraction drops because their link holds no usable key, for adding them by hand.

    One row per list, name and link, with the number of archives that hold it and the newest snapshot time.
    """
    refused = records.where(F.col("ordinal").isNotNull() & (~F.col("valid") | F.col("cid").isNull()) & _has_text("name"))
    rows = refused.join(passing_files(records).select("path"), "path", "left_semi")
    return (
        rows.select(classify_list("member").alias("type"), "name", F.coalesce("url", F.lit("")).alias("url"), "hash", snapshot_time("path").alias("t"))
        .groupBy("type", "name", "url", "hash")
        .agg(F.max("t").alias("t"))
        .groupBy("type", "name", "url")
        .agg(F.count(F.lit(1)).alias("n_archives"), F.max("t").alias("last_seen"))
    )
