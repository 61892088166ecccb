"""Jobs that mend stored tables: what they take out or set aside is kept, and a table is replaced as a whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark import schemas, tables
from waymark.functions.columns import is_canonical_cid
from waymark.operators import audits, golden, staging, survivorship
from waymark.operators.lookup import repair_lookup
from waymark.plans import publish
from waymark.plans.storage import AppendTable, BucketedTable, VersionedTable
from waymark.session import work_dir
from waymark.sources import places

REMOVED = T.StructType([*schemas.GOLDEN.fields, T.StructField("last_seen", T.LongType())])
REPAIRED = T.StructType([*schemas.HISTORY.fields, T.StructField("old_cid", T.StringType())])
RELOADED = T.StructType([*schemas.HISTORY.fields, T.StructField("reloaded", T.BooleanType())])
REPAIRED_LOOKUP = T.StructType([*schemas.LOOKUP.fields, T.StructField("entry_id", T.LongType()), T.StructField("was_swapped", T.BooleanType())])
REBUILT = T.StructType([*schemas.GOLDEN.fields, T.StructField("source", T.StringType())])


def retire_removed_places(table: VersionedTable | BucketedTable, removed: AppendTable, history: DataFrame) -> DataFrame:
    """Take places that are on no list any more out of the golden table; returns the rows taken out.

    They are written to ``removed`` before the table is switched, so :func:`restore_places` can bring them back.
    """
    before = table.read()
    gone = golden.removed_places(before, history).checkpoint()
    publish.append_new(removed, gone, ["cid", "type", "last_seen"])
    table.publish(before.join(gone.select(*golden.GOLDEN_KEY), list(golden.GOLDEN_KEY), "left_anti"))
    return gone


def restore_places(table: VersionedTable | BucketedTable, rows: DataFrame) -> None:
    """Put removed rows back into the golden table, except where it has a row for the place and list again."""
    now = table.read()
    back = rows.select(*schemas.GOLDEN.fieldNames()).distinct().join(now, list(golden.GOLDEN_KEY), "left_anti")
    table.publish(now.unionByName(back))


def reload_archives(table: VersionedTable, replaced: AppendTable, records: DataFrame, registry: DataFrame, history: DataFrame) -> DataFrame:
    """Publish the history with all rows of registered archives taken anew from their files.

    The rows this replaces go to ``replaced`` first. Returns, per reloaded archive, how many rows were removed and added.
    """
    fresh, old = audits.reloaded_history(records, registry, history)
    replaced.append(old)
    table.publish(fresh)
    added = table.read().where("reloaded").groupBy("archive_id").agg(F.count(F.lit(1)).alias("added"))
    removed = old.groupBy("archive_id").agg(F.count(F.lit(1)).alias("removed"))
    return removed.join(added, "archive_id", "full_outer").select(
        "archive_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("removed", "added")]
    )


def rebuilt_golden(history: DataFrame, lookup: DataFrame, published: DataFrame, manual: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The golden table from a mended history and lookup, with each row's ``source``; nameless candidates; rejected manual rows.

    Published rows stay (``kept``) only for sound keys that promotion gives no
    row, such as places added by hand; whatever else was published is gone.
    """
    candidates = survivorship.promote(history, lookup, lookup_swapped=False).checkpoint()
    promoted = golden.accepted(candidates)
    kept = published.where(is_canonical_cid("cid")).join(promoted.select("cid"), "cid", "left_anti").select(*schemas.GOLDEN.fieldNames())
    base = promoted.withColumn("source", F.lit("promoted")).unionByName(kept.withColumn("source", F.lit("kept"))).checkpoint()
    complete, rejected = golden.insert_manual(base, manual)
    added = complete.join(base.select(*golden.GOLDEN_KEY), list(golden.GOLDEN_KEY), "left_anti").withColumn("source", F.lit("manual"))
    return base.unionByName(added), survivorship.promotion_rejects(candidates), rejected


# ---------------------------------------------------------------- over a data folder


def retire_removed_places_job(spark: SparkSession, folder: str) -> DataFrame:
    """The golden rows, after promotion, of places that the newest snapshot of a data folder holds on no list."""
    root = work_dir(spark, "retire")
    history = staging.dedupe_observations(tables.observations(spark, folder)).checkpoint()
    table = BucketedTable(spark, f"{root}/golden", schemas.GOLDEN, "cid")
    candidates = survivorship.promote(history, tables.coordinate_entries(spark, folder))
    table.publish(golden.upsert(tables.published_places(spark, folder), candidates, on_invalid="skip"))
    return retire_removed_places(table, AppendTable(spark, f"{root}/removed", REMOVED), history)


def repair_place_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of a data folder under repaired place keys; records beyond repair go to a side table."""
    root = work_dir(spark, "repair")
    staged, hopeless = staging.repair_keys(tables.observations(spark, folder))
    AppendTable(spark, f"{root}/set_aside", schemas.OBSERVATIONS).append(hopeless)
    table = VersionedTable(spark, f"{root}/history", REPAIRED)
    table.publish(staged)
    return table.read()


def history_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a data folder's history with its archive files; every differing key goes to a side table."""
    records = places.read_records(tables.takeout_files(spark, folder))
    history = staging.dedupe_observations(tables.observations(spark, folder))
    compared, differences = audits.compare_archives(records, tables.archive_registry(spark, folder), history)
    side = AppendTable(spark, f"{work_dir(spark, 'audit')}/differences", differences.schema)
    side.append(differences)
    return audits.audit_summary(compared, side.read())


def reload_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """The history of a data folder after its registered archives were extracted again."""
    root = work_dir(spark, "reload")
    records = places.read_records(tables.takeout_files(spark, folder))
    history = staging.dedupe_observations(tables.observations(spark, folder)).checkpoint()
    table = VersionedTable(spark, f"{root}/history", RELOADED)
    reload_archives(table, AppendTable(spark, f"{root}/replaced", schemas.HISTORY), records, tables.archive_registry(spark, folder), history)
    return table.read()


def repair_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookup of a data folder with all axes as labelled; unusable entries go to a side table."""
    root = work_dir(spark, "lookup-repair")
    history = staging.dedupe_observations(tables.observations(spark, folder))
    repaired, unusable = repair_lookup(tables.coordinate_entries(spark, folder), history)
    AppendTable(spark, f"{root}/set_aside", schemas.COORDINATE_ENTRIES).append(unusable)
    table = VersionedTable(spark, f"{root}/lookup", REPAIRED_LOOKUP)
    table.publish(repaired)
    return table.read()


def rebuild_golden_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the golden table of a data folder by one built afresh; the replaced table stays as the version before."""
    root = work_dir(spark, "rebuild")
    observed, published = tables.observations(spark, folder), tables.published_places(spark, folder)
    records = places.read_records(tables.takeout_files(spark, folder))
    archives = audits.registered_files(records, tables.archive_registry(spark, folder)).checkpoint()
    again = audits.extracted_records(records, archives).select(*observed.columns)
    current = observed.join(archives.select("archive_id"), "archive_id", "left_anti").select(*observed.columns).unionByName(again)
    staged, hopeless = staging.repair_keys(current)
    rebuilt, nameless, rejected = rebuilt_golden(
        staged.drop("old_cid"), repair_lookup_job(spark, folder), published, tables.manual_places(spark, folder)
    )
    for name, rows in (("records_without_key", hopeless), ("nameless", nameless), ("rejected_manual", rejected)):
        AppendTable(spark, f"{root}/{name}", rows.schema).append(rows)
    table = VersionedTable(spark, f"{root}/golden", REBUILT)
    table.publish(published.withColumn("source", F.lit("published")))
    table.publish(rebuilt, check=lambda after: golden.check_golden(after, rebuilt.limit(0)))
    return table.read()
