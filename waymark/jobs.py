"""Ready-to-run jobs over a data folder.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs whose work is a
write (staging, lookup load, registration, quarantine, publishing) write to a
fresh folder under the session's checkpoint folder and return what they
wrote; the writing steps themselves live in :mod:`waymark.plans`, which
takes its locations as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark import schemas, tables
from waymark.functions import columns
from waymark.plans import publish
from waymark.plans.storage import AppendTable, VersionedTable
from waymark.session import work_dir
from waymark.operators import audits, golden, nearest, reports, staging, survivorship, timeline
from waymark.sources import archives, members, places

DEFAULT_AS_OF_MS = 1704067200000  # 2024-01-01T00:00:00Z


# ---------------------------------------------------------------- shared inputs


def history(spark: SparkSession, folder: str, *values: str) -> DataFrame:
    """The staged history: the extraction log deduplicated as staging stores it.

    Naming ``values`` carries only those value columns besides the key.
    """
    return staging.dedupe_observations(tables.observations(spark, folder), list(values) if values else None)


def candidates(spark: SparkSession, folder: str, staged: DataFrame | None = None) -> DataFrame:
    """Promotion candidates; pass ``staged`` to reuse a staged history built once."""
    staged = history(spark, folder) if staged is None else staged
    return survivorship.promote(staged, tables.coordinate_entries(spark, folder))


def golden_after_upsert(spark: SparkSession, folder: str, staged: DataFrame | None = None) -> DataFrame:
    """The golden table after upserting the named candidates into the published one."""
    return golden.upsert(tables.published_places(spark, folder), candidates(spark, folder, staged), on_invalid="skip")


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every archive file, read once, so that later steps never touch the bytes again."""
    return places.read_records(tables.takeout_files(spark, folder))


# ---------------------------------------------------------------- staging


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The extraction log with NaN coordinates stored as NULL; no row added or removed."""
    return staging.normalize_missing(tables.observations(spark, folder))


def stage_places(spark: SparkSession, folder: str) -> DataFrame:
    """Append the extraction log to a new, empty history table and return what it holds."""
    table = AppendTable(spark, f"{work_dir(spark, 'stage')}/history", schemas.HISTORY)
    publish.append_history(table, tables.observations(spark, folder))
    return table.read()


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive and member: records offered to staging, inserted as new keys, and skipped."""
    return staging.load_counts(tables.observations(spark, folder))


def load_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the hand-entered entries into a new, empty lookup; the rows loaded, with their counts."""
    lookup = AppendTable(spark, f"{work_dir(spark, 'lookup')}/lookup", schemas.LOOKUP)
    return publish.load_lookup(lookup, tables.coordinate_entries(spark, folder))


def filter_located(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with both coordinates; zero counts as present."""
    return history(spark, folder).where(columns.both_present())


# ---------------------------------------------------------------- survivorship


def best_type_per_place(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, the row that supplies the golden list and name."""
    return survivorship.best_type_per_place(history(spark, folder))


def best_coords_per_place(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, the row that supplies the golden position."""
    return survivorship.best_coords_per_place(history(spark, folder))


def merge_type_and_coords(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, the best list and name joined with the best position, before the lookup."""
    return survivorship.merge_type_and_coords(history(spark, folder))


def coordinate_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The merged places with each missing axis filled from the lookup."""
    merged = survivorship.merge_type_and_coords(history(spark, folder))
    return survivorship.coordinate_fallback(merged, tables.coordinate_entries(spark, folder))


def promote_places(spark: SparkSession, folder: str) -> DataFrame:
    """Golden-record candidates: one located row per place, ready to upsert."""
    return candidates(spark, folder)


def promote_places_test_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates under the alternative rules: favourite before saved, lookup read straight, unlocated places kept."""
    return survivorship.promote(
        history(spark, folder),
        tables.coordinate_entries(spark, folder),
        priority=schemas.ALTERNATE_PRIORITY,
        lookup_swapped=False,
        located_only=False,
    )


def promote_as_of(spark: SparkSession, folder: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Candidates as promotion would have made them from the snapshots taken up to ``as_of_ms``."""
    past = survivorship.as_of(history(spark, folder), as_of_ms)
    return survivorship.promote(past, tables.coordinate_entries(spark, folder))


def golden_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each place's promoted record with the time span in which it held."""
    log = tables.observations(spark, folder)
    return timeline.golden_timeline(history(spark, folder), tables.coordinate_entries(spark, folder), moments=log)


def promotion_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates the golden table cannot accept because the winning row has no name."""
    return survivorship.promotion_rejects(candidates(spark, folder))


# ---------------------------------------------------------------- golden table


def upsert_valid_places(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the upsert of the candidates into a copy of the published table, skipping nameless ones."""
    table = VersionedTable(spark, f"{work_dir(spark, 'golden')}/golden", schemas.GOLDEN)
    table.publish(tables.published_places(spark, folder))
    publish.publish_upsert(table, candidates(spark, folder), on_invalid="skip")
    return table.read()


def promote_one_row_per_place(spark: SparkSession, folder: str) -> DataFrame:
    """The golden table after an upsert keyed by place alone, so no stale list rows remain."""
    return golden.upsert_by_place(tables.published_places(spark, folder), candidates(spark, folder))


def upsert_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the upsert does to every golden key: insert, update, unchanged or kept."""
    return golden.upsert_changes(tables.published_places(spark, folder), candidates(spark, folder))


def stale_golden_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Golden rows kept under a list their place has since left."""
    promoted = candidates(spark, folder)
    table = golden.upsert(tables.published_places(spark, folder), promoted, on_invalid="skip")
    return golden.stale_rows(table, promoted)


def insert_manual_places(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the golden table with accepted manual rows; rejected rows go to a side table."""
    root = work_dir(spark, "manual")
    accepted, rejected = golden.insert_manual(tables.published_places(spark, folder), tables.manual_places(spark, folder))
    AppendTable(spark, f"{root}/rejected", rejected.schema).append(rejected)
    table = VersionedTable(spark, f"{root}/golden", schemas.GOLDEN)
    table.publish(accepted)
    return table.read()


def sequential_promotion_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The golden table left by promoting and upserting after every archive in snapshot order."""
    observed = tables.observations(spark, folder)
    entries = tables.coordinate_entries(spark, folder)
    return golden.replay_promotions(history(spark, folder), entries, archives=observed.select("archive_id", "created_at"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that break the declared not-null, unique and foreign-key rules of the written tables."""
    staged = history(spark, folder)
    return golden.constraint_violations(
        tables.archive_registry(spark, folder),
        staged,
        candidates(spark, folder, staged),
        tables.published_places(spark, folder),
        tables.coordinate_entries(spark, folder),
    )


def valid_places_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The published golden rows numbered by name, then place, then list."""
    return reports.valid_places_by_name(tables.published_places(spark, folder))


def nearest_favourite(spark: SparkSession, folder: str) -> DataFrame:
    """The closest favourite of every published wishlist place."""
    return nearest.nearest_favourite(tables.published_places(spark, folder))


def export_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The published rows of the exported lists in export shape."""
    return reports.export_projection(tables.published_places(spark, folder))


# ---------------------------------------------------------------- reports


def unpromoted_places(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with no golden row for the same place and list."""
    staged = history(spark, folder)
    return reports.unpromoted_places(staged, golden_after_upsert(spark, folder, staged))


def unpromoted_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unpromoted history rows formatted for display."""
    return reports.unpromoted_report(unpromoted_places(spark, folder))


def multi_list_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places on more than one list within one archive."""
    return reports.multi_list_places(history(spark, folder, "name"))


def multi_list_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-list places numbered by archive, most-listed first."""
    return reports.multi_list_sorted(multi_list_places(spark, folder))


def multi_list_report(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-list places formatted for display, numbered in report order."""
    return reports.multi_list_report(multi_list_places(spark, folder))


def place_links(spark: SparkSession, folder: str) -> DataFrame:
    """Place link and coordinate search link of every staged row."""
    return reports.place_links(history(spark, folder, "latitude", "longitude"))


def display_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Display name and coordinate text of every staged row."""
    return reports.display_fields(history(spark, folder, "name", "latitude", "longitude"))


def completeness_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: records, and those lacking a name or a coordinate."""
    return reports.completeness_counts(tables.observations(spark, folder))


def incomplete_places(spark: SparkSession, folder: str) -> DataFrame:
    """Records lacking a name or a coordinate, one row per record and issue."""
    return reports.incomplete_places(tables.observations(spark, folder))


def place_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """Per place: first and last snapshot, archives and lists."""
    return reports.place_lifespan(tables.observations(spark, folder))


def list_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Archives in which a place's set of lists differs from its previous archive."""
    return reports.list_membership_changes(tables.observations(spark, folder))


def archive_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: places held, added and removed against the previous snapshot."""
    return reports.archive_growth(tables.observations(spark, folder))


def returning_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places that left every list for at least one snapshot and came back later."""
    return reports.returning_places(tables.observations(spark, folder))


def name_variants_per_place(spark: SparkSession, folder: str) -> DataFrame:
    """Places whose names differ beyond case, spacing and Unicode form."""
    return reports.name_variants_per_place(history(spark, folder, "name"))


def suspect_duplicate_places(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of keys whose candidates share a normalised name and a rounded position."""
    return reports.suspect_duplicate_places(candidates(spark, folder))


def list_sizes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot month and list: archives, rows and distinct places."""
    return reports.list_sizes_by_month(history(spark, folder, "created_at"))


def approx_place_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot month and list: an approximate distinct-place count."""
    return reports.approx_place_counts(tables.observations(spark, folder))


def promotion_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """One row: how many places promotion locates, from history or lookup, and names."""
    return reports.promotion_coverage(history(spark, folder), tables.coordinate_entries(spark, folder))


def coordinate_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Places still without a full position after the lookup, for hand entry."""
    entries = tables.coordinate_entries(spark, folder)
    filled = survivorship.coordinate_fallback(survivorship.merge_type_and_coords(history(spark, folder)), entries)
    return reports.coordinate_worklist(filled, entries)


def lookup_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot month, the share of promoted places that only the lookup locates."""
    return reports.lookup_coverage_by_month(history(spark, folder), tables.coordinate_entries(spark, folder))


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Places entered more than once in the lookup, with the entry that wins."""
    return reports.lookup_conflicts(tables.coordinate_entries(spark, folder))


def lookup_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup place: used by promotion, overridden, or unobserved."""
    return reports.lookup_usage(tables.coordinate_entries(spark, folder), history(spark, folder))


def lookup_axis_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, whether the lookup holds its position swapped, straight, or neither."""
    return reports.lookup_axis_audit(tables.coordinate_entries(spark, folder), history(spark, folder))


def malformed_cids(spark: SparkSession, folder: str) -> DataFrame:
    """History keys that are not canonical unsigned 64-bit decimals."""
    return reports.malformed_cids(history(spark, folder, "cid"))


def out_of_range_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates outside the valid degree ranges or exactly at (0, 0)."""
    return reports.out_of_range_positions(candidates(spark, folder))


def priority_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Places whose winning list depends on the list priority used."""
    return reports.priority_rule_differences(tables.observations(spark, folder))


def unloaded_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Registered archives with no record in the extraction log."""
    return reports.unloaded_archives(tables.archive_registry(spark, folder), tables.observations(spark, folder))


def late_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Registered archives older than one registered before them."""
    return reports.late_archives(tables.archive_registry(spark, folder))


# ---------------------------------------------------------------- archives


def archive_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of every inbox archive file."""
    return archives.fingerprint(tables.takeout_files(spark, folder))


def snapshot_time(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot time of every inbox archive, parsed from its file name."""
    return archives.snapshot_times(tables.takeout_files(spark, folder))


def archive_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register the inbox files into a copy of the registry, persisted before it is returned."""
    before = tables.archive_registry(spark, folder)
    registry = AppendTable(spark, f"{work_dir(spark, 'registry')}/archives", schemas.ARCHIVES)
    registry.append(before)
    fps = archives.fingerprint(tables.takeout_files(spark, folder))
    registry.append(archives.register(fps, registry.read()).where(F.col("is_new")))
    return publish.flag_new(registry.read(), before)


def duplicate_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox files whose bytes repeat another inbox file or a registered archive."""
    fps = archives.fingerprint(tables.takeout_files(spark, folder))
    return archives.duplicate_archives(fps, tables.archive_registry(spark, folder))


def archive_member_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every readable inbox archive, with the requested member it serves."""
    return archives.member_listing(tables.takeout_files(spark, folder))


def classify_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every readable inbox archive, with the list its name maps to."""
    return archives.classify_entries(tables.takeout_files(spark, folder))


def dispatch_by_format(spark: SparkSession, folder: str) -> DataFrame:
    """The reader chosen for every inbox file and requested member, by suffix."""
    return archives.dispatch_by_format(tables.takeout_files(spark, folder))


def zip_member_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each requested member of every inbox archive."""
    return members.scan_members(tables.takeout_files(spark, folder)).select(
        "path", "member", "member_pos", "entry", "text"
    )


def filter_cid_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every GeoJSON feature with its URL and whether it carries a place key."""
    feats = places.json_features(archive_records(spark, folder))
    return feats.select("path", "ordinal", "url", "valid")


def cid_from_url(spark: SparkSession, folder: str) -> DataFrame:
    """The place key of every valid GeoJSON feature."""
    feats = places.json_features(archive_records(spark, folder)).where("valid")
    return feats.select("path", "ordinal", "url", "cid")


def filter_hex_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV record with its URL and whether it ends in a hex place id pair."""
    rows = places.csv_rows(archive_records(spark, folder))
    return rows.select("path", "member", "ordinal", "url", "valid")


def cid_from_hex(spark: SparkSession, folder: str) -> DataFrame:
    """The decimal place key of every valid CSV record."""
    rows = places.csv_rows(archive_records(spark, folder)).where("valid")
    return rows.select("path", "member", "ordinal", "url", "cid")


def source_validity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total and valid records per inbox file and requested member."""
    return places.member_counts(archive_records(spark, folder))


def _loadable(spark: SparkSession, folder: str, records: DataFrame) -> DataFrame:
    """Inbox files whose archives can be loaded."""
    return places.loadable_files(places.file_status(records), tables.archive_registry(spark, folder))


def archive_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the files that cannot be loaded, with their first reason, to a side table and return it."""
    records = archive_records(spark, folder)
    failed = places.quarantine(places.file_status(records), tables.archive_registry(spark, folder))
    side = AppendTable(spark, f"{work_dir(spark, 'quarantine')}/quarantine", failed.schema)
    publish.append_new(side, failed, ["path"])
    return side.read()


def geojson_places_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Observations from the GeoJSON member of every loadable archive."""
    records = archive_records(spark, folder)
    rows = places.geojson_places(records).join(_loadable(spark, folder, records).select("path"), "path", "left_semi")
    return rows.select("path", "ordinal", "cid", "type", "name", "latitude", "longitude")


def csv_places_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Observations from the two CSV members of every loadable archive."""
    records = archive_records(spark, folder)
    rows = places.csv_places(records).join(_loadable(spark, folder, records).select("path"), "path", "left_semi")
    return rows.select("path", "member", "ordinal", "cid", "type", "name", "latitude", "longitude")


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All observations of every loadable archive, in requested-member order."""
    records = archive_records(spark, folder)
    rows = places.union_sources(records, _loadable(spark, folder, records))
    return rows.select("path", "member", "member_pos", "ordinal", "cid", "type", "name", "latitude", "longitude")


def attach_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Observations stamped with the registered archive of their file's bytes."""
    records = archive_records(spark, folder)
    registry = tables.archive_registry(spark, folder)
    rows = places.union_sources(records, _loadable(spark, folder, records))
    fps = records.select("path", "hash").distinct()
    registered = archives.register(fps, registry)
    return places.attach_archive(rows, registered).select(
        "path", "member", "ordinal", F.col("hash").alias("archive_hash"), "archive_id", "created_at"
    )


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a load makes of every inbox file, with its record counts."""
    return audits.ingest_report(archive_records(spark, folder), tables.archive_registry(spark, folder), history(spark, folder, "cid"))


def dropped_places_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Named records of the inbox archives that extraction drops, for adding them by hand."""
    return audits.dropped_places(archive_records(spark, folder))
