"""Data-quality and reconciliation reports over the history and the golden table.

Every report is a lazy DataFrame; nothing is collected. Ordered reports number
their rows with :func:`waymark.functions.ordering.with_row_number`, and
per-place ordered scans split each place's archives into blocks, so neither
needs one task to see all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.columns import (
    both_present,
    coordinate_missing,
    display_coordinate,
    display_name,
    is_canonical_cid,
    name_key,
    name_missing,
    place_url,
    search_url,
    sorted_joined,
)
from waymark.functions.ordering import block_width, blocked, with_row_number
from waymark.operators.staging import first_lookup_entries
from waymark.operators.survivorship import best_coords_per_place, promote_with_source, type_sort_key
from waymark.session import checkpoint_dir

RECORD_KEY = ("archive_id", "member", "ordinal")


def records(observations: DataFrame) -> DataFrame:
    """Distinct extraction records: re-extracted copies of (archive_id, member, ordinal) count once."""
    return observations.dropDuplicates(list(RECORD_KEY))


# ---------------------------------------------------------------- display


def place_links(history: DataFrame) -> DataFrame:
    """Place link and coordinate search link of every staged row."""
    return history.select("cid", "type", "archive_id", place_url().alias("place_url"), search_url().alias("search_url"))


def display_fields(history: DataFrame) -> DataFrame:
    """Names cut to 30 code points and coordinates as text, empty and zero shown as ``n/a``."""
    return history.select(
        "cid",
        "type",
        "archive_id",
        display_name().alias("name_display"),
        display_coordinate("latitude").alias("latitude_display"),
        display_coordinate("longitude").alias("longitude_display"),
    )


# ---------------------------------------------------------------- promotion gaps


def unpromoted_places(history: DataFrame, golden: DataFrame) -> DataFrame:
    """History rows with no golden row for the same (cid, type), lists that lost the ranking included."""
    return history.join(golden.select("cid", "type"), ["cid", "type"], "left_anti")


def unpromoted_report(unpromoted: DataFrame, counted: Observation | str = "unpromoted_report") -> DataFrame:
    """Unpromoted rows formatted for display.

    Their number is counted while the report is read, without a second pass:
    ``counted.get["row_count"]`` has it, or query listeners get it under the given name.
    """
    rows = unpromoted.observe(counted, F.count(F.lit(1)).alias("row_count"))
    return rows.select(
        "archive_id",
        place_url().alias("cid_link"),
        "type",
        display_name().alias("name"),
        display_coordinate("latitude").alias("latitude"),
        display_coordinate("longitude").alias("longitude"),
    )


def multi_list_places(history: DataFrame) -> DataFrame:
    """Places on more than one list within one archive."""
    return (
        history.groupBy("archive_id", "cid")
        .agg(
            F.count(F.lit(1)).alias("occurrence_count"),
            F.min("name").alias("name"),
            sorted_joined(F.collect_set("type")).alias("place_types"),
        )
        .where(F.col("occurrence_count") > 1)
        .select("archive_id", "occurrence_count", "cid", "name", "place_types")
    )


def multi_list_sorted(multi: DataFrame) -> DataFrame:
    """Multi-list places numbered by archive, most-listed first, then cid."""
    numbered = with_row_number(multi, [F.col("archive_id"), F.col("occurrence_count").desc(), F.col("cid")])
    return numbered.select("row_no", "archive_id", "occurrence_count", "cid", "name", "place_types")


def multi_list_report(multi: DataFrame) -> DataFrame:
    """Multi-list places formatted for display, numbered in report order."""
    return multi_list_sorted(multi).select(
        "row_no",
        "archive_id",
        "occurrence_count",
        place_url().alias("cid_link"),
        display_name().alias("name"),
        F.col("place_types").alias("types"),
    )


def completeness_counts(observations: DataFrame) -> DataFrame:
    """Per archive: records, and those lacking a name or a coordinate (empty and zero count as missing)."""
    return (
        records(observations)
        .groupBy("archive_id")
        .agg(
            F.count(F.lit(1)).alias("extracted"),
            F.count_if(name_missing()).alias("without_name"),
            F.count_if(coordinate_missing("latitude") | coordinate_missing("longitude")).alias("without_coordinates"),
        )
    )


def incomplete_places(observations: DataFrame) -> DataFrame:
    """Records lacking a name or a coordinate, one row per record and issue, with a lookup link."""
    no_position = coordinate_missing("latitude") | coordinate_missing("longitude")
    issues = F.array_compact(F.array(F.when(name_missing(), F.lit("no_name")), F.when(no_position, F.lit("no_coordinates"))))
    found = records(observations).withColumn("issue", F.explode(issues))
    return found.select("archive_id", "member", "ordinal", "issue", "cid", "type", "name", place_url().alias("place_url"))


# ---------------------------------------------------------------- history summaries


def place_lifespan(history: DataFrame) -> DataFrame:
    """Per place: first and last snapshot, archives and lists."""
    return history.groupBy("cid").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.countDistinct("archive_id").alias("n_archives"),
        F.countDistinct("type").alias("n_lists"),
        sorted_joined(F.collect_set("type")).alias("lists"),
    )


def archive_sequence(history: DataFrame) -> tuple[DataFrame, int]:
    """Archives of the history numbered 1..n by (created_at, archive_id), and n."""
    archives = history.groupBy("archive_id").agg(F.max("created_at").alias("created_at"))
    numbered = with_row_number(archives, ["created_at", "archive_id"], "seq")
    return numbered, numbered.count()


def list_membership_changes(history: DataFrame) -> DataFrame:
    """Per place, archives whose set of lists differs from the place's previous archive.

    The "previous archive" is a lag over each place's archives in snapshot
    order. It runs in blocks of about sqrt(#archives): a lag inside
    (cid, block), then, for a block's first row, the last type set of the
    place's nearest earlier block.
    """
    archives, n = archive_sequence(history)
    width = block_width(n)
    blocks = archives.select("archive_id", F.col("created_at").alias("archive_time"), "seq", blocked("seq", width).alias("block"))
    # One partitioning by (cid, block) serves the per-archive aggregate, the lag and the block summary.
    staged = history.select("cid", "type", "archive_id").join(blocks, "archive_id").repartition("cid", "block")
    events = staged.groupBy("cid", "block", "seq", "archive_id", "archive_time").agg(
        sorted_joined(F.collect_set("type")).alias("types")
    )
    events = events.withColumn(
        "prev_in_block", F.lag("types").over(Window.partitionBy("cid", "block").orderBy("seq"))
    )
    summary = events.groupBy("cid", "block").agg(F.max_by("types", "seq").alias("block_last"))
    summary = summary.withColumn(
        "before_block", F.lag("block_last").over(Window.partitionBy("cid").orderBy("block"))
    )
    events = events.join(summary.select("cid", "block", "before_block"), ["cid", "block"])
    previous = F.coalesce("prev_in_block", "before_block")
    return events.where(previous.isNotNull() & (previous != F.col("types"))).select(
        "cid", "archive_id", F.col("archive_time").alias("created_at"), previous.alias("previous_types"), "types"
    )


def archive_growth(history: DataFrame) -> DataFrame:
    """Per archive in snapshot order: places held, and places added or removed since the previous archive.

    Presence rows (cid, seq) are matched with the same place at seq - 1 and
    seq + 1 by equi-joins, so no place's archives are ever gathered in one task.
    """
    archives, _ = archive_sequence(history)
    present = history.select("cid", "archive_id").distinct().join(archives.select("archive_id", "seq"), "archive_id")
    earlier = present.select("cid", (F.col("seq") + 1).alias("seq"), F.lit(True).alias("was_present"))
    later = present.select("cid", (F.col("seq") - 1).alias("seq"), F.lit(True).alias("stays"))
    flagged = present.join(earlier, ["cid", "seq"], "left").join(later, ["cid", "seq"], "left")
    per_seq = flagged.groupBy("seq").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if(F.col("was_present").isNull()).alias("added"),
        F.count_if(F.col("stays").isNull()).alias("leaving"),
    )
    previous = per_seq.select((F.col("seq") + 1).alias("seq"), F.col("leaving").alias("removed"))
    prev_archive = archives.select((F.col("seq") + 1).alias("seq"), F.col("archive_id").alias("previous_archive_id"))
    return (
        archives.join(per_seq, "seq", "left")
        .join(previous, "seq", "left")
        .join(prev_archive, "seq", "left")
        .select(
            "archive_id",
            "created_at",
            "previous_archive_id",
            F.coalesce("places", F.lit(0)).cast("long").alias("places"),
            F.coalesce("added", F.lit(0)).cast("long").alias("added"),
            F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        )
    )


def returning_places(history: DataFrame) -> DataFrame:
    """Places that left every list for at least one snapshot and came back later.

    n_returns counts the archives, after the place's first, that hold it while
    the previous archive in snapshot order does not. Presence rows are matched
    with the previous archive by an equi-join on (cid, seq).
    """
    archives, _ = archive_sequence(history)
    present = (
        history.select("cid", "archive_id").distinct().join(archives.select("archive_id", "seq", "created_at"), "archive_id")
    )
    earlier = present.select("cid", (F.col("seq") + 1).alias("seq"), F.lit(True).alias("was_present"))
    flagged = present.join(earlier, ["cid", "seq"], "left")
    per_place = flagged.groupBy("cid").agg(
        F.count_if(F.col("was_present").isNull()).alias("entries"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return per_place.where(F.col("entries") > 1).select(
        "cid", (F.col("entries") - 1).cast("long").alias("n_returns"), "first_seen", "last_seen"
    )


def name_variants_per_place(history: DataFrame) -> DataFrame:
    """Places whose names still differ after case, spacing and Unicode form are ignored."""
    named = history.where(F.col("name").isNotNull()).select("cid", "name").distinct()
    keyed = named.withColumn("key", name_key("name"))
    return (
        keyed.groupBy("cid")
        .agg(
            F.count(F.lit(1)).alias("n_names"),
            F.array_sort(F.collect_set(F.when(F.col("key") != "", F.col("key")))).alias("names"),
        )
        .where(F.size("names") >= 2)
    )


def suspect_duplicate_places(candidates: DataFrame) -> DataFrame:
    """Pairs of different keys whose candidates share a normalised name and a 4-decimal position.

    The pairs are the report itself. Places whose name and position nobody
    else has are dropped first, so only keys that match are ever paired.
    """
    checkpoint_dir(candidates.sparkSession)
    keyed = candidates.where(F.col("name").isNotNull()).select(
        "cid",
        name_key("name").alias("name_key"),
        F.round("latitude", 4).alias("lat4"),
        F.round("longitude", 4).alias("lon4"),
    )
    keyed = keyed.where(F.col("name_key") != "").checkpoint()
    shared = keyed.groupBy("name_key", "lat4", "lon4").agg(F.min("cid").alias("low"), F.max("cid").alias("high"))
    keyed = keyed.join(shared.where(F.col("low") < F.col("high")), ["name_key", "lat4", "lon4"], "left_semi")
    a = keyed.select(F.col("cid").alias("cid_a"), "name_key", "lat4", "lon4")
    b = keyed.select(F.col("cid").alias("cid_b"), "name_key", "lat4", "lon4")
    return (
        a.join(b, ["name_key", "lat4", "lon4"])
        .where(F.col("cid_a") < F.col("cid_b"))
        .select("cid_a", "cid_b", "name_key")
    )


def snapshot_month(created_at: str = "created_at"):
    """UTC calendar month of an epoch-millisecond time as ``yyyy-MM``, independent of the session zone."""
    days = F.floor(F.col(created_at) / F.lit(86_400_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def list_sizes_by_month(history: DataFrame) -> DataFrame:
    """Per snapshot month and list: archives, rows and distinct places."""
    return (
        history.withColumn("month", snapshot_month())
        .groupBy("month", "type")
        .agg(
            F.countDistinct("archive_id").alias("n_archives"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("cid").alias("n_places"),
        )
    )


def lookup_coverage_by_month(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Per snapshot month, how many of its places are promoted, how many of them only thanks to the lookup, and how many wait for an entry.

    A place counts once in every month that holds it; how it is located is judged over the whole history.
    """
    located = promote_with_source(history, entries).select("cid", both_present().alias("promoted"), "from_history")
    months = history.select("cid", snapshot_month().alias("month")).distinct()
    counts = months.join(located, "cid").groupBy("month").agg(
        F.count_if("promoted").alias("promoted"),
        F.count_if(F.col("promoted") & ~F.col("from_history")).alias("lookup_only"),
        F.count_if(~F.col("promoted")).alias("unlocated"),
    )
    return counts.withColumn("lookup_share", F.try_divide("lookup_only", "promoted"))


def approx_place_counts(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per snapshot month and list, a HyperLogLog++ estimate of distinct places.

    The sketch is merged on the map side, so the cost per group is a fixed
    number of registers however long the history grows.
    """
    return (
        history.withColumn("month", snapshot_month())
        .groupBy("month", "type")
        .agg(F.approx_count_distinct("cid", rsd).cast("double").alias("approx_places"))
    )


def malformed_cids(history: DataFrame) -> DataFrame:
    """Keys that are not canonical unsigned 64-bit decimals, with their row and archive counts."""
    return (
        history.where(~is_canonical_cid("cid"))
        .groupBy("cid")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("archive_id").alias("n_archives"))
    )


def priority_rule_differences(history: DataFrame) -> DataFrame:
    """Places whose winning list differs between the default and the alternative list priority."""
    return (
        history.groupBy("cid")
        .agg(
            F.min_by("type", type_sort_key(schemas.DEFAULT_PRIORITY)).alias("production_type"),
            F.min_by("type", type_sort_key(schemas.ALTERNATE_PRIORITY)).alias("test_type"),
        )
        .where(F.col("production_type") != F.col("test_type"))
    )


# ---------------------------------------------------------------- promotion quality


def promotion_coverage(history: DataFrame, entries: DataFrame) -> DataFrame:
    """One row: places, candidates, how they were located, unlocated places and NULL names."""
    per_place = promote_with_source(history, entries).withColumn("located", both_present())
    return per_place.agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if("located").alias("candidates"),
        F.count_if(F.col("located") & F.col("from_history")).alias("located_by_history"),
        F.count_if(F.col("located") & ~F.col("from_history")).alias("located_with_lookup"),
        F.count_if(~F.col("located")).alias("unlocated"),
        F.count_if(F.col("located") & F.col("name").isNull()).alias("null_name"),
    )


def coordinate_worklist(filled: DataFrame, entries: DataFrame) -> DataFrame:
    """Places still without a full position after the lookup, for hand entry."""
    has_entry = entries.select("cid").distinct().withColumn("has_lookup", F.lit(True))
    return (
        filled.where(~both_present())
        .join(has_entry, "cid", "left")
        .select(
            "cid",
            "type",
            "name",
            F.coalesce("has_lookup", F.lit(False)).alias("has_lookup"),
            place_url().alias("place_url"),
        )
    )


def out_of_range_positions(candidates: DataFrame) -> DataFrame:
    """Candidates outside the valid degree ranges, or exactly at (0, 0)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (
        F.when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
        .when((lat == 0) & (lon == 0), F.lit("zero"))
    )
    return candidates.select("cid", "type", "latitude", "longitude", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------- lookup audits


def lookup_conflicts(entries: DataFrame) -> DataFrame:
    """Places entered more than once in the lookup, with the entry that wins."""
    return (
        entries.groupBy("cid")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.countDistinct(F.struct("latitude", "longitude")).alias("n_positions"),
            F.min_by(F.struct("entry_id", "latitude", "longitude"), "entry_id").alias("k"),
        )
        .where(F.col("n_entries") >= 2)
        .select(
            "cid",
            "n_entries",
            "n_positions",
            F.col("k.entry_id").alias("kept_entry_id"),
            F.col("k.latitude").alias("latitude"),
            F.col("k.longitude").alias("longitude"),
        )
    )


def lookup_usage(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Per lookup cid: used by promotion, overridden by extracted positions, or unobserved."""
    coords = best_coords_per_place(history).select(
        "cid", both_present().alias("complete"), F.lit(True).alias("observed")
    )
    return (
        entries.select("cid")
        .distinct()
        .join(coords, "cid", "left")
        .select(
            "cid",
            F.when(F.col("observed").isNull(), F.lit("unobserved"))
            .when(~F.col("complete"), F.lit("used"))
            .otherwise(F.lit("overridden"))
            .alias("status"),
        )
    )


def lookup_axis_audit(entries: DataFrame, history: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per place, whether the lookup stores its position swapped, straight, or neither."""
    lookup = first_lookup_entries(entries).select(
        "cid", F.col("latitude").alias("l_lat"), F.col("longitude").alias("l_lon")
    )
    coords = best_coords_per_place(history).where(both_present())

    def near(a: str, b: str):
        return F.abs(F.col(a) - F.col(b)) <= F.lit(tolerance)

    orientation = (
        F.when(near("l_lat", "longitude") & near("l_lon", "latitude"), F.lit("swapped"))
        .when(near("l_lat", "latitude") & near("l_lon", "longitude"), F.lit("straight"))
        .otherwise(F.lit("mismatch"))
    )
    return lookup.join(coords, "cid").select("cid", orientation.alias("orientation"))


# ---------------------------------------------------------------- registry and golden listings


def late_archives(registry: DataFrame) -> DataFrame:
    """Registered archives whose snapshot is older than one registered before them.

    The running maximum of created_at over smaller ids is computed in blocks
    of about sqrt(n) ids: inside a block by a window, across blocks from one
    summary row per block.
    """
    numbered = with_row_number(registry.select("id", "path", "created_at"), ["id"], "seq")
    width = block_width(numbered.count())
    numbered = numbered.withColumn("block", blocked("seq", width))
    in_block = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    numbered = numbered.withColumn("max_in_block", F.max("created_at").over(in_block))
    summary = numbered.groupBy("block").agg(F.max("created_at").alias("block_max"))
    # One row per block: about sqrt(n) rows in this window.
    summary = summary.withColumn(
        "max_before", F.max("block_max").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    )
    rows = numbered.join(summary.select("block", "max_before"), "block")
    newest = F.greatest("max_in_block", "max_before")
    return rows.where(newest > F.col("created_at")).select(
        "id",
        "path",
        "created_at",
        newest.alias("newest_earlier"),
        (newest - F.col("created_at")).alias("lag_ms"),
    )


def unloaded_archives(registry: DataFrame, observations: DataFrame) -> DataFrame:
    """Registered archives with no record in the extraction log: registered is not loaded, so re-run them."""
    loaded = observations.select("archive_id").distinct()
    return (
        registry.join(loaded, registry["id"] == loaded["archive_id"], "left_anti")
        .select("id", "path", "hash", "created_at")
    )


def valid_places_by_name(golden: DataFrame) -> DataFrame:
    """Golden rows numbered by name, then cid, then type (code-point order)."""
    numbered = with_row_number(golden, ["name", "cid", "type"])
    return numbered.select("row_no", "cid", "type", "name", "latitude", "longitude")


def export_projection(golden: DataFrame) -> DataFrame:
    """Golden rows of the exported lists in export shape."""
    lists = [t for t, _ in schemas.EXPORT_FILES]
    return golden.where(F.col("type").isin(lists)).select(
        "type", "cid", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "name"
    )
