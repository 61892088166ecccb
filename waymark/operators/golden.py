"""Maintenance of the published golden table.

The golden table holds one row per (cid, type). Upserts replace rows with the
same key, insert new keys and never delete, so a place whose winning list
changed keeps its old row too; :func:`upsert_by_place` is the variant keyed by
place alone. All joins here are equi-joins on the key columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.columns import both_present, priority_rank
from waymark.functions.ordering import block_width, blocked, with_row_number
from waymark.operators.staging import first_lookup_entries
from waymark.operators.survivorship import CANDIDATE_COLUMNS, promotion_rejects

GOLDEN_KEY = ("cid", "type")


class PromotionRejected(Exception):
    """Some candidates cannot enter the golden table; nothing was published."""


def check_candidates(candidates: DataFrame) -> None:
    """Raise when any candidate has no name (the default, all-or-nothing policy)."""
    bad = promotion_rejects(candidates).select("cid").limit(5).collect()
    if bad:
        raise PromotionRejected(f"candidates without a name, e.g. cid {[r.cid for r in bad]}")


class RulesBroken(Exception):
    """A new golden version breaks a declared rule; it was not made current."""


def golden_violations(golden: DataFrame) -> DataFrame:
    """Keys of a golden table that are repeated or have a NULL column, as ``constraint_violations`` rows."""
    missing = F.lit(False)
    for c in CANDIDATE_COLUMNS:
        missing = missing | F.col(c).isNull()
    key = F.concat(F.coalesce("cid", F.lit("")), F.lit("|"), F.coalesce("type", F.lit("")))
    return _duplicates(golden, "published_places", key).unionByName(
        _violations(golden.where(missing), "published_places", "not_null", key)
    )


def check_golden(after: DataFrame, before: DataFrame) -> None:
    """Raise when a new golden version breaks a rule where the version before it did not."""
    found = golden_violations(after)
    if found.isEmpty():
        return
    new = found.join(golden_violations(before), ["rule", "key_value"], "left_anti").select("rule", "key_value").limit(5).collect()
    if new:
        raise RulesBroken(f"golden table rules broken, e.g. {[(r.rule, r.key_value) for r in new]}")


def accepted(candidates: DataFrame) -> DataFrame:
    """Candidates the golden table can hold: a non-NULL name (empty names are valid)."""
    return candidates.where(F.col("name").isNotNull()).select(*CANDIDATE_COLUMNS)


def upsert(
    published: DataFrame,
    candidates: DataFrame,
    on_invalid: str = "fail",
    key: Sequence[str] = GOLDEN_KEY,
) -> DataFrame:
    """Published rows whose key has no candidate, plus every accepted candidate.

    ``on_invalid='fail'`` raises :class:`PromotionRejected` if any candidate
    has no name; ``'skip'`` leaves those candidates out and keeps the
    published row, if any.
    """
    if on_invalid not in ("fail", "skip"):
        raise ValueError(f"on_invalid must be 'fail' or 'skip', not {on_invalid!r}")
    if on_invalid == "fail":
        check_candidates(candidates)
    good = accepted(candidates)
    if list(key) != list(GOLDEN_KEY):
        kept = published.select(*CANDIDATE_COLUMNS).join(good.select(*key), list(key), "left_anti")
        return kept.unionByName(good)
    # One full outer join on the key: the candidate's row wins where there is one.
    values = [c for c in CANDIDATE_COLUMNS if c not in GOLDEN_KEY]
    old = published.select(*GOLDEN_KEY, *[F.col(c).alias(f"__old_{c}") for c in values])
    new = good.select(*GOLDEN_KEY, F.lit(True).alias("__new"), *[F.col(c).alias(f"__new_{c}") for c in values])
    merged = old.join(new, list(GOLDEN_KEY), "full_outer")
    return merged.select(
        *GOLDEN_KEY,
        *[
            F.when(F.col("__new").isNotNull(), F.col(f"__new_{c}")).otherwise(F.col(f"__old_{c}")).alias(c)
            for c in values
        ],
    )


def upsert_by_place(published: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert keyed by cid alone: a place with a candidate keeps only that row."""
    return upsert(published, candidates, on_invalid="skip", key=("cid",))


def upsert_changes(published: DataFrame, candidates: DataFrame) -> DataFrame:
    """What an upsert does to every key: insert, update, unchanged or kept."""
    old = published.select(*GOLDEN_KEY, *[F.col(c).alias(f"o_{c}") for c in ("name", "latitude", "longitude")])
    new = accepted(candidates).select(
        *GOLDEN_KEY, *[F.col(c).alias(f"n_{c}") for c in ("name", "latitude", "longitude")], F.lit(True).alias("n_in")
    )
    both = old.withColumn("o_in", F.lit(True)).join(new, list(GOLDEN_KEY), "full_outer")
    same = (
        F.col("o_name").eqNullSafe(F.col("n_name"))
        & F.col("o_latitude").eqNullSafe(F.col("n_latitude"))
        & F.col("o_longitude").eqNullSafe(F.col("n_longitude"))
    )
    action = (
        F.when(F.col("o_in").isNull(), F.lit("insert"))
        .when(F.col("n_in").isNull(), F.lit("kept"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return both.select(*GOLDEN_KEY, action.alias("action"))


def stale_rows(golden: DataFrame, candidates: DataFrame) -> DataFrame:
    """Golden rows kept under a list their place has since left."""
    current = candidates.select("cid", F.col("type").alias("current_type"))
    return (
        golden.join(current, "cid")
        .where(F.col("type") != F.col("current_type"))
        .select("cid", "type", "name", "current_type")
    )


def removed_places(golden: DataFrame, history: DataFrame) -> DataFrame:
    """Golden rows of places that the history knows but the newest snapshot holds on no list, with when they were last seen.

    Places the history never held were added by hand and are not among them.
    """
    newest = history.agg(F.max("created_at").alias("t")).first().t
    gone = history.groupBy("cid").agg(F.max("created_at").alias("last_seen")).where(F.col("last_seen") < F.lit(newest))
    return golden.join(gone, "cid").select(*CANDIDATE_COLUMNS, "last_seen")


def insert_manual(published: DataFrame, manual: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add curated records; returns (golden table, rejected manual rows with a reason).

    A manual row is rejected as ``incomplete`` when a golden column is NULL,
    as ``collision`` when its (cid, type) is already published, and as
    ``repeat`` when another manual row for the same key was entered earlier
    (ties broken by name, latitude, longitude; exact repeats count once).
    Published rows are never changed.
    """
    rows = manual.select(*CANDIDATE_COLUMNS, "created_at")
    complete = F.lit(True)
    for c in CANDIDATE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    incomplete = rows.where(~complete).withColumn("reason", F.lit("incomplete"))
    rows = rows.where(complete)
    published_keys = published.select(*GOLDEN_KEY).withColumn("__published", F.lit(True))
    tagged = rows.join(published_keys, list(GOLDEN_KEY), "left")
    collision = tagged.where(F.col("__published")).drop("__published").withColumn("reason", F.lit("collision"))
    fresh = tagged.where(F.col("__published").isNull()).drop("__published")
    order = F.struct(
        F.col("created_at").isNull().alias("u"), "created_at", "name", "latitude", "longitude"
    )
    winners = fresh.groupBy(*GOLDEN_KEY).agg(F.min_by(F.struct(*CANDIDATE_COLUMNS, "created_at"), order).alias("w"))
    winners = winners.select("w.*")
    repeats = fresh.join(
        winners.select(*[F.col(c).alias(f"w_{c}") for c in (*CANDIDATE_COLUMNS, "created_at")]),
        [F.col(c).eqNullSafe(F.col(f"w_{c}")) for c in (*CANDIDATE_COLUMNS, "created_at")],
        "left_anti",
    ).withColumn("reason", F.lit("repeat"))
    golden = published.select(*CANDIDATE_COLUMNS).unionByName(winners.select(*CANDIDATE_COLUMNS))
    rejected = incomplete.unionByName(collision).unionByName(repeats)
    return golden, rejected


def replay_promotions(
    history: DataFrame, entries: DataFrame, lookup_swapped: bool = True, archives: DataFrame | None = None
) -> DataFrame:
    """The golden table left by promoting and upserting after every archive in snapshot order.

    Archives are taken in (created_at, archive_id) order; after each, the
    named, located winner of every place it touches is upserted by
    (cid, type). A row (cid, t) therefore exists when some prefix made t the
    winner, and holds the values of the last such prefix.

    Only archives that hold a place can change its winner, so the job works
    per (place, archive) event:

    * the type row at an event is the best row among archives with the same
      snapshot time up to this one -- a running minimum over
      (cid, created_at);
    * the position row is the last row with both coordinates so far, else the
      current archive's row.

    Snapshot times are cut into blocks of about sqrt(#times) consecutive
    times, so archives sharing a time share a block. Events are partitioned
    once by (cid, block); the per-archive aggregate, the same-time window and
    the running "last complete row" window all reuse that partitioning, and
    one summary row per (cid, block) carries the running value across blocks.
    No place's whole history ever lands in one task.

    ``archives`` may name any table with the ``archive_id`` and ``created_at``
    of every row of the history, so that listing them need not build the history.
    """
    archives = (history if archives is None else archives).groupBy("archive_id").agg(F.max("created_at").alias("created_at"))
    times = with_row_number(archives.select("created_at").distinct(), ["created_at"], "tseq")
    width = block_width(times.count())
    blocks = archives.join(times.select("created_at", blocked("tseq", width).alias("block")), "created_at")
    staged = history.join(blocks.select("archive_id", "block"), "archive_id").repartition("cid", "block")

    prio = priority_rank("type", schemas.DEFAULT_PRIORITY)
    complete = both_present()
    events = staged.groupBy("cid", "block", "archive_id", "created_at").agg(
        F.min_by(F.struct("type", "name"), F.struct(prio, F.col("type"))).alias("best"),
        F.min_by(F.struct("type", "latitude", "longitude"), F.col("type")).alias("any_pos"),
        F.min_by(F.struct("type", "latitude", "longitude"), F.when(complete, F.col("type"))).alias("full_pos"),
        F.min(F.when(complete, F.lit(1))).alias("has_full"),
    )
    events = events.withColumn("full_pos", F.when(F.col("has_full").isNotNull(), F.col("full_pos")))
    order = F.struct("created_at", "archive_id")

    # Type row: running best over archives sharing the snapshot time, up to this archive.
    same_time = (
        Window.partitionBy("cid", "block", "created_at")
        .orderBy("archive_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    type_key = F.struct(
        priority_rank("best.type", schemas.DEFAULT_PRIORITY).alias("p"),
        (-F.col("archive_id")).alias("a"),
        F.col("best.type").alias("y"),
        F.col("best.name").alias("name"),
    )
    events = events.withColumn("winner", F.min(type_key).over(same_time))

    # Position row: last complete row so far, inside the block, then from earlier blocks.
    in_block = (
        Window.partitionBy("cid", "block")
        .orderBy("created_at", "archive_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = events.withColumn("full_so_far", F.last("full_pos", ignorenulls=True).over(in_block))
    summary = events.groupBy("cid", "block").agg(
        F.max_by("full_pos", F.when(F.col("full_pos").isNotNull(), order)).alias("block_last")
    )
    earlier_blocks = Window.partitionBy("cid").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("before_block", F.last("block_last", ignorenulls=True).over(earlier_blocks))
    events = events.join(summary.select("cid", "block", "before_block"), ["cid", "block"])
    position = F.coalesce("full_so_far", "before_block", "any_pos")

    lookup = first_lookup_entries(entries).select(
        "cid", F.col("latitude").alias("__l_lat"), F.col("longitude").alias("__l_lon")
    )
    lat_source, lon_source = ("__l_lon", "__l_lat") if lookup_swapped else ("__l_lat", "__l_lon")
    steps = (
        events.select(
            "cid",
            order.alias("step"),
            F.col("winner.y").alias("type"),
            F.col("winner.name").alias("name"),
            position.latitude.alias("latitude"),
            position.longitude.alias("longitude"),
        )
        .join(lookup, "cid", "left")
        .withColumn("latitude", F.coalesce("latitude", lat_source))
        .withColumn("longitude", F.coalesce("longitude", lon_source))
        .where(both_present() & F.col("name").isNotNull())
    )
    last = steps.groupBy("cid", "type").agg(F.max_by(F.struct("name", "latitude", "longitude"), "step").alias("v"))
    return last.select("cid", "type", "v.name", "v.latitude", "v.longitude")


def _violations(df: DataFrame, table: str, rule: str, key_value) -> DataFrame:
    return (
        df.select(F.coalesce(key_value.cast("string"), F.lit("")).alias("key_value"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key_value", "n")
    )


def _duplicates(df: DataFrame, table: str, key_value) -> DataFrame:
    return _violations(df, table, "unique", key_value).where(F.col("n") > 1)


def constraint_violations(
    registry: DataFrame,
    history: DataFrame,
    candidates: DataFrame,
    published: DataFrame,
    lookup: DataFrame,
) -> DataFrame:
    """One row per key that breaks a declared not-null, unique or foreign-key rule."""
    reg_null = F.lit(False)
    for c in ("id", "path", "hash", "created_at"):
        reg_null = reg_null | F.col(c).isNull()
    orphans = history.join(registry.select(F.col("id").alias("archive_id")), "archive_id", "left_anti")
    parts = [
        _violations(registry.where(reg_null), "archive_registry", "not_null", F.col("id")),
        _duplicates(registry.where(F.col("id").isNotNull()), "archive_registry", F.col("id")),
        _duplicates(registry.where(F.col("hash").isNotNull()), "archive_registry", F.col("hash")),
        _violations(orphans, "stage_places", "foreign_key", F.col("archive_id")),
        _violations(candidates.where(F.col("name").isNull()), "valid_places", "not_null", F.col("cid")),
        golden_violations(published),
        _violations(
            lookup.where(F.col("latitude").isNull() | F.col("longitude").isNull()),
            "load_coordinates",
            "not_null",
            F.col("cid"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
