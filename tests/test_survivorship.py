"""Golden-record promotion on a small made-up history, with results worked out by hand for both rule sets."""

import pytest
from pyspark.sql import functions as F

from waymark import schemas
from waymark.operators import golden, reports, staging, survivorship

T = 1700000000000  # time of the newer snapshot


def history_rows():
    # Made-up places; each letter of the key stands for one rule of the promotion.
    return [
        # A: a later snapshot on a lower-ranking list wins, and keeps the older full position
        ("A", "favourite", "Old mill", 10.5, 20.5, T - 1000, 1),
        ("A", "saved", "New mill", None, 21.5, T, 2),
        # B: three lists in one snapshot, so the ranking of the lists decides
        ("B", "saved", "Pier", 1.0, 2.0, T, 2),
        ("B", "wishlist", "The pier", None, None, T, 2),
        ("B", "favourite", "My pier", None, None, T, 2),
        # C: half a position, the other axis comes from the lookup
        ("C", "wishlist", "Cave", 7.25, None, T, 2),
        # D: no position anywhere
        ("D", "saved", "Dune", None, None, T, 2),
        # E: saved against wishlist, where the two rule sets differ
        ("E", "saved", "East gate", 3.0, 4.0, T, 2),
        ("E", "wishlist", "East gate", None, None, T, 2),
    ]


@pytest.fixture()
def history(spark):
    return spark.createDataFrame(history_rows(), schemas.HISTORY)


@pytest.fixture()
def entries(spark):
    rows = [(1, "C", 50.0, 60.0, None), (2, "B", 70.0, 80.0, None)]
    return spark.createDataFrame(rows, schemas.COORDINATE_ENTRIES)


def as_dict(df):
    return {r.cid: (r.type, r.name, r.latitude, r.longitude) for r in df.collect()}


def test_default_rules(history, entries):
    assert as_dict(survivorship.promote(history, entries)) == {
        "A": ("saved", "New mill", 10.5, 20.5),
        "B": ("favourite", "My pier", 1.0, 2.0),
        "C": ("wishlist", "Cave", 7.25, 50.0),  # the lookup's latitude column holds the longitude
        "E": ("wishlist", "East gate", 3.0, 4.0),
    }


def test_alternative_rules(history, entries):
    got = as_dict(
        survivorship.promote(
            history, entries, priority=schemas.ALTERNATE_PRIORITY, lookup_swapped=False, located_only=False
        )
    )
    assert got == {
        "A": ("saved", "New mill", 10.5, 20.5),
        "B": ("favourite", "My pier", 1.0, 2.0),
        "C": ("wishlist", "Cave", 7.25, 60.0),
        "D": ("saved", "Dune", None, None),
        "E": ("saved", "East gate", 3.0, 4.0),
    }


def test_upsert_reports_and_stale_rows(spark, history, entries):
    candidates = survivorship.promote(history, entries)
    published = spark.createDataFrame(
        [
            ("A", "favourite", "Old mill", 10.5, 20.5),  # left this list since
            ("B", "favourite", "Pier", 0.0, 0.0),  # to be updated
            ("Z", "saved", "By hand", 9.0, 9.0),  # never observed
        ],
        schemas.GOLDEN,
    )
    table = golden.upsert(published, candidates)
    assert sorted((r.cid, r.type, r.name) for r in table.collect()) == [
        ("A", "favourite", "Old mill"),
        ("A", "saved", "New mill"),
        ("B", "favourite", "My pier"),
        ("C", "wishlist", "Cave"),
        ("E", "wishlist", "East gate"),
        ("Z", "saved", "By hand"),
    ]
    stale = golden.stale_rows(table, candidates).collect()
    assert [(r.cid, r.type, r.current_type) for r in stale] == [("A", "favourite", "saved")]
    unpromoted = reports.unpromoted_places(history, table).collect()
    assert sorted((r.cid, r.type) for r in unpromoted) == [
        ("B", "saved"), ("B", "wishlist"), ("D", "saved"), ("E", "saved")
    ]
    multi = {r.cid: r.occurrence_count for r in reports.multi_list_places(history).collect()}
    assert multi == {"B": 3, "E": 2}


def test_nameless_winner_fails_by_default_and_is_skipped_on_request(spark, entries):
    rows = [
        ("1", "saved", None, 1.0, 2.0, T, 1),
        ("2", "saved", "", 0.0, 0.0, T, 1),  # empty name and (0, 0) are valid
    ]
    history = spark.createDataFrame(rows, schemas.HISTORY)
    candidates = survivorship.promote(history, entries)
    empty = spark.createDataFrame([], schemas.GOLDEN)
    with pytest.raises(golden.PromotionRejected):
        golden.upsert(empty, candidates)
    skipped = golden.upsert(empty, candidates, on_invalid="skip").collect()
    assert [(r.cid, r.name, r.latitude) for r in skipped] == [("2", "", 0.0)]
    rejects = survivorship.promotion_rejects(candidates).collect()
    assert [(r.cid, r.reason) for r in rejects] == [("1", "name_null")]


def test_changed_list_keeps_stale_row(spark, entries):
    first = spark.createDataFrame([("7", "wishlist", "P", 1.0, 2.0, 100, 1)], schemas.HISTORY)
    both = first.unionByName(spark.createDataFrame([("7", "favourite", "P", 1.0, 2.0, 200, 2)], schemas.HISTORY))
    empty = spark.createDataFrame([], schemas.GOLDEN)
    after_one = golden.upsert(empty, survivorship.promote(first, entries))
    after_two = golden.upsert(after_one, survivorship.promote(both, entries))
    assert sorted((r.cid, r.type) for r in after_two.collect()) == [("7", "favourite"), ("7", "wishlist")]
    by_place = golden.upsert_by_place(after_one, survivorship.promote(both, entries)).collect()
    assert [(r.cid, r.type) for r in by_place] == [("7", "favourite")]
    stale = golden.stale_rows(after_two, survivorship.promote(both, entries)).collect()
    assert [(r.type, r.current_type) for r in stale] == [("wishlist", "favourite")]


def test_staging_keeps_first_record_and_is_idempotent(spark):
    cols = schemas.OBSERVATIONS
    rows = [
        ("9", "saved", "second", 1.0, 2.0, T, 1, "Saved Places.json", 5),
        ("9", "saved", "first", float("nan"), 2.0, T, 1, "Saved Places.json", 2),
        ("9", "saved", "first", float("nan"), 2.0, T, 1, "Saved Places.json", 2),  # re-extracted copy
        ("9", "favourite", "", float("nan"), float("nan"), T, 1, "Favourite places.csv", 0),
    ]
    obs = spark.createDataFrame(rows, cols)
    staged = staging.stage_places(obs)
    got = sorted((r.type, r.name, r.latitude, r.longitude) for r in staged.collect())
    assert got == [("favourite", "", None, None), ("saved", "first", None, 2.0)]
    again = staging.stage_places(obs, history=staged)
    assert again.count() == 2
    counts = {r.member: (r.offered, r.inserted, r.skipped) for r in staging.load_counts(obs).collect()}
    assert counts == {"Saved Places.json": (3, 1, 2), "Favourite places.csv": (1, 1, 0)}
    assert staging.load_counts(obs, history=staged).where(F.col("inserted") > 0).count() == 0


def test_manual_rows_are_accepted_or_rejected_with_a_reason(spark):
    import datetime as dt

    published = spark.createDataFrame([("1", "saved", "P", 1.0, 2.0)], schemas.GOLDEN)
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    manual = spark.createDataFrame(
        [
            ("1", "saved", "collides", 1.0, 1.0, t1),
            ("2", "saved", None, 1.0, 1.0, t1),  # incomplete
            ("3", "wishlist", "later", 3.0, 3.0, t2),
            ("3", "wishlist", "earlier", 3.0, 3.0, t1),
            ("3", "wishlist", "earlier", 3.0, 3.0, t1),  # exact repeat counts once
            ("4", "favourite", "b", 4.0, 4.0, t1),
            ("4", "favourite", "a", 4.0, 4.0, t1),  # same time: smaller name wins
            ("5", "saved", "timed", 5.0, 5.0, t2),
            ("5", "saved", "untimed", 5.0, 5.0, None),  # no time sorts after every time
        ],
        schemas.MANUAL_PLACES,
    )
    table, rejected = golden.insert_manual(published, manual)
    assert sorted((r.cid, r.name) for r in table.collect()) == [
        ("1", "P"), ("3", "earlier"), ("4", "a"), ("5", "timed")
    ]
    reasons = sorted((r.cid, r.name, r.reason) for r in rejected.collect())
    assert reasons == [
        ("1", "collides", "collision"),
        ("2", None, "incomplete"),
        ("3", "later", "repeat"),
        ("4", "b", "repeat"),
        ("5", "untimed", "repeat"),
    ]
