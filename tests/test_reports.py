"""Reports on one small made-up data folder, with every row worked out by hand."""

import datetime as dt

import pytest
from folders import write_folder
from test_archives import archive

from waymark import jobs, schemas

JSON, FAV, WANT = schemas.REQUESTED_MEMBERS
OLD, NEW = 1700000000000, 1710000000000  # 2023-11-14 and 2024-03-09


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    day = dt.datetime(2024, 3, 1)
    content = archive([("a/Saved Places.json", "{}"), ("Favourite places.csv", "x"), ("saved places.json", "x"), ("Want to go/Saved Places", "x")])
    return write_folder(
        spark,
        tmp_path_factory.mktemp("reports") / "data",
        takeout_files=[("/in/a.zip", day, len(content), bytearray(content)), ("/in/b.ZIP", day, 1, bytearray(b"x"))],
        place_observations=[
            ("1", "saved", "one", 10.0, 20.0, OLD, 1, JSON, 0),
            ("1", "favourite", "uno", None, None, NEW, 2, FAV, 0),
            ("2", "saved", None, None, None, NEW, 2, JSON, 1),  # located by the lookup only, and nameless
            ("3", "wishlist", "three", None, None, NEW, 2, WANT, 0),
            ("4", "saved", "four", 0.0, 0.0, NEW, 2, JSON, 2),
            ("5", "saved", "five", 91.0, 0.0, NEW, 2, JSON, 3),
            ("6", "saved", "six", 1.0, 2.0, NEW, 2, JSON, 4),
            ("6", "wishlist", "six", None, None, NEW, 2, WANT, 1),
        ],
        coordinate_entries=[(1, "2", 9.0, 45.0, None), (2, "1", 20.0, 10.0, None), (3, "5", 91.0, 0.0, None), (4, "6", 50.0, 50.0, None), (5, "x", 1.0, 1.0, None), (6, "3", 5.0, None, None)],
        published_places=[("1", "favourite", "uno", 10.0, 20.0), ("4", "saved", "4", 0.0, 0.0), ("7", "saved", "seven", 1.0, 1.0)],
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_change_report(spark, folder):
    assert rows(jobs.upsert_change_report(spark, folder)) == [
        ("1", "favourite", "unchanged"), ("4", "saved", "update"), ("5", "saved", "insert"), ("6", "wishlist", "insert"), ("7", "saved", "kept")
    ]


def test_promote_as_of(spark, folder):
    assert rows(jobs.promote_as_of(spark, folder)) == [("1", "saved", "one", 10.0, 20.0)]
    assert jobs.promote_as_of(spark, folder, OLD - 1).count() == 0


def test_promotion_coverage(spark, folder):
    assert rows(jobs.promotion_coverage(spark, folder)) == [(6, 5, 4, 1, 1, 1)]


def test_lookup_reports(spark, folder):
    assert rows(jobs.lookup_usage(spark, folder)) == [
        ("1", "overridden"), ("2", "used"), ("3", "used"), ("5", "overridden"), ("6", "overridden"), ("x", "unobserved")
    ]
    assert rows(jobs.lookup_axis_audit(spark, folder)) == [("1", "swapped"), ("5", "straight"), ("6", "mismatch")]
    assert rows(jobs.coordinate_worklist(spark, folder)) == [("3", "wishlist", "three", True, "https://maps.google.com/?cid=3")]


def test_positions_and_priorities(spark, folder):
    assert rows(jobs.out_of_range_positions(spark, folder)) == [("4", "saved", 0.0, 0.0, "zero"), ("5", "saved", 91.0, 0.0, "out_of_range")]
    assert rows(jobs.priority_rule_differences(spark, folder)) == [("6", "wishlist", "saved")]


def test_entries_are_classified_and_dispatched(spark, folder):
    assert {tuple(r)[1:] for r in jobs.classify_list(spark, folder).collect()} == {
        ("a/Saved Places.json", "saved"), ("Favourite places.csv", "favourite"), ("saved places.json", None), ("Want to go/Saved Places", "saved")
    }
    expected = {("/in/a.zip", m, "zip", f, True) for m, f in ((JSON, "json"), (FAV, "csv"), (WANT, "csv"))}
    expected |= {("/in/b.ZIP", m, None, f, False) for _, m, _, f, _ in expected}
    assert {tuple(r) for r in jobs.dispatch_by_format(spark, folder).collect()} == expected
