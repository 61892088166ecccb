"""Audits, repairs and releases on small made-up archives and tables, with results worked out by hand."""

import datetime as dt
import hashlib

import pytest
from folders import write_folder
from test_archives import FAV_MEMBER, JSON_MEMBER, WANT_MEMBER, archive, feature, geojson

from waymark import jobs, schemas, tables
from waymark.operators import audits, golden, staging
from waymark.operators.lookup import repair_lookup
from waymark.plans import maintenance
from waymark.plans.storage import AppendTable, BucketedTable, VersionedTable
from waymark.sources import places

JSON, FAV, WANT = schemas.REQUESTED_MEMBERS
LINK = "http://maps.google.com/?cid="
T1, T2 = 1704067200000, 1706745600000  # 2024-01-01 and 2024-02-01
HEADER = "Title,Note,URL,Comment\n"


def export(features, favourites="", wishes=""):
    return archive([(JSON_MEMBER, geojson(features)), (FAV_MEMBER, (HEADER + favourites).encode()), (WANT_MEMBER, (HEADER + wishes).encode())])


FIRST = export(
    [feature(LINK + "1", "one"), feature(LINK + "2", "two"), feature(LINK + "3", "three"), feature(LINK + "1", "one again"), feature("http://x/?q=1", "lost")],
    "four,,https://x/0x1:0x4,\nno key,,https://x/0xAB,\n  ,,https://x,\n",
)
SECOND = export([feature(LINK + "1", "one"), feature(None, "lost"), feature("http://x/?q=1", "lost")], "", "five,,https://x/0x1:0x5,\n,,,\n")
FILES = {
    "/in/takeout-20240101T000000Z-1.zip": FIRST,
    "/in/takeout-20240101T000000Z-2.zip": FIRST,
    "/in/takeout-20240201T000000Z-1.zip": SECOND,
    "/in/takeout-20240301T000000Z-1.zip": b"no archive",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    now = dt.datetime(2024, 3, 1)
    return write_folder(
        spark,
        tmp_path_factory.mktemp("maintenance") / "data",
        takeout_files=[(p, now, len(c), bytearray(c)) for p, c in FILES.items()],
        archive_registry=[(7, "/old/first.zip", hashlib.sha256(FIRST).hexdigest(), T1)],
        place_observations=[
            ("1", "saved", "one", 45.0, 9.0, T1, 7, JSON, 0),
            ("2", "saved", "TWO", 45.0, 9.0, T1, 7, JSON, 1),  # the file says "two"
            ("9", "wishlist", "nine", 1.0, 2.0, T1, 7, WANT, 0),  # not in the file
            ("8&hl", "saved", "eight", 1.0, 2.0, T1 - 1, 3, JSON, 5),
            ("8", "saved", "8", float("nan"), 2.0, T1 - 1, 3, JSON, 2),
            ("007", "saved", "bond", 1.0, 2.0, T1 - 1, 3, JSON, 6),
        ],
        published_places=[("1", "favourite", "old one", 5.0, 6.0), ("hand", "saved", "made by hand", 5.0, 6.0)],
        manual_places=[("m", "wishlist", ' "manual",\nplace ', 1.5, 2.5, now), ("hand", "saved", "again", 1.0, 1.0, now), ("n", "saved", None, 1.0, 1.0, now)],
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_audit_and_reload(spark, folder):
    assert rows(maintenance.history_audit_job(spark, folder)) == [(7, "/old/first.zip", 1, 1, 2, 1)]
    records, registry, before = jobs.archive_records(spark, folder), tables.archive_registry(spark, folder), jobs.history(spark, folder)
    _, differences = audits.compare_archives(records, registry, before)
    assert rows(differences) == sorted(
        [(7, "2", "saved", "changed"), (7, "3", "saved", "missing"), (7, "4", "favourite", "missing"), (7, "9", "wishlist", "extra")], key=repr
    )
    table = VersionedTable(spark, f"{folder}/../reloaded", maintenance.RELOADED)
    replaced = AppendTable(spark, f"{folder}/../replaced", schemas.HISTORY)
    assert rows(maintenance.reload_archives(table, replaced, records, registry, before)) == [(7, 3, 4)]
    assert {r.cid for r in replaced.read().collect()} == {"1", "2", "9"}
    after = table.read()
    assert {(r.cid, r.type, r.name, r.reloaded) for r in after.collect() if r.archive_id == 7} == {
        ("1", "saved", "one", True), ("2", "saved", "two", True), ("3", "saved", "three", True), ("4", "favourite", "four", True)
    }
    assert {r.cid for r in after.collect() if not r.reloaded} == {"8&hl", "8", "007"}
    assert rows(audits.audit_summary(*audits.compare_archives(records, registry, after))) == [(7, "/old/first.zip", 4, 0, 0, 0)]
    assert rows(audits.reloaded_history(records, registry, after)[0]) == rows(after)


def test_every_file_is_accounted_for(spark, folder):
    found = {r.path[12:]: tuple(r)[2:] for r in jobs.ingest_report(spark, folder).collect()}
    assert found == {
        "20240101T000000Z-1.zip": ("reloaded", None, 5, 2, 3),
        "20240101T000000Z-2.zip": ("duplicate", None, 5, 0, 5),
        "20240201T000000Z-1.zip": ("loaded", None, 2, 2, 0),
        "20240301T000000Z-1.zip": ("failed", "not_zip", 0, 0, 0),
    }


def test_dropped_places(spark, folder):
    assert rows(jobs.dropped_places_worklist(spark, folder)) == [
        ("favourite", "no key", "https://x/0xAB", 1, T1),
        ("saved", "lost", "", 1, T2),
        ("saved", "lost", "http://x/?q=1", 2, T2),
    ]


def test_repaired_keys(spark, folder):
    repaired = maintenance.repair_place_keys_job(spark, folder)
    assert {(r.cid, r.name, r.latitude, r.old_cid) for r in repaired.collect() if r.archive_id == 3} == {("8", "8", None, "8")}
    _, hopeless = staging.repair_keys(tables.observations(spark, folder))
    assert [r.cid for r in hopeless.collect()] == ["007"]
    only = tables.observations(spark, folder).where("cid = '8&hl'")
    assert [(r.cid, r.old_cid) for r in staging.repair_keys(only)[0].collect()] == [("8", "8&hl")]


def test_removed_places_can_be_restored(spark, tmp_path):
    history = spark.createDataFrame(
        [("1", "saved", "a", 1.0, 2.0, 10, 1), ("2", "saved", "b", 1.0, 2.0, 10, 1), ("2", "wishlist", "b", 1.0, 2.0, 20, 2), ("3", "saved", "c", 1.0, 2.0, 5, 3)],
        schemas.HISTORY,
    )
    table = BucketedTable(spark, str(tmp_path / "golden"), schemas.GOLDEN, "cid")
    places_ = [("1", "saved", "a", 1.0, 2.0), ("2", "saved", "b", 1.0, 2.0), ("3", "favourite", "c", 1.0, 2.0), ("hand", "saved", "h", 1.0, 2.0)]
    table.publish(spark.createDataFrame(places_, schemas.GOLDEN))
    side = AppendTable(spark, str(tmp_path / "removed"), maintenance.REMOVED)
    gone = [("1", "saved", "a", 1.0, 2.0, 10), ("3", "favourite", "c", 1.0, 2.0, 5)]
    assert rows(maintenance.retire_removed_places(table, side, history)) == gone
    assert rows(side.read()) == gone and {r.cid for r in table.read().collect()} == {"2", "hand"}
    assert rows(maintenance.retire_removed_places(table, side, history)) == []
    maintenance.restore_places(table, side.read())
    assert rows(table.read()) == rows(spark.createDataFrame(places_, schemas.GOLDEN))


def test_lookup_coverage(spark, tmp_path):
    day = 86_400_000
    data = write_folder(
        spark,
        tmp_path / "data",
        place_observations=[
            ("1", "saved", "a", 1.0, 2.0, T1, 1, JSON, 0),
            ("2", "saved", "b", None, None, T1, 1, JSON, 1),
            ("2", "saved", "b", None, None, T1 + day, 2, JSON, 1),
            ("3", "saved", "c", None, None, T1 - 1, 3, JSON, 1),
        ],
        coordinate_entries=[(1, "2", 1.0, 2.0, None)],
    )
    assert rows(jobs.lookup_coverage_by_month(spark, data)) == [("2023-12", 0, 0, 1, None), ("2024-01", 2, 1, 0, 0.5)]


def test_lookup_readings(spark):
    history = spark.createDataFrame([("p", "saved", "x", 45.0, 9.0, 1, 1), ("q", "saved", "x", -17.0, 179.9, 1, 1)], schemas.HISTORY)
    entries = [
        (1, "a", 9.1, 45.1, None), (2, "a", 45.0, 9.0, None),  # swapped; the later entry does not count
        (3, "b", 45.1, 9.1, None),  # as labelled
        (4, "c", 120.0, 30.0, None), (5, "d", 30.0, 120.0, None),  # only one reading is possible
        (6, "e", None, 1.0, None), (7, "e", float("nan"), 1.0, None), (8, "e", 100.0, 95.0, None), (9, "f", 7.0, 7.0, None),
        (10, "g", -17.0, -80.0, None), (11, "h", -16.9, -179.9 + 100, None),
    ]
    repaired, unusable = repair_lookup(spark.createDataFrame(entries, schemas.COORDINATE_ENTRIES), history)
    found = {r.cid: tuple(r)[1:] for r in repaired.collect()}
    assert {c: found[c] for c in "abcdf"} == {
        "a": (45.1, 9.1, 1, True), "b": (45.1, 9.1, 3, False), "c": (30.0, 120.0, 4, True), "d": (30.0, 120.0, 5, False), "f": (7.0, 7.0, 9, True)
    }
    assert sorted(r.entry_id for r in unusable.collect()) == [6, 7, 8]
    nothing = repair_lookup(spark.createDataFrame(entries, schemas.COORDINATE_ENTRIES), history.limit(0))[0]
    assert {r.cid for r in nothing.collect() if not r.was_swapped} == {"d"}


def test_a_rebuilt_golden_table_forgets_stale_rows(spark, folder):
    found = {(r.cid, r.type): (r.name, r.source) for r in maintenance.rebuild_golden_table_job(spark, folder).collect()}
    assert found == {
        ("1", "saved"): ("one", "promoted"), ("2", "saved"): ("two", "promoted"), ("3", "saved"): ("three", "promoted"),
        ("m", "wishlist"): (' "manual",\nplace ', "manual"), ("hand", "saved"): ("again", "manual"),
    }


def test_nothing_to_audit(spark, tmp_path):
    data = write_folder(spark, tmp_path / "data")
    records = places.read_records(tables.takeout_files(spark, data))
    assert records.count() == 0
    for job in (jobs.ingest_report, jobs.dropped_places_worklist, maintenance.history_audit_job, maintenance.retire_removed_places_job, maintenance.repair_place_keys_job):
        assert job(spark, data).count() == 0
