"""Archive readers on real ZIP files built here, including broken ones."""

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from waymark import schemas
from waymark.sources import members, places

JSON_MEMBER = "Takeout/Maps (your places)/Saved Places.json"
FAV_MEMBER = "Takeout/Saved/Favourite places.csv"
WANT_MEMBER = "Takeout/Saved/Want to go.csv"


def feature(url, name=None, coords=(9.0, 45.0)):
    props = {"google_maps_url": url} if url is not None else {}
    if name is not None:
        props["location"] = {"name": name}
    geometry = {"coordinates": list(coords), "type": "Point"} if coords is not None else None
    return {"type": "Feature", "geometry": geometry, "properties": props}


def geojson(features, bom=False):
    text = json.dumps({"type": "FeatureCollection", "features": features})
    return ("\ufeff" + text if bom else text).encode("utf-8")


def archive(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


FAV_CSV = (
    "Title,Note,URL,Comment\n"
    '"Caffè, ""Rosso""\nsecond line",try it,https://maps.example.com/place/data=!1s0x1:0xe52edb4cd82ff053,\n'
    "Upper,,https://maps.example.com/place/data=!1s0x1:0xABC,\n"
    "Query,,https://maps.example.com/place/data=!1s0x1:0xa?hl=en,\n"
    ",,https://maps.example.com/place/data=!1s0x1:0xffffffffffffffff,\n"
)
WANT_CSV = "Title,Note,URL,Comment\nZero,,https://maps.example.com/place/data=!1s0x2:0x0,\n"


def good_archive():
    feats = [
        feature("http://maps.google.com/?cid=16514378006705205331", "Al Padellone", (13.3235691, 52.5065268)),
        feature("http://maps.google.com/?q=45,9", "no key"),
        feature(None, "no url"),
        feature("http://maps.google.com/?cid=12&hl=en", None, (0.0, 0.0)),
        feature("http://maps.google.com/?cid=77", "half", (5.0,)),
    ]
    return archive(
        [
            ("Takeout/archive_browser.html", b"<html></html>"),
            ("Takeout/Maps/Old Saved Places.json", geojson([feature("http://maps.google.com/?cid=1", "old")])),
            (JSON_MEMBER, geojson(feats, bom=True)),
            (FAV_MEMBER, FAV_CSV.encode()),
            (WANT_MEMBER, WANT_CSV.encode()),
        ]
    )


@pytest.fixture()
def files(spark):
    good = good_archive()
    truncated = archive([(JSON_MEMBER, geojson([feature("http://maps.google.com/?cid=5")])[:-20]),
                         (FAV_MEMBER, FAV_CSV.encode()), (WANT_MEMBER, WANT_CSV.encode())])
    no_coords = archive([(JSON_MEMBER, geojson([feature("http://maps.google.com/?cid=5", "x", None)])),
                         (FAV_MEMBER, FAV_CSV.encode()), (WANT_MEMBER, WANT_CSV.encode())])
    missing = archive([(JSON_MEMBER, geojson([])), (FAV_MEMBER, FAV_CSV.encode())])
    trailing = archive([(JSON_MEMBER, geojson([]) + b" trailing"), (FAV_MEMBER, FAV_CSV.encode()), (WANT_MEMBER, WANT_CSV.encode())])
    now = dt.datetime(2025, 1, 1)
    rows = [
        ("/in/takeout-20250325T224539Z-001.zip", good),
        ("/in/takeout-20250325T224539Z-001 copy.zip", good),  # same bytes, second name
        ("/in/export-20250101T000000Z-001.zip", good),  # same bytes, no timestamp in the name
        ("/in/takeout-20240101T000000Z-001.zip", truncated),
        ("/in/takeout-20240102T000000Z-001.zip", no_coords),
        ("/in/takeout-20240103T000000Z-001.zip", missing),
        ("/in/takeout-20240104T000000Z-001.zip", b"not a zip at all"),
        ("/in/takeout-20240105T000000Z-001.tar", good),
        ("/in/takeout-20240106T000000Z-001.zip", trailing),
    ]
    data = [(p, now, len(c), c) for p, c in rows]
    return spark.createDataFrame(data, schemas.TAKEOUT_FILES)


def test_member_scan_picks_first_matching_entry_and_strips_bom(files):
    mem = members.scan_members(files).where(F.col("path") == "/in/takeout-20250325T224539Z-001.zip")
    got = {r.member: (r.entry, r.text[:1] if r.text else None) for r in mem.collect()}
    assert got["Saved Places.json"][0] == "Takeout/Maps/Old Saved Places.json"
    assert got["Favourite places.csv"] == (FAV_MEMBER, "T")


def test_quarantine_reasons(spark, files):
    status = places.file_status(places.read_records(files))
    empty = spark.createDataFrame([], schemas.ARCHIVES)
    got = {r.path: r.reason for r in places.quarantine(status, empty).collect()}
    assert got == {
        "/in/export-20250101T000000Z-001.zip": "no_timestamp",
        "/in/takeout-20240101T000000Z-001.zip": "bad_json",
        "/in/takeout-20240102T000000Z-001.zip": "bad_json",
        "/in/takeout-20240103T000000Z-001.zip": "missing_member",
        "/in/takeout-20240104T000000Z-001.zip": "not_zip",
        "/in/takeout-20240105T000000Z-001.tar": "not_zip",
        "/in/takeout-20240106T000000Z-001.zip": "bad_json",
    }


def real_member_archive_rows(spark, files):
    # The good archive's decoy entry is served first, so build one without it for the key checks.
    feats = [
        feature("http://maps.google.com/?cid=16514378006705205331", "Al Padellone", (13.3235691, 52.5065268)),
        feature("http://maps.google.com/?q=45,9", "no key"),
        feature("http://maps.google.com/?cid=12&hl=en", None, (0.0, 0.0)),
        feature("http://maps.google.com/?cid=77", "half", (5.0,)),
    ]
    data = archive([(JSON_MEMBER, geojson(feats, bom=True)), (FAV_MEMBER, FAV_CSV.encode()), (WANT_MEMBER, WANT_CSV.encode())])
    df = spark.createDataFrame([("/in/takeout-20250326T000000Z.zip", dt.datetime(2025, 1, 1), len(data), data)],
                               schemas.TAKEOUT_FILES)
    return places.read_records(df)


def test_json_and_csv_rows(spark, files):
    mem = real_member_archive_rows(spark, files)
    js = {(r.ordinal, r.cid): (r.name, r.latitude, r.longitude) for r in places.geojson_places(mem).collect()}
    assert js == {
        (0, "16514378006705205331"): ("Al Padellone", 52.5065268, 13.3235691),
        (2, "12&hl"): (None, 0.0, 0.0),
        (3, "77"): ("half", None, 5.0),
    }
    csv_rows = {(r.member, r.ordinal): (r.cid, r.name) for r in places.csv_places(mem).collect()}
    assert csv_rows == {
        ("Favourite places.csv", 0): ("16514378006705205331", 'Caffè, "Rosso"\nsecond line'),
        ("Favourite places.csv", 3): ("18446744073709551615", ""),
        ("Want to go.csv", 0): ("0", "Zero"),
    }
    counts = {r.member: (r.total, r.valid) for r in places.member_counts(mem).collect()}
    assert counts == {"Saved Places.json": (4, 3), "Favourite places.csv": (4, 2), "Want to go.csv": (1, 1)}


def test_folder_reader_matches_table_shape(spark, files, tmp_path):
    from waymark.tables import takeout_folder

    folder = tmp_path / "inbox"
    folder.mkdir()
    for r in files.collect():
        (folder / r.path.rsplit("/", 1)[1]).write_bytes(r.content)
    read = takeout_folder(spark, str(folder))
    assert read.columns == ["path", "modified_at", "size_bytes", "content"]
    got = sorted((r.path.rsplit("/", 1)[1], r.size_bytes) for r in read.select("path", "size_bytes").collect())
    want = sorted((r.path.rsplit("/", 1)[1], r.size_bytes) for r in files.select("path", "size_bytes").collect())
    assert got == want
