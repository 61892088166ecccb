"""Archives with damaged, encrypted or oversized members, deliberately corrupted for the tests."""

import io
import json
import struct
import zipfile

import pytest
from pyspark.sql import functions as F

from waymark import schemas
from waymark.sources import places

SAVED, FAVOURITE, WISHLIST = schemas.REQUESTED_MEMBERS
FEATURE = {
    "geometry": {"coordinates": [9.5, 45.25]},
    "properties": {"google_maps_url": "http://maps.google.com/?cid=12", "location": {"name": "Mill"}},
}
GEOJSON = json.dumps({"type": "FeatureCollection", "features": [FEATURE]})
CSV = "Title,Note,URL,Comment\nPier,,https://www.google.com/maps/place/x/data=!4m2!3m1!1s0x1:0xa,\n"


def archive(**changed):
    texts = {SAVED: GEOJSON, FAVOURITE: CSV, WISHLIST: CSV} | {schemas.REQUESTED_MEMBERS[int(k[1:])]: v for k, v in changed.items()}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in texts.items():
            z.writestr(f"Takeout/{name}", text)
    return out.getvalue()


def damaged(kind):
    """The first member made unreadable: a wrong checksum, a broken stream, or the mark of encryption."""
    data = bytearray(archive())
    with zipfile.ZipFile(io.BytesIO(bytes(data))) as z:
        central = z.start_dir
    if kind == "checksum":
        data[central + 16] ^= 0xFF
    elif kind == "encrypted":
        for at in (6, central + 8):
            data[at] |= 1
    else:
        name, extra = struct.unpack_from("<HH", data, 26)
        start = 30 + name + extra
        data[start : start + 8] = b"\xff" * 8
    return bytes(data)


CASES = {
    "healthy": (archive(), None),
    "long note": (archive(_1=CSV + f"Far,{'n' * 200_000},https://x/0x1:0xb,\n"), None),
    "text coordinate": (archive(_0=GEOJSON.replace("45.25", '"north"')), None),
    "checksum": (damaged("checksum"), "bad_json"),
    "stream": (damaged("stream"), "bad_json"),
    "encrypted": (damaged("encrypted"), "bad_json"),
    "extra brace": (archive(_0=GEOJSON + "}"), "bad_json"),
    "two documents": (archive(_0=GEOJSON + GEOJSON), "bad_json"),
    "not a number": (archive(_0=GEOJSON.replace("45.25", "NaN")), "bad_json"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(f"{name}/takeout-20240101T000000Z.zip", bytearray(content)) for name, (content, _) in CASES.items()]
    return places.read_records(spark.createDataFrame(rows, "path string, content binary"))


def test_each_damage_has_its_reason_and_stops_no_other_archive(scanned):
    status = places.failure_reason(places.file_status(scanned))
    got = {r.path.split("/")[0]: r.reason for r in status.collect()}
    assert got == {name: reason for name, (_, reason) in CASES.items()}


def test_readable_archives_keep_all_records(spark, scanned):
    registry = spark.createDataFrame([], schemas.ARCHIVES)
    loadable = places.loadable_files(places.file_status(scanned), registry)
    rows = places.union_sources(scanned, loadable).withColumn("case", F.split("path", "/")[0])
    assert {r["case"]: r["count"] for r in rows.groupBy("case").count().collect()} == {"healthy": 3, "long note": 4, "text coordinate": 3}
    position = {r["case"]: (r.latitude, r.longitude) for r in rows.where("type = 'saved'").collect()}
    assert position == {"healthy": (45.25, 9.5), "long note": (45.25, 9.5), "text coordinate": (None, 9.5)}
