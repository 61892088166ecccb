"""Key parsing, validation and display expressions, on rows built here."""

import pytest
from pyspark.sql import functions as F

from waymark.functions import columns as c
from waymark.sources.members import split_csv


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "url, cid",
    [
        ("https://x/place/data=!1s0x1:0xe52edb4cd82ff053", "16514378006705205331"),
        ("https://x/place/data=!1s0x1:0xffffffffffffffff", "18446744073709551615"),
        ("https://x/place/data=!1s0x1:0x0", "0"),
        ("https://x/place/data=!1s0x1:0x0000000000000000000a", "10"),
        ("https://x/place/data=!1s0x1:0x10000000000000000", None),
        ("https://x/place/data=!1s0x1:0xABC", None),
        ("https://x/place/data=!1s0x1:0xa?hl=en", None),
        ("https://x/place/data=!1s0x1:0xa\n", None),
        ("", None),
        (None, None),
    ],
)
def test_cid_from_hex(spark, url, cid):
    assert one(spark, c.cid_from_hex, url) == cid


@pytest.mark.parametrize(
    "url, cid",
    [
        ("http://maps.google.com/?cid=123", "123"),
        ("http://maps.google.com/?cid=12&hl=en", "12&hl"),
        ("http://maps.google.com/?cid=", ""),
    ],
)
def test_cid_from_url(spark, url, cid):
    assert one(spark, c.cid_from_url, url) == cid


def test_cid_url_validity(spark):
    assert one(spark, c.is_cid_url, "http://maps.google.com/?cid=1") is True
    assert one(spark, c.is_cid_url, "http://maps.google.com/?q=1,2") is False
    assert one(spark, c.is_cid_url, None) is False


@pytest.mark.parametrize(
    "path, ms",
    [
        ("takeout-20250325T224539Z-001.zip", 1742942739000),
        ("/a/b/takeout-20190104T025545Z-1-001 copy.zip", 1546570545000),
        ("/a/export-20220926T213416Z-1-001.zip", None),
        ("/a/takeout-20191332T025545Z-1.zip", None),
    ],
)
def test_snapshot_time(spark, path, ms):
    assert one(spark, c.snapshot_time, path) == ms


@pytest.mark.parametrize(
    "cid, ok",
    [("0", True), ("18446744073709551615", True), ("18446744073709551616", False), ("012", False),
     ("", False), ("12&hl", False), ("99999999999999999999", False), ("123\n", False)],
)
def test_canonical_keys(spark, cid, ok):
    assert one(spark, c.is_canonical_cid, cid) is ok


def test_display_fields(spark):
    assert one(spark, c.display_coordinate, -9.0, "v double") == "-9.0000000"
    assert one(spark, c.display_coordinate, 0.0, "v double") == "n/a"
    assert one(spark, c.display_coordinate, 5.123456789, "v double") == "5.1234568"


@pytest.mark.parametrize(
    ("value", "text"),
    [
        (-1234.5, "-1234.5000000"),
        (4503599627370495.5, "4503599627370495.5000000"),
        (-2.0**80, "-1208925819614629200000000.0000000"),
        (1e31, "1" + "0" * 31 + ".0000000"),
        (1.7976931348623157e308, "17976931348623157" + "0" * 292 + ".0000000"),
        (5e-324, "0.0000000"),
        (float("inf"), "Infinity"),
        (float("-inf"), "-Infinity"),
    ],
)
def test_coordinates_of_any_size_are_printed(spark, value, text):
    assert one(spark, c.display_coordinate, value, "v double") == text
    assert one(spark, c.display_name, "") == "n/a"
    assert one(spark, c.display_name, "   ") == "   "
    assert one(spark, c.display_name, "x" * 40) == "x" * 30
    decomposed = "e\u0301" * 20  # each accent is its own code point
    assert one(spark, c.display_name, decomposed) == decomposed[:30]


def test_name_key(spark):
    assert c.normal_form("  Café\n  BAR ") == "café bar"
    assert one(spark, c.name_key, "Café  Bar") == one(spark, c.name_key, " café bar")


def test_split_csv():
    text = 'Title,Note,URL,Comment\n"A, ""quoted""\nname",n,https://x/0x1:0xa,\n\n ,,,\n'
    assert split_csv(text) == [{"title": 'A, "quoted"\nname', "url": "https://x/0x1:0xa"}, {"title": " ", "url": ""}]
    assert split_csv("Title,Note\nx,y\n") is None
    assert split_csv('Title,URL\n"open,x\n') is None


def test_snapshot_time_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert one(spark, c.snapshot_time, "takeout-20250325T224539Z-001.zip") == 1742942739000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
