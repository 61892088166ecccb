"""Property tests: generated histories and keys, compared with plain-Python rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.columns import cid_from_hex, cid_from_url
from waymark.operators import staging, survivorship

PRIORITY = {"favourite": 1, "wishlist": 2, "saved": 3}
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

coordinate = st.one_of(st.none(), st.just(0.0), st.floats(-90, 90, allow_nan=False, allow_infinity=False))
observation = st.tuples(
    st.sampled_from(["1", "2", "3", "12&hl", ""]),  # includes malformed keys
    st.sampled_from(["saved", "favourite", "wishlist", "other"]),
    st.one_of(st.none(), st.just(""), st.sampled_from(["A", "a", "B  b"])),
    coordinate,
    coordinate,
    st.sampled_from([100, 200, 300]),
    st.integers(1, 4),
    st.integers(0, 5),
)


def as_observations(spark, rows):
    member = {"saved": "Saved Places.json", "favourite": "Favourite places.csv", "wishlist": "Want to go.csv"}
    # A record is identified by (archive, member, ordinal): keep one row per record, as extraction does.
    records = {}
    for cid, t, name, lat, lon, ts, archive, ordinal in rows:
        key = (archive, member.get(t, "Other.csv"), ordinal)
        records.setdefault(key, (cid, t, name, lat, lon, ts * archive, archive, key[1], ordinal))
    return spark.createDataFrame(list(records.values()), schemas.OBSERVATIONS)


def python_stage(df):
    first = {}
    for r in sorted(df.collect(), key=lambda r: r.ordinal):
        first.setdefault((r.cid, r.type, r.archive_id), r)
    return list(first.values())


def python_promote(staged, lookup):
    by_cid = {}
    for r in staged:
        by_cid.setdefault(r.cid, []).append(r)
    out = {}
    for cid, rs in by_cid.items():
        t = min(rs, key=lambda r: (-r.created_at, PRIORITY.get(r.type, 4), -r.archive_id, r.type))
        p = min(
            rs,
            key=lambda r: (0 if r.latitude is not None and r.longitude is not None else 1, -r.created_at, -r.archive_id, r.type),
        )
        lk = lookup.get(cid, (None, None))
        lat = p.latitude if p.latitude is not None else lk[1]
        lon = p.longitude if p.longitude is not None else lk[0]
        if lat is not None and lon is not None:
            out[cid] = (t.type, t.name, lat, lon)
    return out


@SETTINGS
@given(rows=st.lists(observation, min_size=1, max_size=30), parts=st.integers(1, 5))
def test_promotion_matches_rules_whatever_the_partitioning(spark, rows, parts):
    obs = as_observations(spark, rows)
    entries = spark.createDataFrame([(1, "1", 7.0, 8.0, None), (2, "3", 1.0, 2.0, None)], schemas.COORDINATE_ENTRIES)
    expected = python_promote(python_stage(obs), {"1": (7.0, 8.0), "3": (1.0, 2.0)})
    for source in (obs, obs.repartition(parts), obs.orderBy(F.rand(parts))):
        got = survivorship.promote(staging.dedupe_observations(source), entries).collect()
        assert {r.cid: (r.type, r.name, r.latitude, r.longitude) for r in got} == expected


@SETTINGS
@given(rows=st.lists(observation, min_size=1, max_size=30))
def test_reloading_changes_nothing(spark, rows):
    obs = as_observations(spark, rows)
    once = staging.stage_places(obs)
    twice = staging.stage_places(obs, history=once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert staging.rows_to_append(once, obs).count() == 0


@SETTINGS
@given(keys=st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=40))
def test_hex_and_decimal_keys_agree(spark, keys):
    rows = [
        (f"https://maps.example.com/place/data=!1s0x{k % 997:x}:0x{k:x}", f"http://maps.google.com/?cid={k}")
        for k in keys
    ]
    df = spark.createDataFrame(rows, "csv_url string, json_url string")
    got = df.select(cid_from_hex("csv_url").alias("a"), cid_from_url("json_url").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(str(k), str(k)) for k in keys]
