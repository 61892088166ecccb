"""The timeline of golden records against promoting the history as of every snapshot time."""

import random

from waymark import jobs, schemas
from waymark.operators import survivorship
from waymark.operators.timeline import golden_timeline

RECORD = ("cid", "type", "name", "latitude", "longitude")


def _check(history, entries, moments):
    spans = golden_timeline(history, entries, block_times=1).collect()
    assert sorted(map(repr, golden_timeline(history, entries).collect())) == sorted(map(repr, spans))
    assert len({(s.cid, s.valid_from) for s in spans}) == len(spans)
    assert all(s.valid_to is None or s.valid_from < s.valid_to for s in spans)
    for t in moments:
        in_force = sorted(tuple(s[c] for c in RECORD) for s in spans if s.valid_from <= t and (s.valid_to is None or s.valid_to > t))
        promoted = sorted(tuple(r) for r in survivorship.promote(survivorship.as_of(history, t), entries).collect())
        assert [repr(r) for r in in_force] == [repr(r) for r in promoted], t
    # Longest spans: neighbours that touch differ.
    starts = {(s.cid, s.valid_from): s for s in spans}
    for s in spans:
        after = starts.get((s.cid, s.valid_to))
        assert after is None or tuple(after[c] for c in RECORD) != tuple(s[c] for c in RECORD)
    return spans


def test_spans_equal_promotion_at_every_time(spark):
    """Made-up places that change, lose their position and come back, over more times than fit in one block."""
    rng = random.Random(11)
    rows = {}
    for archive in range(40):
        t = 100 * rng.randrange(1, 26)
        for cid in "ABCDEF":
            for kind in rng.sample(["saved", "favourite", "wishlist"], rng.randrange(3)):
                position = rng.choice([(1.0, 2.0), (3.0, 4.0), (None, None), (1.0, None)])
                rows[cid, kind, archive] = (cid, kind, rng.choice(["a", "A", None]), *position, t, archive)
    times = {}
    for r in rows.values():
        times.setdefault(r[6], r[5])
    history = spark.createDataFrame([(*r[:5], times[r[6]], r[6]) for r in rows.values()], schemas.HISTORY)
    entries = spark.createDataFrame([(1, "A", 7.0, 8.0, None), (2, "B", None, 9.0, None)], schemas.COORDINATE_ENTRIES)
    spans = _check(history, entries, sorted(set(times.values())))
    assert any(s.valid_to is None for s in spans) and any(s.valid_to is not None for s in spans)


def test_stored_history(spark, sf0001):
    history = jobs.history(spark, sf0001).cache()
    times = sorted(r.created_at for r in history.select("created_at").distinct().collect())
    entries = spark.read.parquet(f"{sf0001}/coordinate_entries.parquet")
    _check(history, entries, [times[0], times[len(times) // 3], times[-1]])


def test_empty_history(spark):
    assert golden_timeline(spark.createDataFrame([], schemas.HISTORY), spark.createDataFrame([], schemas.COORDINATE_ENTRIES)).count() == 0
