"""The closest places against comparing all with all."""

import math
import random

import pytest

from waymark import schemas
from waymark.operators.nearest import closest_places, nearest_favourite


def _real(lat, lon):
    return lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180 and (lat, lon) != (0, 0)


def _point(lat, lon):
    a, b = math.radians(lat), math.radians(lon)
    return math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)


def _distance(p, q):
    u, v = _point(*p), _point(*q)
    cross = math.sqrt(sum((u[i - 2] * v[i - 1] - u[i - 1] * v[i - 2]) ** 2 for i in range(3)))
    return 6371000 * math.atan2(cross, sum(a * b for a, b in zip(u, v)))


def _check(golden, found):
    favourites = [r for r in golden if r[1] == "favourite" and _real(*r[3:])]
    wishes = [r for r in golden if r[1] == "wishlist" and _real(*r[3:])]
    got = {r.cid: r for r in found}
    assert len(got) == len(found)
    for cid, _, name, *position in wishes:
        options = sorted((_distance(position, f[3:]), f[0], f[2]) for f in favourites if f[0] != cid)
        if not options:
            assert cid not in got
            continue
        row, least = got.pop(cid), options[0][0]
        ties = [o for o in options if o[0] <= least + 1e-6]
        assert row.name == name
        assert row.distance_m == pytest.approx(least, abs=1e-6, rel=1e-9)
        assert (row.favourite_cid, row.favourite_name) == min(o[1:] for o in ties)
    assert not got


def _made_up(rng, spots, n=150):
    rows = []
    for i in range(n):
        lat, lon = rng.choice(spots)
        position = (max(-90.0, min(90.0, lat + rng.gauss(0, 0.01))), lon + rng.gauss(0, 0.01)) if rng.random() < 0.5 else (lat, lon)
        rows.append((str(rng.randrange(n)), rng.choice(["favourite", "wishlist", "saved"]), rng.choice(["", " Café ", "x"]), *position))
    return list({r[:2]: r for r in rows}.values())


SPOTS = [(90.0, 10.0), (90.0, -70.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0), (10.0, 179.99), (0.0, 0.0), (95.0, 1.0), (float("nan"), 1.0), (45.5, 9.2)]


@pytest.mark.parametrize("seed", range(3))
def test_closest_favourites_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    everywhere = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(20)]
    golden = _made_up(rng, [SPOTS, everywhere, SPOTS + everywhere][seed])
    _check(golden, nearest_favourite(spark.createDataFrame(golden, schemas.GOLDEN)).collect())


def test_one_favourite_and_none(spark):
    far = [("1", "favourite", "a", 10.0, 20.0), ("1", "wishlist", "a", 10.0, 20.0), ("2", "wishlist", "b", -10.0, -160.0)]
    _check(far, nearest_favourite(spark.createDataFrame(far, schemas.GOLDEN)).collect())
    assert nearest_favourite(spark.createDataFrame(far[1:], schemas.GOLDEN)).count() == 0


def test_stored_places(spark, sf0001):
    golden = [tuple(r) for r in spark.read.parquet(f"{sf0001}/published_places.parquet").select(*schemas.GOLDEN.names).collect()]
    _check(golden, nearest_favourite(spark.createDataFrame(golden, schemas.GOLDEN)).collect())


def test_a_crowded_position_is_one_neighbour(spark):
    crowd = [(f"{i:04d}", "favourite", str(i), 45.0, 9.0) for i in range(2000)] + [("0000", "wishlist", "w", 45.0, 9.0), ("w", "wishlist", "w", 45.1, 9.0)]
    found = {r.cid: r.favourite_cid for r in nearest_favourite(spark.createDataFrame(crowd, schemas.GOLDEN)).collect()}
    assert found == {"0000": "0001", "w": "0000"}
    assert closest_places(spark.createDataFrame(crowd, schemas.GOLDEN).limit(0), spark.createDataFrame(crowd, schemas.GOLDEN)).count() == 0
