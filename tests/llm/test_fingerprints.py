"""Winnowing against choosing the least run of every window one by one."""

import random
import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from waymark.llm import fingerprints


def _signed(n):
    return n - (1 << 64) if n >> 63 else n


def _expected(text, gram, window):
    words = [_signed(xxhash.xxh64(w.encode(), seed=42).intdigest()) for w in re.findall(r"[一-鿿]|[^\s一-鿿]+", text or "")]
    if not words:
        return []
    runs = []
    for i in range(max(1, len(words) - gram + 1)):
        h = 42
        for w in words[i : i + gram]:
            h = xxhash.xxh64(struct.pack("<q", w), seed=h).intdigest()
        runs.append(h & 0xFFFFFFFF)
    signed = [r - (1 << 32) if r >> 31 else r for r in runs]
    chosen = []
    for i in range(max(1, len(signed) - window + 1)):
        least = min(signed[i : i + window])
        at = max(j for j in range(i, min(i + window, len(signed))) if signed[j] == least)
        if (least, at) not in chosen:
            chosen.append((least, at))
    return chosen


def _made_up():
    """Made-up texts with many equal words, so that windows have ties."""
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "b", "é", "中文", "\U0001d11e"]) for _ in range(rng.randrange(60))) for _ in range(80)]
    return [*texts, None, "", " \n", "one", "same " * 50, texts[3], texts[3]]


@pytest.mark.parametrize(("gram", "window"), [(3, 8), (1, 2), (2, 5)])
def test_chosen_runs_equal_brute_force(spark, gram, window):
    docs = spark.createDataFrame([(t, "x") for t in _made_up()], "text string, fingerprint string")
    found = fingerprints.fingerprint_documents(docs, gram, window).collect()
    assert [[tuple(r) for r in f.fingerprint] for f in found] == [_expected(f.text, gram, window) for f in found]


def test_a_common_passage_is_never_missed(spark):
    """Made-up texts around a common run of the guaranteed length."""
    rng = random.Random(6)
    n = fingerprints.GRAM + fingerprints.WINDOW - 1
    rows = []
    for _ in range(100):
        common = [f"c{rng.randrange(10**6)}" for _ in range(n)]
        before = [[f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(40))] for _ in range(4)]
        rows.append((" ".join(before[0] + common + before[1]), " ".join(before[2] + common + before[3]), len(before[0]), len(before[2])))
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    pairs = spark.createDataFrame(rows, "a string, b string, at_a int, at_b int")
    for r in pairs.select("at_a", "at_b", fingerprints.shared_runs(a, b).alias("shared")).collect():
        assert any(r.at_a <= s.a < r.at_a + n and s.a - r.at_a == s.b - r.at_b for s in r.shared)


def test_likeness_and_text(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [(" ".join(words), " ".join(words[:200] + [f"x{i}" for i in range(100)])), ("a b", "c d"), ("", None), ("a", "")]
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    like = fingerprints.likeness(fingerprints.hashes(a), fingerprints.hashes(b))
    rows = spark.createDataFrame(texts, "a string, b string").select(like.alias("like"), fingerprints.as_text(a).alias("text"), a.alias("runs")).collect()
    assert 0.3 < rows[0].like < 0.7
    assert [r.like for r in rows[1:]] == [0.0, 1.0, 0.0]
    for r in rows:
        assert r.text == ",".join(f"{x.hash & 0xFFFFFFFF:08x}@{x.word}" for x in r.runs)
