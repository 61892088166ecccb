"""Operators over the whole corpus against brute force, and the pipeline on small tables."""

import collections
import re

import numpy as np
import pytest

import corpus_pipeline
from waymark.llm import contamination, near_duplicates, repeated_passages

ODD = [(None, "a b c d e f g h"), (9001, None), (9002, ""), (9003, "just three words"), (9004, "Just THREE words"), (9003, "just three words")]


@pytest.fixture(scope="module")
def docs(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300").select("doc_id", "text")
    return rows.union(spark.createDataFrame(ODD, "doc_id long, text string")).cache()


def _groups(texts):
    """Components by comparing every two texts that share a shingle."""
    sets = {d: set(zip(*[w[i:] for i in range(5)], strict=False)) if len(w) >= 5 else ({tuple(w)} if w else set()) for d, w in texts.items()}
    holders = collections.defaultdict(list)
    for d, s in sets.items():
        for shingle in s:
            holders[shingle].append(d)
    label = {d: d for d in sets}
    pairs = {(a, b) for held in holders.values() for a in held for b in held if a < b}
    linked = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in linked:
        before = dict(label)
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return {d: (len(sets[d]), label[d]) for d in sets}


@pytest.mark.parametrize("exact", [False, True])
def test_near_duplicate_groups_equal_brute_force(docs, exact):
    rows = docs.collect()
    expected = _groups({r.doc_id: (r.text or "").encode().lower().split() for r in rows if r.doc_id is not None})
    found = near_duplicates.group_near_duplicates(docs, exact).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_links_between_whole_and_cut_sketches(spark):
    """Made-up texts of 118 to 164 shingles, each with a copy that is as much longer as a link allows."""
    rows = []
    for i in range(94):
        n = 118 + i % 47
        words = [f"w{i}x{j}" for j in range(n * 100 // near_duplicates.SIMILARITY + 4)]
        rows += [(2 * i, " ".join(words[: n + 4])), (2 * i + 1, " ".join(words))]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: d - d % 2 for d, _ in rows}


def _edited(random, words, edits):
    """The words with some of them replaced, left out or followed by a new one."""
    out = list(words)
    for _ in range(edits):
        at = int(random.integers(len(out)))
        new = [f"new{random.integers(1 << 40)}"]
        out[at : at + 1] = [new, [], [], [out[at], *new]][random.integers(4)]
    return out


def test_a_large_group_is_not_compared_in_pairs(spark, monkeypatch):
    """Made-up copies of one text, many of them edited just too much for a link; some are linked with each other only."""
    random = np.random.default_rng(3)
    original = [f"w{i}" for i in range(300)]
    texts = [original] + [_edited(random, original, int(random.integers(1, 16))) for _ in range(240)]
    for far in range(4):
        base = _edited(random, original[20 * far :], 14 + far)
        texts += [base, _edited(random, base, 3), _edited(random, base[:-30], 2)]
    texts = {i: " ".join(t).split() for i, t in enumerate(texts)}
    compared, likely = [], near_duplicates._likely

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return likely(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_likely", counted)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(texts)
    assert len({r.component_id for r in found}) > 20
    assert sum(compared) < 10 * len(texts)


@pytest.mark.parametrize("exact", [False, True])
def test_small_groups_compared_by_differences_equal_brute_force(spark, monkeypatch, exact):
    """Made-up families of texts, each edited from an earlier one of its family."""
    monkeypatch.setattr(near_duplicates, "_CROWDED", 2)
    random = np.random.default_rng(4)
    texts = []
    for family in range(30):
        members = [[f"f{family}w{i}" for i in range(random.integers(12, 260))]]
        for _ in range(12):
            source = members[random.integers(len(members))]
            cut = random.integers(len(source) // 8 + 1)
            members.append(_edited(random, source[cut:], int(random.integers(1, 2 + len(source) // 25))))
        texts += members
    texts = {int(i): t for i, t in zip(random.permutation(len(texts)), texts, strict=True)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(docs, exact).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(texts)


def test_bit_maps_keep_every_pair_at_the_limit(spark):
    """Made-up sets of up to 4,000 shingles: pairs with exactly 75 % in common stay, clear misses go."""
    random = np.random.default_rng(5)
    rows, pairs = [], []
    for i, size in enumerate([4, 40, 400, 4000]):
        for j, common in enumerate([size * 3 // 4, size // 4]):
            values = random.integers(-(1 << 62), 1 << 62, size)
            own = (size - common) // 2
            a, b = np.sort(values[: common + own]), np.sort(np.delete(values, np.s_[common : common + own]))
            first = 4 * i + 2 * j
            rows += [(first + k, s.tolist(), near_duplicates._bit_map(s).tolist()) for k, s in enumerate([a, b])]
            pairs.append((first, first + 1))
    sets = spark.createDataFrame(rows, "id long, shingles array<long>, bits array<long>")
    kept = {r.a for r in near_duplicates._likely(spark.createDataFrame(pairs, "a long, b long"), sets, exact=True).collect()}
    assert {0, 4, 8, 12} <= kept
    assert 10 not in kept


def test_long_rows_stay_in_place_while_the_ids_are_few(spark, monkeypatch):
    """Whole texts and sketches are picked without a shuffle, however large their table is; many ids give the same rows."""
    monkeypatch.setattr(near_duplicates, "_SENT_IDS", 10)
    rows = spark.range(1000).selectExpr("id", "repeat('x', 100) AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for n, shuffled in [(10, False), (11, True)]:
            found = near_duplicates._among(rows, spark.range(n).select("id"))
            assert sorted(r.id for r in found.collect()) == list(range(n))
            assert ("SortMergeJoin" in found._jdf.queryExecution().toString()) == shuffled
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("limits", [{}, {"crowded": 2, "runs_per_bucket": 40}])
def test_repeated_bytes_equal_brute_force(docs, limits):
    rows = {r.doc_id: (r.text or "").encode() for r in docs.collect() if r.doc_id is not None}
    seen, expected = set(), {}
    for d in sorted(rows):
        data, gone = rows[d], np.zeros(len(rows[d]), dtype=bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        expected[d] = (int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = repeated_passages.remove_repeated_passages(docs, **limits).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found if r.doc_id is not None} == expected


def test_a_passage_in_many_texts_is_not_gathered_in_one_task(spark, monkeypatch):
    """Made-up texts that share one passage between words of their own."""
    passage = " ".join(f"shared{i}" for i in range(20))
    docs = spark.createDataFrame([(i, f"{i * 7919:012d} {passage} {i * 104729:012d}") for i in range(60)], "doc_id long, text string")
    sort = repeated_passages._repeats

    def small(table):
        if table.num_rows > 20:
            raise MemoryError(f"{table.num_rows} pieces in one task")
        return sort(table)

    monkeypatch.setattr(repeated_passages, "_repeats", small)
    found = repeated_passages.remove_repeated_passages(docs, crowded=5, runs_per_bucket=10).collect()
    assert all((r.n_removed >= len(passage)) == (r.doc_id > 0) for r in found)


def _overlap(texts, items):
    """Hit words and items of every text by looking at each of its windows."""

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))

    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, bool(w))):
            windows[tuple(w[i : i + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        yield len(w), len(hit), sorted(found)


def test_benchmark_overlap_equals_looking_at_every_window(spark, docs, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text")
    short = spark.createDataFrame([(10**6, "JUST three"), (10**6 + 1, ""), (10**6 + 2, "g h")], items.schema)
    items = items.union(short)
    rows = contamination.find_benchmark_passages(docs, items).collect()
    expected = _overlap([r.document.text for r in rows], [tuple(r) for r in items.collect()])
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == list(expected)
    assert sum(r.n_hit > 0 for r in rows) > 5
    assert contamination.find_benchmark_passages(docs.limit(0), items).count() == 0


def test_a_long_text_of_one_benchmark_word(spark):
    """Made up: every place of a long text may start the same window."""
    n = 400_000
    docs = spark.createDataFrame([(1, "again " * n), (2, "again " * 9)], "doc_id long, text string")
    items = spark.createDataFrame([("x", "again " * 12), ("y", "again " * 11 + "end")], "item_id string, text string")
    found = {r.document.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.find_benchmark_passages(docs, items).collect()}
    assert found == {1: (n, n, ["x", "y"]), 2: (9, 0, [])}


def test_pipeline_stages_keep_their_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
