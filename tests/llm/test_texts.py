"""Per-document operators on small made-up texts, against plain versions and exact round trips."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waymark.llm import contamination, html_text, label_model, language, packing, personal_data, quality, token_counts, vocabulary

SCHEMA = "doc_id long, text string, score string, kept int, lang string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, repeated and long texts, and columns named like results."""
    texts = [None, "", " \n\t", "one two", "one two", "é" * 5000 + " x", "word " * 30000, "a\x00b ~ ñ\n\nlast"]
    rows = [(i if i != 3 else None, t, "clash", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def ranks_path():
    return packing.default_vocabulary()


def test_encoding_equals_the_tokenizer(ranks_path):
    reference = Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path), "byte_bpe_50k.json"))
    encode = vocabulary.Encoder(vocabulary.read_ranks(ranks_path))
    rng = random.Random(5)
    parts = [*"ab'sDl \n\t\x85\xa0é½01.,#中<|endoftext|>", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(50))) for _ in range(2000)]
    for text in [*texts, "", " ", "  x ", "tail "]:
        ids = encode.encode(text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert encode.widths[ids].sum() == len(text.encode())


def test_packing_loses_nothing_and_leaves_no_gaps(spark, odd_docs, ranks_path):
    found = packing.pack(packing.pieces(odd_docs.select("doc_id", "text"), ranks_path)).collect()
    encode = vocabulary.Encoder(vocabulary.read_ranks(ranks_path))
    expected = sorted(len(encode.encode(r.text)) + 1 for r in odd_docs.collect())
    assert sum(r.length for r in found) == sum(expected)
    rows = {}
    for r in found:
        rows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in rows.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
        assert sum(n for _, n in places) <= packing.CAPACITY
    assert any(r.doc_id == 0 and r.length == 1 and r.ids_crc32 == zlib.crc32(bytes(4)) for r in found)
    assert packing.pack(packing.pieces(odd_docs.select("doc_id", "text").limit(0), ranks_path)).count() == 0


def test_packing_plan_is_close_to_the_least_possible():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.clip(rng.lognormal(6, 0.8, 20000).astype(int), 1, 2048), minlength=2049)
    plan = packing.plan_rows(counts)
    used = np.zeros_like(counts)
    for pattern, times in plan:
        assert sum(length * n for length, n in pattern) <= 2048
        for length, n in pattern:
            used[length] += n * times
    assert (used == counts).all()
    assert sum(times for _, times in plan) <= 1.01 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_packing_pattern_replaces_lengths_that_have_run_out():
    lengths, prices = np.array([300, 500]), np.array([0.3, 0.9])
    best = packing.worth_of_room(lengths, prices, 1100)
    assert packing.best_pattern(1, lengths, prices, np.array([5, 2]), best, 1100) == {1: 2}
    assert packing.best_pattern(1, lengths, prices, np.array([5, 1]), best, 1100) == {1: 1, 0: 2}


def test_packing_covers_many_scarce_lengths_by_full_rows():
    counts = np.zeros(2049, dtype=np.int64)
    counts[1:2048] = 1  # every length once: the rows can all be full
    plan = packing.plan_rows(counts)
    assert sum(times for _, times in plan) <= 1024 + 1
    assert sorted(length for pattern, _ in plan for length, _ in pattern) == list(range(1, 2048))


def test_line_tokens_sum_to_the_whole_text(odd_docs, ranks_path):
    encode = vocabulary.Encoder(vocabulary.read_ranks(ranks_path))
    expected = sum(len(encode.encode(r.text)) for r in odd_docs.collect())
    for rule in (token_counts.FIRST, token_counts.LAST, token_counts.MOST):
        assert token_counts.line_tokens(odd_docs, ranks_path, rule).agg(F.sum("n_tokens")).first()[0] == expected
    one, crossing = token_counts.attribute(np.array([2, 3, 1]), np.array([0, 3, 6]), token_counts.MOST)
    assert (one.tolist(), crossing.tolist()) == ([1, 2], [0, 1])


def test_pages_read_as_shown():
    page = """<title>no</title><ul><li>One<li>Two<ol start=3><li>a<li>b</ol></ul><p>Hi <b>bo</b>ld&amp;<p>Next<br>line
    <div style="display:none">no</div><table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3</table><script>"<p>no"</script>end"""
    assert html_text.visible_text(page) == (
        "- One\n- Two\n  3. a\n  4. b\n\nHi bold&\n\nNext\nline\n\nName      | Qty\nApple pie | 3\n\nend"
    )
    for odd in (None, "", "<!-- x", "<script>", "</p></td>"):
        assert html_text.visible_text(odd) == ""
    assert html_text.visible_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<html><head><title>T</title><h1>Hi</h1><p>Text.", "Hi\n\nText."),
        ("<html><head>\n<meta charset=utf-8><style>p {}</style>\nBare <b>text</b>", "Bare text"),
        ("<head><noscript><img src=x></noscript><title>T</title></head><body>Text", "Text"),
    ],
)
def test_content_ends_an_open_head(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<a title="a hidden gem">one</a> <b class="hidden md:block">two</b> <i data-x="display:none">three</i>', "one two three"),
        ("a<b hidden>no</b><b HIDDEN=''>no</b><b style='color:red; display : none'>no</b><b style=visibility:hidden>no</b>z", "az"),
        ('<p>a <svg width="5"/> b <svg><title/><path d="M0"/><text>Jan</text><text>Feb</text><desc>no</desc></svg> c', "a b Jan Feb c"),
        ("<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>", "x=1"),
        ("<div/>still <a href=x/>shown", "still shown"),
    ],
)
def test_only_what_browsers_hide_is_left_out(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div>" * 600 + "<script>var x=1</script><p hidden>secret</p><p>shown", "shown"),
        ("<b>" * 20000 + "x</i></b><b style='display:none'>y</b>", "x"),
        (f"<table><tr><td>{'long ' * 12}end<td>1<tr><td>b<td>2</table>", f"{'long ' * 12}end | 1\n{'b':63} | 2"),
        ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab    | c\n1 | 2 | 3"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a | b\n  | c\nd | e"),
        ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a | b\n  | c\n  | d"),
        ("<table><tr><td>x<td><table><tr><td>1<td>2<tr><td>3<td>4</table></table>", "x | 1 | 2\n  | 3 | 4"),
        ("<p style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no</p>", "yes"),
        ("<details>no<summary>Sum</summary><p>no</p></details><details open><summary>S</summary>yes</details>", "Sum\nS\nyes"),
        ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
        ("<ol><li value=5>a<li>b<li value='-1'>c</ol>", "5. a\n6. b\n-1. c"),
    ],
)
def test_layout_at_any_depth_and_width(page, text):
    assert html_text.visible_text(page) == text


def test_pages_without_rows_and_with_odd_ones(spark):
    schema = "page_id long, html string, text string"
    assert html_text.extract_text(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(None, None, "old"), (1, "<p>new", "old"), (1, "<p>new", "old")], schema)
    assert [tuple(r) for r in html_text.extract_text(rows).collect()] == [(None, ""), (1, "new"), (1, "new")]


def test_texts_without_letters_have_no_language():
    model = language.LanguageModel(("de", "en"), (b"der die das und " * 20, b"the and of with " * 20))
    for text in ("\u00bd \u00b2 \u2460", "12 _ !", "\u0301", "", None):
        assert model.predict(text)[0] == "und"
    assert model.predict("the and of")[0] == "en"
    assert language._letters("\u0939\u093f\u0928\u094d\u0926\u0940 1") == "\u0939\u093f\u0928\u094d\u0926\u0940 "


def test_personal_data_equals_the_plain_patterns():
    rng = random.Random(3)
    for _ in range(20000):
        text = "".join(rng.choice("a.@-+12 0(5)%_x") for _ in range(rng.randrange(40)))
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s for s in personal_data.plain_spans(text) if s[0] in ("email", "phone")] == sorted(expected, key=personal_data._order)


@pytest.mark.parametrize(  # invented addresses and numbers
    ("text", "masked"),
    [
        ("mail jo.doe (at) example (dot) com now", "mail [EMAIL] now"),
        ("jo at example dot com", "[EMAIL]"),
        ("write jοhn@exаmple.com", "write [EMAIL]"),
        ("call plus one four six four five five five nine eight eight seven ok", "call [PHONE] ok"),
        ("look at the dot on it, meet me at example.com", "look at the dot on it, meet me at example.com"),
        ("4111 1111 1111 1111 and 10.0.0.255", "[CARD] and [IP]"),
        ("from 10[.]0[.]0[.]1, 192 dot 168 dot 0 dot 1 and 10.1(dot)2.3 on", "from [IP], [IP] and [IP] on"),
        ("300[.]1[.]1[.]1 or 1 dot 2 dot 3", "300[.]1[.]1[.]1 or 1 dot 2 dot 3"),
        ("anna at firma dot pl, jo at mail dot example dot dev", "[EMAIL], [EMAIL]"),
        ("look at the dot in the middle", "look at the dot in the middle"),
        (None, None),
    ],
)
def test_disguised_personal_data_is_masked_in_place(text, masked):
    assert personal_data.mask(text) == masked


def test_classifiers_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.85


def test_classifiers_without_text_or_training(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, label string")
    model = language.train_languages(odd_docs.select("doc_id", "text"), none)
    assert {r.lang_pred for r in language.identify_language(odd_docs, model).collect()} == {"und"}
    untrained = quality.train_quality(odd_docs.select("doc_id", "text"), none.withColumn("label", F.lit(1)))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_docs, untrained).collect())


def test_rules_count_exactly_and_judge_every_row(spark, odd_docs):
    rows = {r.doc_id: r for r in label_model.quality_by_rules(odd_docs).collect()}
    assert (rows[0].n_words, rows[0].kept) == (0, False)
    assert (rows[6].n_words, rows[6].n_repeat_words, rows[6].base_failed) == (30000, 30000, True)
    assert (rows[5].word_chars, rows[7].n_symbols) == (5001, 0)
    assert label_model.quality_by_rules(odd_docs).count() == odd_docs.count()
    assert label_model.quality_by_rules(odd_docs.limit(0)).count() == 0


def test_benchmark_windows_in_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Σίσυφος one TWO"), (2, None), (3, ""), (None, "x one two y"), (4, "hi " * 30), (4, "One two"), (5, ",,")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame(
        [(2, "one two"), (3, "HI " * 12), (4, None), (5, "?!"), (2, "one two"), (None, "one"), (6, "k")], "item_id long, text string"
    )
    got = [(r.document.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination.find_benchmark_passages(docs, items).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 3, 2, ["2"]), (2, 0, 0, []), (3, 0, 0, []), (None, 4, 2, ["2"]), (4, 30, 30, ["3"]), (4, 2, 2, ["2"]), (5, 0, 0, [])], key=str
    )
