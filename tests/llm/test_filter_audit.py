"""The filter audit against running every order of the filters over the documents one by one."""

import collections
import itertools
import random
import re

import pytest

from waymark.llm import filter_audit

DOCS = "doc_id long, text string, lang string, kept int"
LABELS = "doc_id long, quality int, toxic int"


def _made_up():
    """Made-up texts that fail every set of filters, with copies, nulls, repeated rows and a column named like a result."""
    rng = random.Random(5)
    rows = []
    for i in range(160):
        words = [f"w{rng.randrange(10**6)}é" for _ in range(rng.choice([3, 99, 100, 130]))]
        if rng.random() < 0.4:
            words = [w if j % 3 else "same" for j, w in enumerate(words)]
        if rng.random() < 0.4:
            words = [w.upper() * 2 for w in words]
        if rng.random() < 0.4:
            words.append(rng.choice("#$%&*|"))
        rows.append([i, rng.choice([" ", "\n", "  ", "\v"]).join(words), rng.choice(["de", "en", None, ""]), 1])
    for i in range(0, 160, 4):
        rows[i][1] = rows[rng.randrange(160)][1]
    return [tuple(r) for r in rows] + [(500, None, "de", 1), (501, "", "de", 1), (None, "", "xx", 1), (rows[7][0], *rows[7][1:])]


def _fails(text, doc_id, firsts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and firsts[text] < doc_id,
    }
    return {f for f, failed in found.items() if failed}


def test_every_order_equals_running_the_filters(spark):
    rows = _made_up()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 160, 3)] + [(500, None, None)]
    marks = {i: (q, t) for i, q, t in labels}
    firsts = {}
    for i, text, _, _ in rows:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    parts = collections.defaultdict(list)
    for i, text, lang, _ in rows:
        parts[lang or ""].append((_fails(text or "", i, firsts), *marks.get(i, (None, None))))
    expected, shapley = {}, collections.Counter()
    for part, members in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                removed = [m for m in left if f in m[0]]
                failing = sum(f in m[0] for m in members)
                left = [m for m in left if f not in m[0]]
                shapley[part, f] += len(removed)
                expected[part, "".join(order), step] = (
                    len(left), len(removed), failing - len(removed), sum(m[0] == {f} for m in members),
                    sum(m[1] == 1 for m in removed), sum(m[2] == 1 for m in removed),
                )
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == expected
    assert len(found) == len(expected)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert all(sum(expected[p, "ABCDE", s][1] for s in range(1, 6)) for p in parts if p != "xx")


def test_no_documents_no_rows(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


@pytest.mark.parametrize("block", [1, 2, 7, 1 << 20])
def test_counts_do_not_depend_on_blocks(monkeypatch, block):
    monkeypatch.setattr(filter_audit, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(200):
        text = "".join(rng.choice("ab Aé\n𝄞#\t ") for _ in range(rng.randrange(30)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert filter_audit.text_counts(text.encode()) == {
            "words": len(words), "distinct": len(set(words)), "capitals": text.count("A"),
            "symbols": text.count("#"), "code_points": len(text),
        }
