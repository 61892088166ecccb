"""Quality rules combined by weak supervision.

Each rule votes good, bad or abstains. How reliable the rules are is not set
by hand: expectation-maximisation estimates, from how the rules agree over all
documents, how often each errs on good and on bad texts, and every
document gets the posterior probability of being good.

The number of different vote patterns is bounded by the rules (3 to the power
of their number), so Spark counts the patterns over all documents and only
these counts reach the driver. The posterior is a plain column expression.
"""

from __future__ import annotations

import functools
import itertools
import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.hashing import distinct, shingles, text_bytes, words
from waymark.llm.tasks import documents, identified_texts, map_texts, saved

GOOD, BAD, ABSTAIN = 1, -1, 0

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_MARKS = np.isin(_BYTES, list(string.punctuation.encode()))
#: Bytes that begin a character of a word: neither white space nor the rest of a longer character.
_WORD_CHARACTERS = ~np.isin(_BYTES, list(b" \t\n\v\f\r")) & ((_BYTES & 0xC0) != 0x80)

MEASURES = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_upper long, n_marks long, n_distinct_words long"""


def _repeated_words(hashes: np.ndarray, width: int = 5) -> int:
    """Words inside any run of ``width`` words that occurs at least twice in the text."""
    if len(hashes) < width + 1:
        return 0
    runs = shingles(hashes, width)
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    twice = np.isin(runs, again)
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def _measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    data = text_bytes(text)
    hashes, _, _ = words(data, lower=False)
    found = np.bincount(data, minlength=256)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(" \t\v\f\r"):
            seen.add(line)
    return (
        len(hashes),
        int(found[_WORD_CHARACTERS].sum()),
        int(found[_SYMBOLS].sum()),
        repeated_lines,
        _repeated_words(hashes),
        int(found[_UPPER].sum()),
        int(found[_MARKS].sum()),
        len(distinct(hashes)),
    )


def _measures(texts: list[str | None]) -> dict[str, list]:
    names = [part.split()[0] for part in MEASURES.split(",")]
    return dict(zip(names, map(list, zip(*map(_measure, texts), strict=True)), strict=True))


def measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Append the counts that the rules look at, over whole texts. A null text counts as empty: all zeros."""
    return map_texts(docs, _measures, MEASURES, text_column, dropped=(text_column,))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, F.lit(BAD)).when(good, F.lit(GOOD)).otherwise(F.lit(ABSTAIN))


def rule_votes() -> dict[str, Column]:
    """The rules, as votes over the columns of :func:`measures`."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "length": _vote(F.col("n_words") < 10, F.col("n_words") >= 40),
        "word_length": _vote((chars / n < 2) | (chars / n > 25), (chars / n >= 3) & (chars / n <= 12)),
        "symbols": _vote(F.col("n_symbols") > 0.2 * n, F.col("n_symbols") < 0.02 * n),
        "repeated_lines": _vote(F.col("n_dup_lines") > 3, F.col("n_dup_lines") == 0),
        "repeated_runs": _vote(F.col("n_repeat_words") > 0.2 * n, F.col("n_repeat_words") < 0.05 * n),
        "capitals": _vote(F.col("n_upper") > 0.4 * chars, F.col("n_upper") < 0.15 * chars),
        "marks": _vote(F.col("n_marks") > 0.25 * chars, F.col("n_marks") < 0.1 * chars),
        "variety": _vote(F.col("n_distinct_words") < 0.15 * n, F.col("n_distinct_words") > 0.4 * n),
    }


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``patterns`` has a row of votes per pattern, ``counts`` how many documents
    cast it. Returns the log odds of good before any vote, and per rule the log
    odds that a bad, abstaining or good vote adds. The starting guess takes texts
    with a bad vote for mostly bad, since each rule looks for another fault; this
    also fixes which of the two classes is the good one.
    One pseudo-document per cell keeps unseen votes finite.
    """
    n_rules = patterns.shape[1]
    if not counts.sum():
        return 0.0, np.tile([-1.0, 0.0, 1.0], (n_rules, 1))
    cast = np.stack([patterns == v for v in (BAD, ABSTAIN, GOOD)], axis=2).astype(float)
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = [counts * (1 - good), counts * good]
        shares = []
        for w in weights:
            cells = np.einsum("p,prv->rv", w, cast[:, :, [0, 2]]) + 1.0
            shares.append(cells / cells.sum(axis=1, keepdims=True))
        ratio = np.log(shares[1]) - np.log(shares[0])
        # A good vote never speaks against a text, nor a bad vote for it; to abstain says nothing.
        added = np.stack([np.minimum(ratio[:, 0], 0), np.zeros(n_rules), np.maximum(ratio[:, 1], 0)], axis=1)
        prior = float(np.log(weights[1].sum() + 1) - np.log(weights[0].sum() + 1))
        odds = np.clip(prior + np.einsum("prv,rv->p", cast, added), -50, 50)
        now = 1 / (1 + np.exp(-odds))
        if np.abs(now - good).max() < 1e-9:
            break
        good = now
    return prior, added


def quality_by_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Judge every document by rules whose reliability is estimated from the documents themselves.

    Returns one row per input row: ``doc_id``, the counts of :func:`measures`,
    ``base_failed`` (under 10 words, or over 20 % of the words in repeated
    5-word runs), ``quality`` (posterior probability of a good text) and
    ``kept`` (not ``base_failed`` and ``quality`` of at least 0.5). Null and
    empty texts have no words and fail; repeated rows and null ids are judged
    like any other row; an empty table gives an empty result.
    """
    counted = saved(measures(identified_texts(docs, id_column, text_column)), "quality-measures")
    votes = rule_votes()
    tallies = counted.groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()  # at most 3 ** rules rows
    patterns = np.array([row[:-1] for row in tallies], dtype=int).reshape(-1, len(votes))
    prior, added = fit_label_model(patterns, np.array([row[-1] for row in tallies], dtype=float))
    terms = [
        F.when(vote == BAD, F.lit(float(w[0]))).when(vote == GOOD, F.lit(float(w[2]))).otherwise(F.lit(float(w[1])))
        for vote, w in zip(votes.values(), added, strict=True)
    ]
    odds = functools.reduce(Column.__add__, itertools.chain([F.lit(prior)], terms))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, hard failures and verdict of the combined quality rules."""
    return quality_by_rules(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("quality"),
    )
