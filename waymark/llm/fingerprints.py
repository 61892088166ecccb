"""Fingerprints of texts by winnowing, with built-in functions only.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` runs in a row
the least hash is chosen, the rightmost where several are least. Neighbouring
windows mostly choose the same run, so about two in ``WINDOW + 1`` are kept.
Two texts that share ``WINDOW + GRAM - 1`` words in a row have a window in
common and so choose the same run in it: such a match is never missed, and
the kept positions tell where it is.

A word is a run of characters without white space. Scripts that do not
separate words count by character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 8

_UNSPACED = r"\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[{_UNSPACED}]|[^\s\p{{Z}}{_UNSPACED}]+"

#: A hash and its position travel as one number: the hash above, and below what is left to this position.
_LAST = (1 << 31) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The chosen runs of a text as an array of ``hash`` and ``word`` (the number of its first word, from 0), in order.

    A text of fewer than ``gram`` words is one run, one with fewer runs than
    ``window`` (2 at least) one window. Null texts and texts without words have none.
    """

    def run(hashes: Column, at: Column) -> Column:
        run_hash = F.xxhash64(*[F.get(hashes, at + i) for i in range(gram)])
        return F.shiftleft(run_hash, 32).bitwiseOR((F.lit(_LAST) - at).cast("bigint"))

    def starts(items: Column, width: int) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(items) - width, F.lit(0)))

    def least(runs: Column) -> Column:
        return F.transform(starts(runs, window), lambda at: F.least(*[F.get(runs, at + i) for i in range(window)]))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    hashed = F.transform(words, lambda word: F.xxhash64(word))
    chosen = _with(hashed, lambda h: F.when(F.size(h) > 0, _with(F.transform(starts(h, gram), lambda at: run(h, at)), least)))
    return F.transform(
        F.coalesce(F.array_distinct(chosen), F.array().cast("array<bigint>")),
        lambda c: F.struct(
            F.shiftright(c, 32).cast("int").alias("hash"), (F.lit(_LAST) - c.bitwiseAND(F.lit(_LAST))).cast("int").alias("word")
        ),
    )


def hashes(print_: Column) -> Column:
    """The different hashes of a fingerprint."""
    return F.array_distinct(print_["hash"])


def likeness(a: Column, b: Column) -> Column:
    """The share of common ones among the hashes of two fingerprints (see :func:`hashes`), from 0 to 1; 1 if both have none."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def as_text(print_: Column) -> Column:
    """A fingerprint as text: hexadecimal hash and position of each run, such as ``0a1b2c3d@17``, joined by commas."""

    def entry(run: Column) -> Column:
        return F.concat(F.lpad(F.hex(run["hash"].cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"), F.lit("@"), run["word"].cast("string"))

    return F.lower(F.array_join(F.transform(print_, entry), ","))


def shared_runs(a: Column, b: Column) -> Column:
    """Where two fingerprints meet: an array of ``a`` and ``b``, the first words of each run that both chose."""

    def meeting(run: Column) -> Column:
        partners = F.filter(b, lambda other: other["hash"] == run["hash"])
        return F.transform(partners, lambda other: F.struct(run["word"].alias("a"), other["word"].alias("b")))

    return F.flatten(F.transform(a, meeting))


def fingerprint_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Documents with the fingerprint of their whole ``text`` in the column ``fingerprint``, which replaces one of that name.

    Rows are independent of each other: repeated rows and null ids keep theirs.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), gram, window))
