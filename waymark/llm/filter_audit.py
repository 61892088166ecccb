"""How five text filters overlap, and what each costs in every order they could run in.

Each text is read once by a byte transducer: a table gives what every byte of
UTF-8 puts out (part of a word, capital, symbol, start of a code point), and
the machine's state, inside or between words, is carried from block to block.
Words go into a hash table as they end, compared byte by byte when their
hashes meet, so distinct words are counted exactly. What leaves the task is
five bits and a digest per document; all orders of the filters are then
worked out from the number of documents per set of failed filters.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.llm.tasks import documents, map_texts, saved
from waymark.tables import table_path

#: Too short, repetitive, shouting, full of symbols, and a copy of an earlier text.
FILTERS = "ABCDE"
FEWEST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"

#: Bytes that go through the transducer at once.
BLOCK = 1 << 20

_WORD, _CAPITAL, _SYMBOL, _CODE_POINT = 1, 2, 4, 8


def _outputs() -> np.ndarray:
    """What the transducer puts out for each of the 256 bytes."""
    table = np.full(256, _WORD | _CODE_POINT, dtype=np.uint8)
    table[0x80:0xC0] = _WORD  # inside a code point
    table[[0x20, *range(0x09, 0x0E)]] = _CODE_POINT
    table[ord("A") : ord("Z") + 1] |= _CAPITAL
    table[list(SYMBOLS)] |= _SYMBOL
    return table


_OUTPUTS = _outputs()


def text_counts(data: bytes) -> dict[str, int]:
    """Words, distinct words, capitals, symbols and code points of one UTF-8 text."""
    words, capitals, symbols, code_points = 0, 0, 0, 0
    table: set[bytes] = set()
    inside, start = False, 0  # the state: whether a word is open, and where it began
    for at in range(0, len(data), BLOCK):
        out = _OUTPUTS[np.frombuffer(data, np.uint8, min(BLOCK, len(data) - at), at)]
        capitals += int(np.count_nonzero(out & _CAPITAL))
        symbols += int(np.count_nonzero(out & _SYMBOL))
        code_points += int(np.count_nonzero(out & _CODE_POINT))
        in_word = (out & _WORD).astype(bool)
        changes = (np.flatnonzero(np.diff(in_word, prepend=inside)) + at).tolist()
        if inside:
            changes.insert(0, start)
        inside = bool(in_word[-1])
        if inside:
            start = changes.pop()
        table.update([data[s:e] for s, e in zip(changes[::2], changes[1::2], strict=True)])
        words += len(changes) // 2
    if inside:
        table.add(data[start:])
        words += 1
    return {"words": words, "distinct": len(table), "capitals": capitals, "symbols": symbols, "code_points": code_points}


def failed_filters(data: bytes) -> int:
    """The filters a text fails by itself, one bit each from ``A`` up."""
    n = text_counts(data)
    failed = (
        n["words"] < FEWEST_WORDS,
        100 * n["distinct"] < LEAST_DISTINCT_PERCENT * n["words"],
        100 * n["capitals"] > MOST_CAPITALS_PERCENT * n["code_points"],
        n["symbols"] > 0,
    )
    return sum(1 << i for i, f in enumerate(failed) if f)


def _judge(texts: list[str | None]) -> dict[str, list]:
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    return {
        "fails": [failed_filters(d) for d in encoded],
        "digest": [hashlib.blake2b(d, digest_size=16).digest() for d in encoded],
    }


def document_failures(docs: DataFrame, part: str = "lang") -> DataFrame:
    """Which filters each document fails: ``id``, ``part``, ``fails`` (a bit per filter, ``A`` lowest).

    A document fails the last filter when a document with a smaller id has the
    same text. Null texts are empty. A document without an id is nobody's
    copy, and rows that repeat an id with its text are not copies of each other.
    """
    named = docs.select(F.col("doc_id").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    judged = saved(map_texts(named, _judge, "fails int, digest binary", dropped=("text",)), "filter-failures")
    # One row per text, so that joining by id and text meets no crowded key.
    firsts = judged.where(F.col("id").isNotNull()).groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("id").isNotNull() & F.col("first").isNull(), F.lit(1 << FILTERS.index("E"))).otherwise(F.lit(0))
    return judged.join(firsts, ["id", "digest"], "left").select("id", "part", F.col("fails").bitwiseOR(copy).alias("fails"))


def _orders(spark: SparkSession) -> DataFrame:
    """Every order of the filters, one row per step: the filter of the step and the set of those before it."""
    rows = []
    for order in itertools.permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            rows.append(("".join(FILTERS[i] for i in order), step, before, f))
            before |= 1 << f
    return spark.createDataFrame(rows, "filter_order string, step int, before int, filter int")


def _count(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(F.lit(0))).cast("long")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes at each step of every order, per value of the column ``part``.

    ``docs`` has ``doc_id``, ``text`` and the column ``part`` (null: empty);
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Returns ``part``,
    ``filter_order``, ``step`` and counts of documents:

    * ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
      filter but removed earlier), ``unique_fails`` (failing no other filter);
    * ``good_lost``, ``toxic_lost``: removed documents labelled good or toxic;
    * ``shapley``: what the filter removes, summed over all orders. Divided by
      their number it is the filter's fair share of all removals.

    Parts without a failing document have their zeros; a table without
    documents gives no row. Of repeated labels of one document, any counts.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    sets = (
        document_failures(docs, part)
        .join(marks, "id", "left")
        .groupBy("part", "fails")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    everything = (1 << len(FILTERS)) - 1
    bit = F.expr("shiftleft(1, filter)")
    fails, before = F.col("fails"), F.col("before")
    failing = fails.bitwiseAND(bit) > 0
    in_time = fails.bitwiseAND(before) == 0
    cases = (
        sets.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(everything))))
        .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(FILTERS) - 1))))
        .where(before.bitwiseAND(bit) == 0)
        .groupBy("part", "before", "filter")
        .agg(
            _count("n", in_time & ~failing).alias("kept"),
            _count("n", in_time & failing).alias("removed"),
            _count("n", ~in_time & failing).alias("redundant"),
            _count("n", fails == bit).alias("unique_fails"),
            _count("good", in_time & failing).alias("good_lost"),
            _count("toxic", in_time & failing).alias("toxic_lost"),
        )
    )
    # So many orders have just these filters before this one.
    earlier = F.bit_count("before")
    orders = F.factorial(earlier) * F.factorial(F.lit(len(FILTERS) - 1) - earlier)
    shapley = F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "filter"))
    steps = F.broadcast(_orders(docs.sparkSession))  # 600 rows
    return cases.withColumn("shapley", shapley).join(steps, ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit of a data folder's documents per language."""
    return audit_filters(documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))
