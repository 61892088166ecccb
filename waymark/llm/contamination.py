"""Benchmark passages inside documents, found exactly and with built-in functions only.

A benchmark item is contained in a document if the document has a window of
ten consecutive item words. A window can only occur where all its word
shingles do, so one of them is enough to look for: the rarest. The search is a
prefix-filtered set join whose prefix is one shingle long:

1. the documents' shingles are joined with those of the benchmark; what is
   left tells how often each occurs,
2. every window is looked up by its rarest shingle, at the place it must have,
3. each candidate is compared word by word with the text.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.tasks import documents, saved
from waymark.tables import table_path

WINDOW = 10
SHINGLE = 3

#: ASCII other than digits and letters separates words; every other character is part of one.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _folded(text: Column) -> Column:
    """Without case in any script, which finds all that equals without A-Z, and is cheap; both forms of sigma are one."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _small_letters(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _SMALL)


def _key(words: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(width)])


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct window of every item, as (``item_id``, ``window``); a shorter item is one window."""
    words = items.where(F.col("item_id").isNotNull()).select("item_id", _words(_small_letters(F.col("text"))).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, F.lit(window)).alias("window"))
        .distinct()
    )


def _shingle_hits(texts: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """Where the documents have one of the given shingles of ``width`` words."""
    placed = texts.select("id", _words(_folded(F.col("text"))).alias("words")).select("id", "words", F.posexplode("words").alias("at", "word"))
    return (
        placed.where(F.col("at") + width <= F.size("words"))
        .select("id", "at", _key(F.col("words"), F.col("at"), width).alias("key"))
        .join(keys.where(F.col("width") == width).select("key"), "key")
        .select("id", "at", "key", F.lit(width).alias("width"))
    )


def _candidates(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Per document id, the windows that may occur in it, each once with all the places where it may start."""
    windows = saved(item_windows(items, window), "benchmark-windows")
    width = F.least(F.size("window"), F.lit(SHINGLE))
    folded = F.transform("window", _folded)
    placed = windows.select("item_id", "window", folded.alias("folded"), width.alias("width")).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("width"))).alias("offset")
    )
    key = functools.reduce(
        lambda other, n: F.when(F.col("width") == n, _key(F.col("folded"), F.col("offset"), n)).otherwise(other),
        range(1, SHINGLE + 1),
        F.lit(None).cast("long"),
    )
    shingles = placed.select("item_id", "window", "width", "offset", key.alias("key"))
    keys = shingles.select("key", "width").distinct()
    widths = sorted(r["width"] for r in windows.select(width.alias("width")).distinct().collect()) or [SHINGLE]  # at most SHINGLE values
    hits = saved(functools.reduce(DataFrame.unionAll, [_shingle_hits(texts, keys, n) for n in widths]), "benchmark-shingles")
    frequency = hits.groupBy("key", "width").agg(F.count(F.lit(1)).alias("times"))
    rarest = (
        shingles.join(frequency, ["key", "width"], "left")
        .groupBy("item_id", "window", "width")
        .agg(
            F.min_by(F.struct("key", "offset"), F.struct(F.coalesce("times", F.lit(0)), "key", "offset")).alias("rarest"),
            F.min(F.coalesce("times", F.lit(0))).alias("times"),
        )
        .where(F.col("times") > 0)  # one shingle that no document has rules the window out
        .select("item_id", "window", "width", "rarest.key", "rarest.offset")
    )
    start = F.col("at") - F.col("offset")
    return (
        hits.join(rarest, ["key", "width"])
        .where(start >= 0)
        .groupBy("id", "item_id", "window")
        .agg(F.collect_list(start).alias("starts"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("item_id", "window", "starts")).alias("candidates"))
    )


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark the words of every document that lie in a window of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Returns one row per row of ``docs``: ``document`` (all its columns as a
    struct, so that none can clash), ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``items`` (ids of the items with one, as
    sorted strings). Null and empty texts have no words. Rows with a null or
    repeated ``doc_id`` are each judged by their own text. Items without words
    or without an id match nothing.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    found = _candidates(texts, items, window).withColumnRenamed("id", "found_id")
    rows = docs.select(F.struct("*").alias("document"))
    read = (
        rows.join(found, F.col("document.doc_id").eqNullSafe(F.col("found_id")), "left")
        .select("document", _words(F.col("document.text")).alias("words"), "candidates")
    )

    def occurrences(c: Column) -> Column:
        size = F.size(c["window"])
        starts = F.filter(c["starts"], lambda at: F.transform(F.slice("words", at + 1, size), _small_letters) == c["window"])
        return F.struct(c["item_id"].cast("string").alias("item_id"), size.alias("size"), starts.alias("starts"))

    def passages(c: Column) -> Column:
        return F.transform(c["starts"], lambda at: F.struct(at.alias("start"), (at + c["size"]).alias("end")))

    def lengthen(seen: Column, passage: Column) -> Column:
        more = F.greatest(passage["end"] - F.greatest(passage["start"], seen["end"]), F.lit(0))
        return F.struct((seen["words"] + more).alias("words"), F.greatest(seen["end"], passage["end"]).alias("end"))

    found_here = F.filter(F.transform(F.coalesce("candidates", F.array()), occurrences), lambda c: F.size(c["starts"]) > 0)
    confirmed = read.select("document", F.size("words").cast("long").alias("n_words"), found_here.alias("hits"))
    in_order = F.sort_array(F.flatten(F.transform("hits", passages)))
    return confirmed.select(
        "document",
        "n_words",
        F.aggregate(in_order, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lengthen)["words"].cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("hits", lambda c: c["item_id"]))).alias("items"),
    )


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    docs = documents(spark, folder).select("doc_id", "text")
    return find_benchmark_passages(docs, benchmark_items(spark, folder)).select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` table of a data folder."""
    return spark.read.parquet(table_path(folder, "benchmark")).select("item_id", "text")
