"""Packing token sequences: as few rows of fixed capacity as possible, nothing cut without need.

How many pieces there are of each length is a table of at most ``capacity``
rows, whatever the corpus. On it the driver solves the configuration linear
program by multiplicative weights: a pattern is a set of lengths that fit one
row together, and every piece must be covered by patterns. The larger the share
of a length that is still uncovered, the higher its price, and a knapsack that
takes no length oftener than it is left finds the patterns worth most. They are
used for whole rows at a time, so nothing is lost to rounding, and the steps go
on until three quarters of the pieces are covered. The rest, still a mixture of all
lengths, is filled best-fit, which wastes less of the last rows.
Which piece goes where then follows from its number among those of its length,
so the assignment itself is a join on small tables.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.ordering import with_row_number
from waymark.llm.tasks import documents, identified_texts, map_texts, saved
from waymark.llm.vocabulary import encoder, read_ranks

CAPACITY = 2048
SEPARATOR = 0
#: A step covers at most this part of the pieces of a length, then prices change.
STEP = 1 / 4
#: The part of all pieces that is left for the best-fit end.
REST = 1 / 4
#: Patterns worth this much less than the best of their step, or less full, wait for later prices.
TOLERANCE = 0.03

#: A pattern: how many pieces of which length share a row.
Pattern = tuple[tuple[int, int], ...]


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode whole texts, end each with the separator id, and cut only what exceeds ``capacity``.

    The first piece of a long document takes the remainder, so that all others
    are full. Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.
    A null or empty text is the separator alone.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))  # a fixed file of about a megabyte

    def cut(texts: list[str | None]) -> dict[str, list]:
        found = []
        for text in texts:
            ids = np.append(encoder(ranks.value).encode(text), SEPARATOR).astype("<u4")
            first = len(ids) % capacity or capacity
            bounds = [0, *range(first, len(ids) + 1, capacity)]
            found.append(
                [
                    {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))
                ]
            )
        return {"pieces": found}

    schema = "pieces array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
    return map_texts(docs, cut, schema, dropped=("text",)).select("doc_id", F.inline("pieces"))


def worth_of_room(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most that pieces can be worth in a room of 0 to ``capacity``, were there enough of each length."""
    best = np.zeros(capacity + 1)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        best[room] = max(best[room - 1], (best[room - lengths[:fitting]] + prices[:fitting]).max())
    return best


def best_pattern(
    first: int, lengths: np.ndarray, prices: np.ndarray, free: np.ndarray, best: np.ndarray, capacity: int
) -> dict[int, int]:
    """The pattern worth most around a piece of ``lengths[first]``, none taken oftener than ``free`` allows.

    Every further piece is the one that, with the :func:`worth_of_room` it
    leaves, is worth most among those still free. Keys are positions in ``lengths``.
    """
    free = free.copy()
    chosen: dict[int, int] = {}
    room, at = capacity, first
    while True:
        chosen[at] = chosen.get(at, 0) + 1
        free[at] -= 1
        room -= int(lengths[at])
        fitting = int(np.searchsorted(lengths, room, side="right"))
        if not free[:fitting].any():
            return chosen
        at = int(np.where(free[:fitting] > 0, prices[:fitting] + best[room - lengths[:fitting]], -1.0).argmax())


def _best_fit_pattern(left: np.ndarray, capacity: int) -> Pattern:
    """Longest piece first; then two pieces that fill the room exactly, or else the longest that fits."""
    chosen: dict[int, int] = {}
    free = left.copy()

    def take(length: int) -> int:
        free[length] -= 1
        chosen[length] = chosen.get(length, 0) + 1
        return length

    room = capacity - take(int(np.flatnonzero(free)[-1]))
    while room > 0:
        if free[room]:
            room -= take(room)
            continue
        a = np.arange(1, room // 2 + 1)
        both = np.flatnonzero((free[a] > (2 * a == room)) & (free[room - a] > 0))
        if len(both):
            small = int(a[both[0]])
            room -= take(room - small)
            room -= take(small)
            continue
        fitting = np.flatnonzero(free[: room + 1])
        if not len(fitting):
            break
        room -= take(int(fitting[-1]))
    return tuple(chosen.items())


def plan_rows(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Patterns and how many rows use each, covering every piece exactly once.

    ``counts[n]`` is the number of pieces of length n. The work depends on
    ``capacity`` and the different lengths, hardly on the number of pieces.
    """
    left, plan = counts.copy(), []
    while left.sum() > REST * counts.sum():
        lengths = np.flatnonzero(left)
        # A little more for long pieces, as short ones still fit later.
        prices = (lengths / capacity) ** 1.05 * np.exp(left[lengths] / counts[lengths])
        best = worth_of_room(lengths, prices, capacity)
        free = np.minimum(left[lengths], np.ceil(counts[lengths] * STEP).astype(np.int64))
        least, fullest, missed = 0.0, 0, 0
        for first in np.argsort(-(prices + best[capacity - lengths]), kind="stable").tolist():
            if not free[first]:
                continue
            chosen = best_pattern(first, lengths, prices, free, best, capacity)
            worth = sum(prices[at] * n for at, n in chosen.items())
            filled = sum(int(lengths[at]) * n for at, n in chosen.items())
            if worth < least or filled < fullest:
                missed += 1
                if missed > 30:  # what this step may still take no longer goes together well
                    break
                continue
            least, fullest = max(least, (1 - TOLERANCE) * worth), filled
            times = min(int(free[at]) // n for at, n in chosen.items())
            for at, n in chosen.items():
                free[at] -= times * n
                left[lengths[at]] -= times * n
            plan.append((tuple((int(lengths[at]), n) for at, n in chosen.items()), times))
    while left.any():
        pattern = _best_fit_pattern(left, capacity)
        times = min(int(left[length]) // n for length, n in pattern)
        for length, n in pattern:
            left[length] -= times * n
        plan.append((pattern, times))
    return plan


def _slots(plan: list[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, from, to, n, first row, offset): pieces of a length by number, and where a pattern puts them."""
    taken: dict[int, int] = {}
    rows, first = [], 0
    for pattern, times in plan:
        offset = 0
        for length, n in pattern:
            start = taken.get(length, 0)
            rows.append((length, start, start + times * n, n, first, offset))
            taken[length] = start + times * n
            offset += length * n
        first += times
    return rows


def pack(found: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign pieces to rows: adds ``sequence_id`` and ``offset``, gapless from 0 within every row.

    ``found`` needs ``length`` from 1 to ``capacity`` and the columns of
    :func:`pieces`; repeated documents are packed as often as they occur.
    """
    found = saved(found, "pieces")
    histogram = {r["length"]: r["count"] for r in found.groupBy("length").count().collect()}  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[list(histogram)] = list(histogram.values())
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])
    slots = [(length, int(before[length]) + a, int(before[length]) + b, *rest) for length, a, b, *rest in _slots(plan_rows(counts, capacity))]
    spark = found.sparkSession
    places = spark.createDataFrame(slots, "length long, from long, to long, n long, first_row long, base long")
    numbered = with_row_number(found, ["length", "doc_id", "piece", "ids_crc32"], "number").withColumn("number", F.col("number") - 1)
    nth = F.col("number") - F.col("from")
    # The places are bounded by the capacity and the pricing steps, not by the number of pieces.
    return numbered.join(F.broadcast(places), "length").where((F.col("number") >= F.col("from")) & (F.col("number") < F.col("to"))).select(
        *found.columns,
        (F.col("first_row") + F.floor(nth / F.col("n"))).alias("sequence_id"),
        (F.col("base") + (nth % F.col("n")) * F.col("length")).alias("offset"),
    )


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048."""
    return pack(pieces(identified_texts(documents(spark, folder)), default_vocabulary()))
