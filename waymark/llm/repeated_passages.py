"""Removing passages that occurred before, byte for byte, over the whole corpus.

A byte goes if it lies in a string of at least ``LENGTH`` bytes that also
starts earlier. A suffix array with its longest-previous-factor values tells
this, but one over all documents fits no machine. So the suffixes are dealt
out by content:

1. every window of ``LENGTH`` bytes is named by the smallest hash among its
   short grams. Neighbouring windows mostly share it, so a text becomes few
   runs of windows, and equal windows anywhere have the same name,
2. names that occur once are dropped. Of equal runs the first stays to be
   looked at, and all later ones are repeated as a whole,
3. what remains under one name is sorted as suffixes. In suffix order, with
   equal strings by position, a suffix whose predecessor agrees on ``LENGTH``
   bytes has an earlier match: its longest previous factor is long enough.

A passage that stands in many texts, each time between other words, leaves many
different runs under one name. Their windows are not sorted together: each is
named by a digest of its bytes, and the first place of every digest is found by
an aggregation, which holds one place a digest however often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from waymark.llm.hashing import gram_hashes, text_bytes
from waymark.llm.tasks import documents, identified_texts, map_texts, saved

LENGTH = 100
GRAM = 20

#: Windows of a text looked at together, and the longest run under one name.
_BLOCK = 1 << 19
_LONGEST_RUN = 2048

#: Runs sorted in one task, and runs under one name above which its windows are dealt out singly.
RUNS_PER_BUCKET = 20_000
CROWDED = 5_000

_PLACE_BITS = 24

_KEY = ("doc_id", "version")


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from minima running to and from block borders."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], onward[width - 1 : width - 1 + n])


def window_runs(data: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows with one name: ``start``, number ``n``, ``name``, hash ``run`` of the bytes, and ``inner``.

    ``inner`` tells that the naming gram occurs several times in the run, so
    the run may repeat itself.
    """
    for at in range(0, len(data) - LENGTH + 1, _BLOCK):
        part = data[at : at + _BLOCK + LENGTH - 1]
        hashes, span_hash = gram_hashes(part, GRAM)
        low = np.uint64((1 << _PLACE_BITS) - 1)
        # Ties go to the last place, which is kept in the low bits.
        ranked = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
        least = _least_in_windows(ranked, LENGTH - GRAM + 1)
        place = (low - (least & low)).astype(np.int64)
        names = hashes[place]
        moved = np.append(True, place[1:] != place[:-1])
        starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        lengths = np.diff(np.append(starts, len(names)))
        if (lengths > _LONGEST_RUN).any():
            starts = np.concatenate([np.arange(s, s + n, _LONGEST_RUN) for s, n in zip(starts, lengths, strict=True)])
            lengths = np.diff(np.append(starts, len(names)))
        places = np.add.reduceat(moved, starts) - moved[starts]
        yield {
            "start": starts + at,
            "n": lengths,
            "name": names[starts].view(np.int64),
            "run": span_hash(starts, starts + lengths + LENGTH - 1).view(np.int64),
            "inner": places > 0,
        }


def _runs(texts: list[str | None]) -> dict[str, list]:
    found = []
    for text in texts:
        blocks = list(window_runs(text_bytes(text)))
        joined = {k: np.concatenate([b[k] for b in blocks]) for k in blocks[0]} if blocks else {}
        found.append(joined)
    kinds = {"start": np.int64, "n": np.int32, "name": np.int64, "run": np.int64, "inner": np.bool_}
    offsets = np.cumsum([0] + [len(f.get("start", ())) for f in found])
    columns = [np.concatenate([f.get(k, np.empty(0, kind)) for f in found]).astype(kind) for k, kind in kinds.items()]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(kinds))
    return {"runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)}


def _cut_out(texts: list[str | None], runs: list[list[dict]]) -> list[list[dict]]:
    """The bytes of the wanted runs; of crowded names, one row per window with a digest of its bytes."""
    out = []
    for text, wanted in zip(texts, runs, strict=True):
        data, found = (text or "").encode("utf-8", "surrogatepass"), []
        for r in wanted:
            start, n = r["start"], r["n"]
            if not r["crowded"]:
                found.append({"deal": r["name"], "start": start, "content": data[start : start + n + LENGTH - 1], "window": None})
                continue
            for s in range(start, start + n):
                digest = hashlib.blake2b(data[s : s + LENGTH], digest_size=16).digest()
                found.append({"deal": None, "start": s, "content": None, "window": digest})
        out.append(found)
    return out


def _repeats(table: pa.Table) -> pa.Table:
    """Windows with an earlier match, from the order of all suffixes in a bucket."""
    # A repeated row of a document brings the same run again; one of them is enough.
    places = sorted({row[:3]: row[3] for row in zip(*table.select([*_KEY, "start", "content"]).to_pydict().values(), strict=True)}.items())
    contents = [content for _, content in places]
    data = np.frombuffer(b"".join(contents), dtype=np.uint8)
    sizes = np.array([len(c) for c in contents], dtype=np.int64)
    counts = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(sizes) - sizes, counts) + within
    suffixes = np.empty((len(at), LENGTH + 1), dtype=np.uint8)
    suffixes[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
    suffixes[:, LENGTH] = 1  # ends every string with a byte, as zero bytes at the end are not compared
    strings = suffixes.view(f"S{LENGTH + 1}").ravel()
    order = np.argsort(strings, kind="stable")  # equal suffixes stay in order of their position
    earlier = np.zeros(len(at), dtype=bool)
    earlier[order[1:]] = strings[order[1:]] == strings[order[:-1]]
    hit = np.flatnonzero(earlier)
    if not len(hit):
        return table.schema.empty_table().select([*_KEY, "start"]).append_column("n", pa.array([], pa.int32()))
    first = np.append(True, (row[hit[1:]] != row[hit[:-1]]) | (within[hit[1:]] != within[hit[:-1]] + 1))
    begin = np.flatnonzero(first)
    of = row[hit[begin]]
    return pa.table(
        {
            "doc_id": pa.array([places[i][0][0] for i in of], pa.int64()),
            "version": pa.array([places[i][0][1] for i in of], pa.int32()),
            "start": pa.array(np.array([places[i][0][2] for i in of]) + within[hit[begin]], pa.int64()),
            "n": pa.array(np.diff(np.append(begin, len(hit))), pa.int32()),
        }
    )


def _later_windows(windows: DataFrame) -> DataFrame:
    """All but the first place of every ``window``, as runs of one."""
    place = F.struct(*_KEY, "start")
    several = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    # Written before the join, so that Spark can split the places of a frequent window among tasks.
    first = saved(several.select("window", "first"), "first-windows")
    return windows.join(first, "window").where(place > F.col("first")).select(*_KEY, "start", F.lit(1).alias("n"))


def repeated_windows(texts: DataFrame, crowded: int = CROWDED, runs_per_bucket: int = RUNS_PER_BUCKET) -> DataFrame:
    """Windows that start at an earlier place too, as runs (``doc_id``, ``version``, ``start``, ``n``)."""
    key = list(_KEY)
    schema = "runs array<struct<start:long,n:int,name:long,run:long,inner:boolean>>"
    runs = map_texts(texts, _runs, schema, dropped=("text",)).select(*key, F.inline("runs"))
    names = runs.groupBy("name").agg(F.count(F.lit(1)).alias("times"), F.max("inner").alias("any_inner"))
    shared = saved(runs.join(names.where((F.col("times") > 1) | F.col("any_inner")), "name"), "shared-runs")
    place = F.struct(*key, "start")
    first = shared.groupBy("name", "run", "n").agg(F.min(place).alias("first"), F.max("inner").alias("inner"))
    kinds = first.groupBy("name").agg(F.count(F.lit(1)).alias("kinds"))
    later = shared.join(first, ["name", "run", "n"]).where(place > F.col("first")).select(*key, "start", "n")
    open_runs = saved(
        first.join(kinds, "name")
        .where((F.col("kinds") > 1) | F.col("inner"))
        .select("first.*", "n", "name", (F.col("kinds") > crowded).alias("crowded")),
        "first-runs",
    )
    wanted = open_runs.groupBy(*key).agg(F.collect_list(F.struct("start", "n", "name", "crowded")).alias("wanted"))
    cut = _with_runs(texts.join(wanted, key), "wanted", _cut_out, "pieces array<struct<deal:long,start:long,content:binary,window:binary>>")
    pieces = cut.select(*key, F.inline("pieces"))
    n_runs, n_crowded = open_runs.agg(F.count(F.lit(1)), F.count_if("crowded")).first()
    if n_crowded:
        pieces = saved(pieces, "pieces")  # read several times
        later = later.union(_later_windows(pieces.where(F.col("window").isNotNull()).select(*key, "start", "window")))
    buckets = 1 + (n_runs - n_crowded) // runs_per_bucket
    dealt = pieces.where(F.col("window").isNull()).drop("window").withColumn("bucket", F.pmod(F.xxhash64("deal"), F.lit(buckets)))
    found = dealt.groupBy("bucket").applyInArrow(
        _repeats, "doc_id long, version int, start long, n int"
    )
    return later.union(found.select(*key, "start", "n"))


def _with_runs(texts: DataFrame, runs: str, compute, schema: str) -> DataFrame:
    """Apply ``compute`` to texts together with a column of runs."""
    name = schema.split()[0]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                made = compute(part.column("text").to_pylist(), part.column(runs).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("version"), pa.array(made, kind)], names=["doc_id", "version", name]
                )

    kind = to_arrow_type(StructType.fromDDL(schema).fields[0].dataType)
    return texts.select("doc_id", "version", "text", runs).mapInArrow(work, f"doc_id long, version int, {schema}")


def _strip(texts: list[str | None], runs: list[list[dict] | None]) -> list[dict]:
    out = []
    for text, repeated in zip(texts, runs, strict=True):
        data = (text or "").encode("utf-8", "surrogatepass")
        kept, at, removed, spans = [], 0, 0, 0
        end = -1
        for start, stop in sorted((r["start"], r["start"] + r["n"] + LENGTH - 1) for r in repeated or ()):
            if start > end:
                spans += 1
                kept.append(data[at:start])
            removed += max(0, stop - max(start, end))
            end = max(end, stop)
            at = end
        kept.append(data[at:])
        out.append({"n_bytes": len(data), "n_removed": removed, "n_spans": spans, "kept": b"".join(kept)})
    return out


def remove_repeated_passages(docs: DataFrame, crowded: int = CROWDED, runs_per_bucket: int = RUNS_PER_BUCKET) -> DataFrame:
    """Cut from every text the bytes inside strings of 100 bytes that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the
    same one. Returns a row per row of ``docs`` with ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes (a cut can fall
    inside a character). Null and short texts lose nothing. Rows with the same
    id and text are one document; other texts under that id follow in the
    order of a hash. Rows without an id are left whole.
    """
    texts = identified_texts(docs).withColumn("version", F.hash("text"))
    repeated = repeated_windows(texts.where(F.col("doc_id").isNotNull()), crowded, runs_per_bucket)
    by_text = repeated.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "n")).alias("repeated"))
    joined = texts.join(by_text, ["doc_id", "version"], "left")
    schema = "stripped struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>"
    return _with_runs(joined, "repeated", _strip, schema).select("doc_id", "stripped.*")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that occurred before."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
