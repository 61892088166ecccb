"""Classifying text by compression.

For each class a raw-content dictionary is cut from labelled texts. A text is
compressed with every class's dictionary: the class whose texts it resembles
makes it smallest, since more of it can be copied from the dictionary. Texts
are compressed in blocks, so that every part of a long text is held against
the dictionaries and not against the text's own beginning.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CHARACTERS = 4096

#: A sample takes at most SLOTS texts of a label, each with at most EXCERPT characters.
SLOTS = 256
EXCERPT = 2000


@lru_cache(maxsize=64)
def _compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        level, write_content_size=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def compressed_sizes(text: str, dictionaries: tuple[bytes, ...], level: int = 3) -> list[int]:
    """Compressed size of the whole text under each dictionary."""
    blocks = [text[i : i + BLOCK_CHARACTERS].encode("utf-8", "surrogatepass") for i in range(0, len(text), BLOCK_CHARACTERS)]
    return [sum(len(_compressor(d, level).compress(b)) for b in blocks) for d in dictionaries]


def trainable(id_column: str = "doc_id") -> Column:
    """True for the two thirds of documents that models may learn from; the other third stays held out."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 != 1


def labelled_sample(
    docs: DataFrame, labels: DataFrame, slots: int = SLOTS, excerpt: int = EXCERPT
) -> dict[object, list[str]]:
    """A bounded sample of texts for each label, the same whenever the tables are the same.

    ``labels`` has (``doc_id``, ``label``). Every labelled id falls into one of
    ``slots`` slots of its label and the first id by hash represents the slot,
    so the whole table takes part while at most ``slots`` ids of a label leave
    the aggregation. Of each text up to ``excerpt`` characters are taken, from
    a place that depends on its id.
    """
    spread = F.xxhash64("doc_id")
    chosen = (
        labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("label", F.pmod(spread, F.lit(slots)).alias("slot"))
        .agg(F.min_by("doc_id", F.struct(F.xxhash64(spread), "doc_id")).alias("doc_id"))
        .select("label", "doc_id")
    )
    start = 1 + F.pmod(spread, F.greatest(F.length("text") - excerpt, F.lit(1)))
    rows = (
        docs.join(F.broadcast(chosen), "doc_id")  # at most ``slots`` rows a label
        .where(F.length("text") > 0)
        .select("label", "doc_id", F.substring(F.col("text"), start.cast("int"), F.lit(excerpt)).alias("text"))
        .collect()
    )
    sample: dict[object, list[str]] = {}
    for row in sorted(rows, key=lambda r: (str(r.label), r.doc_id, r.text)):
        sample.setdefault(row.label, []).append(row.text)
    return sample


def raw_dictionary(texts: list[str], prepare: Callable[[str], str], size: int) -> bytes:
    """Concatenate prepared texts to at most ``size`` bytes, with an equal share for each."""
    if not texts:
        return b" " * 8
    share = max(64, size // len(texts))
    parts = [prepare(t).encode("utf-8", "surrogatepass") for t in texts]
    return b"\n".join(p[:share] for p in parts)[:size].ljust(8)
