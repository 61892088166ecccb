"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole text has. Here
a text is encoded once, every token's bytes are laid end to end, and the token
spans are joined with the section spans. A token that crosses a boundary goes
to one section by an explicit rule.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.hashing import text_bytes
from waymark.llm.packing import default_vocabulary
from waymark.llm.tasks import documents, identified_texts, map_texts
from waymark.llm.vocabulary import encoder, read_ranks

#: Which section gets a token that lies in several: that of its first byte, of its last, or the one holding most of it.
FIRST, LAST, MOST = "first", "last", "most"


def attribute(widths: np.ndarray, bounds: np.ndarray, rule: str = FIRST) -> tuple[np.ndarray, np.ndarray]:
    """Tokens given to each section, and how many of them cross its boundaries.

    ``widths`` are the tokens' byte lengths and ``bounds`` the rising section
    boundaries, first and last included. Under ``most``, equal shares go to the
    earlier section.
    """
    ends = np.cumsum(widths)
    starts = ends - widths
    n = len(bounds) - 1
    first = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends, side="left") - 1
    if rule == FIRST:
        chosen = first
    elif rule == LAST:
        chosen = last
    elif rule == MOST:
        chosen = first.copy()
        for i in np.flatnonzero(last > first):
            inside = np.minimum(bounds[first[i] + 1 : last[i] + 2], ends[i]) - np.maximum(bounds[first[i] : last[i] + 1], starts[i])
            chosen[i] = first[i] + int(inside.argmax())
    else:
        raise ValueError(f"rule must be {FIRST}, {LAST} or {MOST}, not {rule!r}")
    return np.bincount(chosen, minlength=n), np.bincount(chosen[last > first], minlength=n)


def line_tokens(docs: DataFrame, vocabulary: str, rule: str = FIRST, text_column: str = "text") -> DataFrame:
    """Token counts of every line of every text; a line feed belongs to the line that it ends.

    Adds to each document row one row per line: ``section`` (from 0),
    ``n_bytes``, ``n_tokens`` and ``n_crossing`` (those of its tokens that
    reach into another line). A document's counts sum to the tokens of its whole text. Null
    and empty texts have one line without tokens. The text is left out.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))  # a fixed file of about a megabyte

    def count(texts: list[str | None]) -> dict[str, list]:
        encode, found = encoder(ranks.value), []
        for text in texts:
            data = text_bytes(text)
            cuts = np.flatnonzero(data == 10) + 1
            bounds = np.concatenate([[0], cuts[cuts < len(data)], [len(data)]])
            tokens, crossing = attribute(encode.widths[encode.encode(text)], bounds, rule)
            found.append(
                [
                    {"section": i, "n_bytes": b, "n_tokens": t, "n_crossing": c}
                    for i, (b, t, c) in enumerate(zip(np.diff(bounds).tolist(), tokens.tolist(), crossing.tolist(), strict=True))
                ]
            )
        return {"sections": found}

    schema = "sections array<struct<section:int,n_bytes:long,n_tokens:long,n_crossing:long>>"
    counted = map_texts(docs, count, schema, text_column, dropped=(text_column,))
    return counted.select(*[c for c in counted.columns if c != "sections"], F.inline("sections"))


def document_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return line_tokens(identified_texts(documents(spark, folder)), default_vocabulary())
