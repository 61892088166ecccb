"""Vectorised hashing of words and word shingles inside a task.

Texts arrive as UTF-8 bytes. A word is a run of bytes outside ASCII white
space (space, tab, line feed, vertical tab, form feed, carriage return), with
A-Z lower-cased unless asked otherwise. Every word gets a 64-bit polynomial hash from one running sum
over the bytes, so no Python object is made per word; a shingle mixes the
hashes of its consecutive words. Memory is bounded by ``BLOCK`` bytes of text
at a time, however long a text is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Bytes of text hashed at once; a longer run without white space makes a longer block.
BLOCK = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWERED = _CODES.copy()
_LOWERED[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WORD_BYTES = (~_SPACE).tobytes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_MULTIPLIER, 1), "down": _powers(pow(_MULTIPLIER, -1, 1 << 64), 1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = max(n, 1 << 16)
        _POWERS["up"] = _powers(_MULTIPLIER, size)
        _POWERS["down"] = _powers(pow(_MULTIPLIER, -1, 1 << 64), size)
    return _POWERS["up"], _POWERS["down"]


def _block_words(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.frombuffer(b"\0" + data.tobytes().translate(_WORD_BYTES) + b"\0", dtype=np.uint8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def words(data: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every word of one text (an array of its UTF-8 bytes)."""
    codes = _LOWERED if lower else _CODES
    if len(data) <= BLOCK:
        return _block_words(data, codes)
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not _SPACE[data[end]]:  # never cut a word
            gap = np.flatnonzero(_SPACE[data[end : end + BLOCK]])
            end = end + int(gap[0]) if len(gap) else min(end + BLOCK, len(data))
        hashes, starts, ends = _block_words(data[at:end], codes)
        parts.append((hashes, starts + at, ends + at))
        at = end
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order; fewer words make one shingle, none make none."""
    n = min(width, len(word_hashes))
    if n == 0:
        return word_hashes[:0]
    count = len(word_hashes) - n + 1
    total = np.full(count, n * _MULTIPLIER & _U64, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + word_hashes[i : i + count]
    return mix(total)


def gram_hashes(data: np.ndarray, width: int) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Hash of every ``width`` consecutive bytes, and a function for the hashes of other spans of the same bytes."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])

    def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * down[starts])

    return mix((sums[width:] - sums[:-width]) * down[: len(data) - width + 1]), spans


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text as an array; null is empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
