"""Byte-level BPE encoding of whole texts, with what each token covers.

The merge ranks come from a public vocabulary file. Tokens never cross from a
visible character to a space after it, so the ids of a space with the word
behind it do not depend on the rest of the text. They are found once and kept,
and a text then costs one table lookup per word. Texts in which a space follows
other white space go straight to the library; both ways give the same ids.

Added tokens, such as the end-of-text mark, are no result of merging. They
stand in the tokenizer's JSON file beside the ranks, and a text is split at
them before anything else.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import tiktoken

#: How the vocabulary splits text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")
_PART = 1 << 20

#: Words kept, first come first served, so that frequent words are among them, and their greatest length.
_KEPT_WORDS = 300_000
_KEPT_LENGTH = 32


class Ranks(NamedTuple):
    """Content of a file of merge ranks, and the added tokens with their ids."""

    merges: bytes
    added: tuple[tuple[str, int], ...]


class Encoder:
    """Encodes texts by merge ranks and added tokens."""

    def __init__(self, ranks: Ranks):
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.merges.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=merges, special_tokens={})
        #: Bytes that each id stands for.
        self.widths = np.zeros(max([*merges.values(), *(i for _, i in ranks.added)]) + 1, dtype=np.int64)
        for token, rank in merges.items():
            self.widths[rank] = len(token)
        self._opens_word = np.zeros(len(self.widths), dtype=bool)
        self._opens_word[[rank for token, rank in merges.items() if token.startswith(b" ")]] = True
        self._after_space: dict[str, bytes] = {}
        self._added = {token: np.array([i], dtype="<u4").tobytes() for token, i in ranks.added}
        for token, i in ranks.added:
            self.widths[i] = len(token.encode())
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for null. An added token in the text is one id."""
        pieces = self._at_added.split(text or "") if self._at_added else [text or ""]
        ids = []
        for i, piece in enumerate(pieces):
            if i % 2:
                ids.append(self._added[piece])
            else:
                ids += [self._encode_part(p) for p in _parts(piece)]
        return np.frombuffer(b"".join(ids), dtype="<u4")

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def _encode_part(self, text: str) -> bytes:
        if _SPACE_AFTER_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        end = b""
        if words and not words[-1]:  # a space at the end
            words.pop()
            end = self._ids(" ")
        found = list(map(self._after_space.get, words))
        if None in found:
            self._fill(words, found)
        return self._ids(first) + b"".join(found) + end

    def _fill(self, words: list[str], found: list[bytes | None]) -> None:
        """Encode the words without ids together; a token that begins with a space begins a word."""
        missing = [i for i, ids in enumerate(found) if ids is None]
        ids = np.array(self.encoding.encode_ordinary(" " + " ".join([words[i] for i in missing])), dtype="<u4")
        starts = (4 * np.flatnonzero(self._opens_word[ids])).tolist()
        data = ids.tobytes()
        known = self._after_space
        for i, a, b in zip(missing, starts, [*starts[1:], len(data)], strict=True):
            found[i] = data[a:b]
            if len(known) < _KEPT_WORDS and len(words[i]) <= _KEPT_LENGTH:
                known[words[i]] = found[i]


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _PART and (cut := _CUT.search(text, start + _PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=4)
def encoder(ranks: Ranks) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(ranks)


def read_ranks(path: str) -> Ranks:
    """A vocabulary file and the added tokens of the JSON file beside it, to be sent to the tasks; about a megabyte."""
    with open(path, "rb") as file:
        merges = file.read()
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    return Ranks(merges, tuple((token["content"], token["id"]) for token in added))
