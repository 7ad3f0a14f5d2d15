"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of neighbouring stretches form a monoid: a text is halved until the
parts are small, each part is encoded by itself, and two neighbours are joined
by encoding anew only a window around their boundary.

Which tokens stay is provable, not guessed. Two rules are used:

* Between some characters the split pattern always ends a match, whatever
  stands around them (for example between a letter and a space). Tokens
  outside the nearest such places on both sides of the boundary can't change.
* Where no such place is near (a long run of letters, say), tokens of one match
  are joined instead. A sequence of tokens is the encoding of its bytes exactly
  if every two neighbours are the encoding of theirs, so the window of tokens
  grows until its outer neighbours agree.

Vocabulary files hold a base64 token and its rank in each line. The pattern and
the file are parameters, so any vocabulary of this kind can be used.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from stormfare.llm.rows import map_batches, texts

# The split pattern that the vocabulary was made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Places where a match of the split pattern always ends. After an apostrophe and after
# white space it may go on, so these are left out.
SURE_CUT = regex.compile(
    r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\p{L}])|(?<=\p{N})(?=[^\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])"
)

LEAF_CHARS = 4096
LEAF_IDS = 65536


class ByteBpe:
    """Encoder and decoder for one vocabulary and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        self.leaf = max(2, leaf_chars)
        self.bytes_of = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.ranks = ranks
        self._split = regex.compile(pattern)
        self._encode = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._merge = tiktoken.Encoding("matches", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        """Token ids of the text, without special tokens."""
        if len(text) <= self.leaf:
            return self._encode(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        start, end = self._last_cut(left), self._first_cut(right)
        tail, head = left[start:], right[:end]
        window = self._encode_window(tail + head)
        kept = len(left_ids) - len(self._encode_window(tail))
        return left_ids[:kept] + window + right_ids[len(self._encode_window(head)) :]

    def _last_cut(self, text: str) -> int:
        """The last sure cut of the text, found in a window that grows from its end; else 0."""
        size = 64
        while True:
            start = max(0, len(text) - size)
            cuts = [m.start() for m in SURE_CUT.finditer(text, start)]
            cuts = [c for c in cuts if c > start or start == 0]
            if cuts or start == 0:
                return cuts[-1] if cuts else 0
            size *= 4

    def _first_cut(self, text: str) -> int:
        """The first sure cut of the text, or its end."""
        cut = SURE_CUT.search(text)
        return cut.start() if cut else len(text)

    def _encode_window(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self._encode(text)
        ids: list[int] = []
        for match in self._split.finditer(text):
            ids += self._encode_match(match[0])
        return ids

    def _encode_match(self, text: str) -> list[int]:
        """Tokens of one match of the split pattern, joined from those of its halves."""
        if len(text) <= self.leaf:
            return self._merge(text)
        middle = len(text) // 2
        left, right = self._encode_match(text[:middle]), self._encode_match(text[middle:])
        size = 1
        while True:
            tail, head = left[-size:], right[:size]
            try:
                window = self._merge(self.decode(tail + head).decode("utf-8"))
            except UnicodeDecodeError:  # the window ends inside a character
                size += 1
                continue
            before, after = left[: len(left) - len(tail)], right[len(head) :]
            if (not before or self._agree(before[-1], window[0])) and (not after or self._agree(window[-1], after[0])):
                return before + window + after
            size *= 4

    def _merge_ids(self, ids: list[int]) -> list[int]:
        """Merge the bytes of a few tokens anew; they may begin or end inside a character."""
        parts = [bytes([b]) for b in b"".join(self.bytes_of[i] for i in ids)]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            lowest = min((r for r in ranked if r is not None), default=None)
            if lowest is None:
                break
            at = ranked.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _agree(self, first: int, second: int) -> bool:
        return self._merge_ids([first, second]) == [first, second]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids, concatenated up the same kind of tree."""
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def load(path: str | None, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The encoder for a vocabulary file, by default the one in the folder TOKENIZER_DIR names."""
    return ByteBpe(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)), pattern)


def encode_texts(
    docs: DataFrame,
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with its token ids, ``ids array<int>``; a null or empty text has none.

    Each executor reads the vocabulary file from ``ranks_path``.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def encode(batch: pa.RecordBatch) -> list:
        bpe = load(ranks_path, pattern)
        rows = [np.asarray(bpe.encode(t), np.int32) for t in texts(batch.column(1))]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(rows))]

    return map_batches(docs.select(id_col, text_col), encode, f"{id_col} {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The rows of ``encoded`` with ``decoded binary``, the bytes of their ids; null ids give no bytes."""
    kind = encoded.select(id_col).schema[0].dataType.simpleString()

    def decode(batch: pa.RecordBatch) -> list:
        bpe = load(ranks_path)
        return [batch.column(0), batch.column(1), [bpe.decode(ids or []) for ids in batch.column(1).to_pylist()]]

    return map_batches(encoded.select(id_col, ids_col), decode, f"{id_col} {kind}, {ids_col} array<int>, decoded binary")
