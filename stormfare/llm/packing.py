"""Pack tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; the pieces are then packed by the
sum-of-squares rule: of all open sequences with room, a piece goes where the
squared numbers of open sequences per remaining gap add up to the least. That
keeps gaps of many sizes open, so later pieces find one that fits exactly. A new
sequence begins only when a piece fits nowhere.

Tokenising and packing are two passes. Between them only a few numbers per
piece are kept. Pieces are dealt to tasks by a hash, ``GROUP_PIECES`` to each,
so that memory stays bounded and few sequences end up partly filled.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stormfare.llm.rows import map_arrow, map_batches, stored, texts

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 200_000
KNOWN_WORDS = 300_000
# New words encoded at once, as the tokenizer's answers are far larger than the ids.
NEW_WORDS = 2_000
_MARKS = string.punctuation.encode()


class WordEncoder:
    """Token ids of texts, packed as unsigned 32-bit little-endian numbers.

    The tokenizer drops white space and parts letters from marks, and joins nothing
    across. So a text's ids are those of its words, and most words are letters and
    then perhaps marks, whose ids follow from the model alone. Words are encoded
    once while they are remembered, which most are.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        # One thread for each task: Spark already uses all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._most = known_words
        # Words met again move from the recent ones to the known; the many that come once are soon forgotten.
        self._known: dict[bytes, bytes] = {}
        self._recent: dict[bytes, bytes] = {}
        self._pieces: dict[bytes, bytes] = {}

    def encode(self, rows: list[str]) -> list[bytes]:
        if len(self._known) > self._most:
            self._known = {}
        if len(self._pieces) > self._most // 4:  # the words in use hold their ids already
            self._pieces = {}
        split = [text.encode("utf-8", "replace").split() for text in rows]
        ids_of = [list(map(self._known.get, words)) for words in split]
        new = {word for words, ids in zip(split, ids_of) for word, own in zip(words, ids) if own is None}
        again = {word: self._recent.pop(word) for word in new & self._recent.keys()}
        self._known |= again
        found = self._learn([word for word in new if word not in again])
        if len(self._recent) > self._most:
            self._recent = {}
        self._recent |= found
        found |= again
        return [
            b"".join([found[word] if own is None else own for word, own in zip(words, ids)])
            for words, ids in zip(split, ids_of)
        ]

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        found, others = {}, []
        for word in words:
            letters = word.rstrip(_MARKS)
            if letters.isalpha():  # ASCII letters, which the model reads as they are
                found[word] = self._piece(letters.lower()) + self._piece(word[len(letters) :])
            else:
                others.append((word, word.decode("utf-8")))
        for start in range(0, len(others), NEW_WORDS):
            found |= self._learn_others(others[start : start + NEW_WORDS])
        return found

    def _piece(self, piece: bytes) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            ids = self._pieces[piece] = _packed([token.id for token in self._model.tokenize(piece.decode("latin-1"))])
        return ids

    def _learn_others(self, words: list[tuple[bytes, str]]) -> dict[bytes, bytes]:
        found, whole, plain = {}, [], []
        for word, written in words:
            letters = written.rstrip(string.punctuation)
            (plain if letters.isalpha() else whole).append((word, written, letters))
        if plain:
            # Newlines become blanks, whose byte the model reads as another character; no word holds either.
            lowered = self._tokenizer.normalizer.normalize_str("\n".join(letters for _, _, letters in plain))
            spelled = self._to_bytes.pre_tokenize_str(lowered)[0][0].split("\u0120")
            for (word, written, letters), low, spelling in zip(plain, lowered.split(" "), spelled, strict=True):
                if low.isalpha():
                    ids = _packed([token.id for token in self._model.tokenize(spelling)])
                    found[word] = ids + self._piece(written[len(letters) :].encode())
                else:  # some capitals become a letter and a mark
                    whole.append((word, written, letters))
        encoded = self._tokenizer.encode_batch_fast([written for _, written, _ in whole], add_special_tokens=False)
        return found | {word: _packed(e.ids) for (word, _, _), e in zip(whole, encoded)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class SharedEncoder:
    """The encoder of a tokenizer file, by default the one in the folder TOKENIZER_DIR names.

    It is broadcast without its words. Each Python worker loads it once, and drops it with
    the words it remembers when it goes on to other work.
    """

    def __init__(self, path: str | None):
        self.path = path

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def cut_documents(
    docs: DataFrame, tokenizer_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
    keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``piece, start, length, ids_crc32`` of each document's pieces, and their ``ids`` if asked for.

    A document is its ids and then ``END_ID``, so a null or empty text has one
    token. Only documents longer than a sequence are cut; all but their last
    piece fill one. Repeated rows are cut each for itself.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    size = 4 * sequence_tokens
    end = END_ID.to_bytes(4, "little")
    shared = docs.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer_path))

    def cut(batch: pa.RecordBatch) -> list:
        rows = []
        for key, ids in zip(batch.column(0).to_pylist(), shared.value.encoder.encode(texts(batch.column(1)))):
            ids += end
            for piece, at in enumerate(range(0, len(ids), size)):
                own = ids[at : at + size]
                rows.append((key, piece, at // 4, len(own) // 4, zlib.crc32(own), np.frombuffer(own, "<u4") if keep_ids else None))
        return [list(c) for c in zip(*rows)][: 6 if keep_ids else 5]

    ddl = f"{id_col} {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return map_batches(docs.select(id_col, text_col), cut, ddl)


class OpenSequences:
    """Sequences that still have room, by their remaining gap."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of this length."""
        gaps = self.capacity + 1 - length
        # How much the sum of squares changes, by the gap used: one sequence leaves its
        # gap, and one enters the gap that remains. A full sequence has no gap.
        change = 1 - 2 * self.count[length:]
        change[1:] += 2 * self.count[1:gaps] + 1
        change[self.count[length:] == 0] = np.iinfo(np.int64).max
        gap = length + int(change.argmin())
        if self.count[gap]:
            sequence = self.open[gap].pop()
            self.count[gap] -= 1
        else:
            gap, sequence = self.capacity, self.made
            self.made += 1
        if gap > length:
            self.open[gap - length].append(sequence)
            self.count[gap - length] += 1
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``; each is at most ``sequence_tokens`` long.

    Longer pieces are placed first, equal ones in the order of their columns, so
    that a task that runs again packs alike. No pieces make no sequences.
    """
    kept = stored(pieces, "pieces")
    groups = max(1, -(-kept.count() // group_pieces))
    key = F.xxhash64(*kept.columns)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        plain = [f.name for f in rows.schema if f.name != "length" and not pa.types.is_nested(f.type)]
        order = [("length", "descending"), *((name, "ascending") for name in plain)]
        rows = rows.sort_by(order)
        sequences = OpenSequences(sequence_tokens)
        placed = [sequences.place(n) for n in rows.column("length").to_pylist()]
        first = TaskContext.get().partitionId() << 40
        rows = rows.append_column("sequence_id", pa.array([first + s for s, _ in placed], pa.int64()))
        rows = rows.append_column("offset", pa.array([o for _, o in placed], pa.int64()))
        yield from rows.to_batches(max_chunksize=10_000)

    schema = kept.schema.add("sequence_id", "long").add("offset", "long")
    return map_arrow(kept.repartition(groups, key), place, schema)
