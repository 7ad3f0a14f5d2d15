"""Sets of hashed word shingles, computed over whole byte arrays at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t\n\r\x0b\x0c]")
_random = np.random.default_rng(20_240_229)
# A random number for each byte; white space has none, and capitals share those of small letters unless told apart.
CASED_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
CASED_VALUES[[32, 9, 10, 11, 12, 13]] = 0
_VALUES = CASED_VALUES.copy()
_VALUES[65:91] = _VALUES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _STEP), dtype=np.uint64)


_POWERS = _powers(4096)


def _blocks(data: bytes) -> Iterator[bytes]:
    """The bytes in parts that end at white space, so that arrays over very long texts stay small."""
    at = 0
    while at < len(data):
        space = _SPACE.search(data, at + BLOCK_BYTES)
        end = space.start() if space else len(data)
        yield data[at:end]
        at = end


def word_hashes(text: str, byte_values: np.ndarray = _VALUES) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case by default; words are parted by ASCII white space."""
    found = []
    for block in _blocks(text.encode("utf-8", "replace")):
        codes = np.frombuffer(block, np.uint8)
        values = byte_values[codes]
        in_word = values != 0
        starts = np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1
        if in_word[0]:
            starts = np.concatenate([[0], starts])
        if not len(starts):
            continue
        lengths = np.diff(starts, append=len(codes))
        place = np.arange(starts[0], len(codes), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
        powers = _POWERS if lengths.max() <= len(_POWERS) else _powers(int(lengths.max()))
        found.append(mix(np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0])))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Hashes of all shingles of ``width`` words in order; fewer words make one shingle of all."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * _STEP + words[i : len(words) - width + 1 + i]
    return mix(total)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words."""
    found = np.sort(shingle_hashes(text, width))
    return found[np.diff(found, prepend=found[:1] ^ np.uint64(1)) != 0]
