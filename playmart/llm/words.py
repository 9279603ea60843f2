"""Words and word n-grams of Arrow text columns, as flat NumPy arrays.

A batch of texts is one byte buffer, so splitting and hashing run over the
buffer as a whole. Words are told apart by 64-bit codes, which are equal for
equal words in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Any run of bytes but blanks, tabs and line ends is a word.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False
#: ASCII digits and lower-case letters, and every character beyond ASCII, make words.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Words:
    """Words of consecutive rows: row ``r`` has those from ``first[r]`` up to ``first[r + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that each bit depends on all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (a null is an empty text)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, at - at[0]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``size`` bytes of text each; one longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(kind, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2)), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def split_words(texts: pa.Array, word_bytes: np.ndarray, fold: bool = False) -> Words:
    """Split texts into the longest runs of ``word_bytes``; ``fold`` lower-cases A-Z first."""
    data, at = text_bytes(texts)
    if fold:
        data = _LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    inside = word_bytes[data]
    joined = inside[1:] & inside[:-1]  # byte i + 1 goes on with the word of byte i
    border = at[(at > 0) & (at < n)]
    joined[border - 1] = False
    start = np.flatnonzero(inside & ~np.concatenate(([False], joined)))
    end = np.flatnonzero(inside & ~np.concatenate((joined, [False]))) + 1
    return Words(data, start, end, np.searchsorted(start, at), byte_codes(data, start, end))


def byte_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code for each stretch of bytes; equal bytes have equal codes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _power("up", _BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power("down", _INVERSE, len(data))[start])


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all runs of ``n`` words within a row, the index of each run's first word, and its row."""
    size = len(words.code) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total += words.code[k : k + size] * _PLACE[k]
    row = np.repeat(np.arange(len(words.first) - 1), words.counts())
    whole = row[:size] == row[n - 1 :]
    at = np.flatnonzero(whole)
    return mix(total[at]), at, row[at]


def spaced_words(words: Words) -> Words:
    """The same words with exactly one blank after each, so that a run of words is one stretch of bytes."""
    size = words.end - words.start
    start = np.cumsum(size + 1) - size - 1
    data = np.full(int(size.sum()) + len(size), ord(" "), np.uint8)
    letter = np.arange(int(size.sum()))
    data[letter + np.repeat(np.arange(len(size)), size)] = words.data[letter + np.repeat(words.start - np.cumsum(size) + size, size)]
    return Words(data, start, start + size, words.first, words.code)
