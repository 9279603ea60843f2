"""Token ids of whole text columns by a tokenizer file.

A tokenizer cuts a text at white space before it merges anything, so the ids
of a text are those of its pieces, and most pieces have been seen before.
Each Python worker encodes a piece once and looks up its ids afterwards.
"""

from __future__ import annotations

import zlib
from itertools import chain

import numpy as np
import pyarrow as pa

from playmart.llm.words import SPACED, byte_codes, split_words, text_bytes

REMEMBERED_PIECES = 1_500_000
#: New words that are encoded as one text.
LINES = 256

# Lead bytes of white space beyond ASCII, control characters that some
# patterns take for white space, and "<", which may open a special token.
_SUSPECT = np.zeros(256, bool)
_SUSPECT[[0xC2, 0xE1, 0xE2, 0xE3, *range(0x1C, 0x20), ord("<")]] = True
_WIDE_BLANKS = {0xC2: (b"\xc2\x85", b"\xc2\xa0"), 0xE1: (b"\xe1\x9a\x80",), 0xE3: (b"\xe3\x80\x80",),
                0xE2: (*(b"\xe2\x80" + bytes([x]) for x in (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF)), b"\xe2\x81\x9f")}


_LETTER, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _unusual(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows whose text may not be cut at ASCII white space alone."""
    found = np.flatnonzero(_SUSPECT[data])
    odd = []
    for i in found.tolist():
        b = int(data[i])
        if b < 0x20 or b == 60 and data[i + 1 : i + 2] == 124 or any(bytes(data[i : i + 3]).startswith(x) for x in _WIDE_BLANKS.get(b, ())):
            odd.append(i)
    return np.unique(np.searchsorted(at, odd, side="right") - 1)


def _put(held: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``held`` with ``more`` after its first ``used`` values; it doubles when it is full."""
    while used + len(more) > len(held):
        held = np.concatenate((held, np.zeros_like(held)))
    held[used : used + len(more)] = more
    return held


def _merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of sorted codes and their numbers as one."""
    where = np.searchsorted(one[0], other[0])
    return np.insert(one[0], where, other[0]), np.insert(one[1], where, other[1])


class TextEncoder:
    """Encodes texts by the tokenizer file at ``path``, without special tokens added."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_blanks = self._ids([" a"]) != self._ids(["a"])
        self.line_end = self._ids(["\n"])[0]
        # Punctuation after a letter is then a piece of its own, and the word before it a known one.
        self.cuts_signs = all(self._ids([f"a{x}"])[0] == sum(self._ids(["a", x]), []) for x in map(chr, np.flatnonzero(_SIGN)))
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        # Sorted codes and piece numbers: many old ones, and a few new ones that join them now and then.
        self.known = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * 2
        self.at, self.size, self.pieces = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64), 0
        self.flat, self.used = np.zeros(1 << 16, np.uint32), 0

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """The number of each piece, -1 for new ones."""
        found = np.full(len(codes), -1)
        for known, number in self.known:
            if len(known):
                where = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                found = np.where(known[where] == codes, number[where], found)
        return found

    def _encoded(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and how many each has."""
        ids = self._ids([p.decode("utf-8", "replace") for p in pieces])
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum())), size

    def _encoded_together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for single words that each begin with a blank: a line end before the blank is an id of its own.

        Words are encoded as lines of a few texts, as each text costs more than its words.
        """
        texts = [b"\n".join(pieces[k : k + LINES]).decode() for k in range(0, len(pieces), LINES)]
        ids = np.fromiter(chain.from_iterable(x + self.line_end for x in self._ids(texts)), np.uint32)
        ends = np.flatnonzero(ids == self.line_end[0])
        if len(ends) != len(pieces):
            return self._encoded(pieces)
        return np.delete(ids, ends), np.diff(np.append(-1, ends)) - 1

    def _learn(self, codes: np.ndarray, pieces: list[bytes], single: np.ndarray) -> np.ndarray:
        """Number new pieces by their sorted codes; ``single`` marks single words after a blank."""
        single = single & (self.keeps_blanks and len(self.line_end) == 1)
        order = np.argsort(~single, kind="stable")
        together = int(single.sum())
        pieces = [pieces[k] for k in order.tolist()]
        parts = [f(own) for f, own in ((self._encoded_together, pieces[:together]), (self._encoded, pieces[together:])) if own]
        more, size = (np.concatenate(x) for x in zip(*parts))
        number = np.empty(len(pieces), np.int64)
        number[order] = np.arange(self.pieces, self.pieces + len(pieces))
        self.flat = _put(self.flat, self.used, more)
        self.at = _put(self.at, self.pieces, self.used + np.cumsum(size) - size)
        self.size = _put(self.size, self.pieces, size)
        self.used, self.pieces = self.used + len(more), self.pieces + len(pieces)
        old, new = self.known[0], _merged(self.known[1], (codes, number))
        self.known = [old, new] if len(new[0]) * 8 < len(old[0]) else [_merged(old, new), (codes[:0], number[:0])]
        return number

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Bytes, start and end of each piece, its code, and the first piece of each row."""
        if not self.keeps_blanks:
            words = split_words(texts, SPACED)
            return words.data, words.start, words.end, words.code, words.first
        data, at = text_bytes(texts)
        solid = SPACED[data]
        # A single blank between two solid bytes starts a piece; longer runs stay within one.
        starts = np.zeros(len(data), bool)
        starts[1:-1] = ~solid[1:-1] & solid[:-2] & solid[2:]
        if self.cuts_signs:
            starts[1:] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
        starts[at[:-1][np.diff(at) > 0]] = True
        start = np.flatnonzero(starts)
        end = np.append(start[1:], len(data))[: len(start)]
        return data, start, end, byte_codes(data, start, end), np.searchsorted(start, at)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, row after row, and the number of ids of each row."""
        data, start, end, code, first = self._pieces(texts)
        if self.pieces > REMEMBERED_PIECES:
            self._forget()
        known, one, word = np.unique(code, return_index=True, return_inverse=True)
        number = self._find(known)
        new = np.flatnonzero(number < 0)
        if len(new):
            raw = data.tobytes()
            own_start, own_end = start[one[new]], end[one[new]]
            odd = np.concatenate(([0], np.cumsum(_SUSPECT[data] | ~SPACED[data])))
            single = (data[own_start] == ord(" ")) & (odd[own_end] - odd[own_start] == 1) & (own_end - own_start > 1)
            number[new] = self._learn(known[new], [raw[a:b] for a, b in zip(own_start.tolist(), own_end.tolist())], single)
        number = number[word]
        size = self.size[number]
        total = np.concatenate(([0], np.cumsum(size)))
        ids = self.flat[np.repeat(self.at[number] - total[:-1], size) + np.arange(total[-1])]
        counts = np.diff(total[first])
        odd = _unusual(data, np.concatenate(([0], np.cumsum(np.diff(text_bytes(texts)[1])))))
        if len(odd):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for row, own in zip(odd.tolist(), self._ids([texts[r].as_py() for r in odd.tolist()])):
                parts[row], counts[row] = np.asarray(own, np.uint32), len(own)
            ids = np.concatenate(parts)
        return ids, counts


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each row."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), counts + 1


def crc_of_ids(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
