"""Toxicity of documents, seen through disguised spelling.

Writers disguise words by look-alike characters (1d10t), spacing (s t u p i d),
punctuation (l-o-s-e-r) and repetition (cloooown). Such a word is a lattice: each
character may stand for itself or a letter it looks like, repeat the letter
before it, or be noise. The likeliest letters are found by the Viterbi
algorithm, where the price of each reading is added to that of a character
language model counted over all documents. Characters written apart are read as
one lattice, in which words may also end. A classifier then scores the restored
words. Words without signs of a disguise have one reading and are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.counts import SLICED, added, sliced
from playmart.llm.joins import if_small
from playmart.llm.support_vectors import FEATURES, Featurize, Model, fit, score
from playmart.llm.words import SPACED, byte_codes, chunks, split_words, text_bytes

#: Letters that digits and signs are written for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
READ_AS_LETTER, NOISE = 1.0, 2.0
#: Price of dropping a letter like the one before it, from two and from three or more in a row.
DOUBLED, REPEATED = 5.0, 0.3
LONGEST = 40
#: Bytes at the start of longer words that are features too: compounds and inflections share them.
BEGINNINGS = (5, 7)

# Letters are 1 to 26, characters beyond ASCII 27, and what ends a word is 0.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = 27
_SIGN = np.zeros(256, bool)
_SIGN[[*map(ord, "0123456789@$!|+(-_.*#~")]] = True
_EDGE = b".,;:!?\"')(*#%&$|-_~"


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of four letters in all texts."""
    total = np.zeros(28**4, np.int64)
    for batch in batches:
        for chunk in chunks(batch):
            x = np.concatenate(([0, 0, 0], _LETTER[text_bytes(chunk["text"])[0]]))
            total += np.bincount(((x[:-3] * 28 + x[1:-2]) * 28 + x[2:-1]) * 28 + x[3:], minlength=28**4)
    yield from sliced(total)


def letter_prices(counts: np.ndarray) -> np.ndarray:
    """Price of each letter after three others: its negative log probability, smoothed by shorter contexts."""
    four, chance = counts.reshape(28, 28, 28, 28).astype(float), np.full(28, 1 / 28)
    for shorter in (four.sum(axis=(0, 1, 2)), four.sum(axis=(0, 1)), four.sum(axis=0), four):
        chance = (shorter + 5 * chance) / (shorter.sum(axis=-1, keepdims=True) + 5)
    return -np.log(chance).astype(np.float32)


def restore(word: str, prices: np.ndarray) -> str:
    """The likeliest letters behind a word."""
    paths = {(0, 0, 0): (0.0, "")}
    for i, c in enumerate(word):
        drop = REPEATED if c * 3 in word[max(i - 2, 0) : i + 3] else DOUBLED
        readings = [(c, 0.0)] if c.isalpha() else [(x, READ_AS_LETTER) for x in LOOKALIKES.get(c, "")]
        new: dict[tuple, tuple[float, str]] = {}
        for (a, b, d), (price, text) in paths.items():
            steps = [((b, d, n), price + cost + float(prices[a, b, d, n]), text + x) for x, cost in readings for n in (ord(x) - 96 if "a" <= x <= "z" else 27,)]
            if not c.isalpha():
                steps.append(((a, b, d), price + NOISE, text))
            elif text and text[-1] == c:
                steps.append(((a, b, d), price + drop, text))
            for state, cost, out in steps:
                if state not in new or cost < new[state][0]:
                    new[state] = cost, out
        paths = new
    return min((price + float(prices[(*state, 0)]), text) for state, (price, text) in paths.items())[1]


def restore_spaced(characters: str, prices: np.ndarray) -> str:
    """The likeliest words behind characters that were written apart, joined by spaces."""
    # A path's text is a chain of letters, so that long runs cost no more a character than short ones.
    paths: dict[tuple, tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}
    for c in characters:
        readings = [(c, 0.0)] if c.isalpha() else [(x, READ_AS_LETTER) for x in LOOKALIKES.get(c, "")]
        new: dict[tuple, tuple[float, tuple]] = {}
        for (a, b, d), (price, text) in paths.items():
            steps = [] if c.isalpha() else [((a, b, d), price + NOISE, text)]
            starts = [((a, b, d), price, text)]
            if d:  # a new word may begin here
                starts.append(((b, d, 0), price + float(prices[a, b, d, 0]), (text, " ")))
            for (e, f, g), cost, before in starts:
                for x, more in readings:
                    n = ord(x) - 96 if "a" <= x <= "z" else 27
                    steps.append(((f, g, n), cost + more + float(prices[e, f, g, n]), (before, x)))
            for state, cost, out in steps:
                if state not in new or cost < new[state][0]:
                    new[state] = cost, out
        paths = new
    text, letters = min(((price + float(prices[(*state, 0)]), text) for state, (price, text) in paths.items()), key=lambda x: x[0])[1], []
    while text:
        text, x = text
        letters.append(x)
    return "".join(reversed(letters))


def restored_words(texts: pa.Array, reader) -> list[np.ndarray]:
    """Distinct words of each text after restoring, and how long words begin, as feature numbers."""
    words = split_words(texts, SPACED, fold=True)
    if not len(words.start):
        return [np.zeros(0, np.int64)] * len(texts)
    data, start, end = words.data, words.start.copy(), words.end.copy()
    edge = np.zeros(256, bool)
    edge[[*_EDGE]] = True
    full = start.copy(), end.copy()
    for _ in range(6):  # marks around a word
        start += (end - start > 1) & edge[data[start]]
        end -= (end - start > 1) & edge[data[end - 1]]
    code = byte_codes(data, start, end)
    letters, signs = (np.concatenate(([0], np.cumsum(x))) for x in (_LETTER[data] > 0, _SIGN[data]))
    thrice = np.zeros(len(data) + 1, np.int64)
    thrice[3:] = np.cumsum((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (_LETTER[data[2:]] > 0)) if len(data) > 2 else 0
    has = lambda total, a, b: total[b] - total[a]
    odd = (has(letters, start, end) > 0) & (has(signs, start, end) > 0) | (end - start > 2) & (thrice[end] - thrice[np.minimum(start + 2, end)] > 0)
    odd |= (has(letters, start, end) > 0) & (end < full[1]) & (data[np.minimum(end, len(data) - 1)] == ord("$"))
    raw, rows = data.tobytes(), np.repeat(np.arange(len(texts)), words.counts())
    more: list[tuple[int, bytes]] = []
    for i in np.flatnonzero(odd).tolist():
        more.append((int(rows[i]), raw[start[i] : end[i]]))
    # Three or more single characters in a row may be words written apart.
    inner = np.concatenate(([0], np.cumsum((data & 0xC0) == 0x80)))  # bytes that go on with a character
    single = end - start - has(inner, start, end) == 1
    change = np.flatnonzero(np.diff(np.concatenate(([0], (single * (rows + 1)), [0]))))
    for a, b in zip(change[:-1].tolist(), change[1:].tolist()):
        if b - a > 2 and single[a] and has(letters, start[a], end[b - 1]):
            more.append((int(rows[a]), b" ".join(raw[x:y] for x, y in zip(start[a:b].tolist(), end[a:b].tolist()))))
    if more:
        more = [(r, x) for r, w in more for x in reader(w).split(b" ")]
        plain = [w for _, w in more]
        joined = np.frombuffer(b"".join(plain), np.uint8)
        stop = np.cumsum([len(w) for w in plain])
        code, rows = np.concatenate((code, byte_codes(joined, stop - [len(w) for w in plain], stop) if len(joined) else np.zeros(len(plain), np.uint64))), np.concatenate((rows, [r for r, _ in more]))
    long = [np.flatnonzero(end - start > n) for n in BEGINNINGS]
    code = np.concatenate((code, *(byte_codes(data, start[w], start[w] + n) + np.uint64(n) for w, n in zip(long, BEGINNINGS))))
    rows = np.concatenate((rows, *(np.repeat(np.arange(len(texts)), words.counts())[w] for w in long)))
    own = np.unique(rows * FEATURES + (code % np.uint64(FEATURES)).astype(np.int64))
    return np.split(own % FEATURES, np.searchsorted(own, np.arange(1, len(texts)) * FEATURES))


def features(prices):
    """Featurizer for the classifier; ``prices`` is the broadcast language model."""
    def run(texts: pa.Array) -> list[np.ndarray]:
        return restored_words(texts, _reader(prices))

    return run


@lru_cache(1)
def _reader(prices):
    @lru_cache(65_536)
    def read(word: bytes) -> bytes:
        # Disguised words are short; a longer run of bytes is read in parts.
        text = word.decode("utf-8", "ignore")
        if " " in text:
            words = restore_spaced(text.replace(" ", ""), prices.value).split()
            # Beside short words the border may be off by a letter (al oser), so both readings count.
            shifted = [x for a, b in zip(words, words[1:]) for x in (a[-1] + b, a + b[0])]
            return " ".join(words + shifted).encode()
        return "".join(restore(text[i : i + LONGEST], prices.value) for i in range(0, len(text), LONGEST)).encode()

    return read


def learn(docs: DataFrame, labelled: DataFrame) -> tuple[Model, Featurize]:
    """A classifier of toxic texts and its featurizer.

    ``labelled`` (doc_id, label) marks toxic documents (1) and others (0) of
    ``docs`` (doc_id, text) to learn from.
    """
    texts = docs.select("doc_id", "text")
    prices = docs.sparkSession.sparkContext.broadcast(letter_prices(added(texts.select("text").mapInArrow(count_letters, SLICED), 28**4)))
    marks = labelled.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    return fit(texts.join(if_small(marks), "doc_id"), features(prices)), features(prices)


def toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` (text and other columns) with ``score``, the probability of being toxic, in place of the text.

    The classifier learns from the documents of ``docs`` that are ``labelled``.
    Empty and null texts are scored as texts without words.
    """
    return score(docs, *learn(docs, labelled))
