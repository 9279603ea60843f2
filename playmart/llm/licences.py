"""Licence notices in texts, found by an Aho-Corasick automaton, and what they add up to.

The automaton knows licence names, identifiers and the words that introduce a
licence, all as runs of words. What follows an introduction on its line, up to
the next one, is read as an expression: names joined by "and", "or" and "with",
with brackets. A shunting-yard parser puts it in order of evaluation ("with"
binds first, then "and", then "or"). It evaluates to how much the licence asks
of a reader, from 0 (nothing) to 1 (no free use): all sides of an "and" bind,
an "or" leaves the choice, and an exception after "with" eases the licence
before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.words import ALPHANUMERIC, Words, chunks, spaced_words, split_words

#: Phrases of which every place counts: their labels, and how much such a licence asks at least.
PHRASES = {"gnu general public license": ("gpl", 0.7), "apache license": ("apache", 0.2), "cc by": ("cc-by", 0.2), "mit license": ("mit", 0.1)}

#: The identifier tag and the notices that introduce a licence expression.
INTRODUCTIONS = ("spdx license identifier", "licensed under", "released under", "distributed under", "available under", "published under")

#: Licences by how much each asks; identifiers, which count after an introduction only; notices, which count anywhere.
LICENCES: dict[str, tuple[float, tuple[str, ...], tuple[str, ...]]] = {
    "cc0-1.0": (0.0, ("cc0", "cc0 1 0", "public domain"), ("creative commons zero",)),
    "unlicense": (0.0, ("unlicense",), ()),
    "mit": (0.1, ("mit",), ("mit license", "expat license")),
    "isc": (0.1, ("isc",), ("isc license",)),
    "bsd-2-clause": (0.1, ("bsd 2 clause",), ("simplified bsd license",)),
    "bsd-3-clause": (0.1, ("bsd 3 clause",), ("new bsd license",)),
    "apache-2.0": (0.2, ("apache 2 0",), ("apache license version 2 0", "apache license 2 0")),
    "cc-by-4.0": (0.2, (), ("cc by 4 0", "creative commons attribution 4 0")),
    "mpl-2.0": (0.4, ("mpl 2 0",), ("mozilla public license",)),
    "epl-2.0": (0.4, ("epl 2 0",), ("eclipse public license",)),
    "lgpl-3.0": (0.5, ("lgpl 3 0", "lgpl 3 0 only", "lgpl 3 0 or later"), ("gnu lesser general public license",)),
    "cc-by-sa-4.0": (0.6, (), ("cc by sa", "cc by sa 4 0", "creative commons attribution sharealike")),
    "gpl-2.0": (0.7, ("gpl 2 0", "gpl 2 0 only", "gpl 2 0 or later"), ("gnu general public license version 2",)),
    "gpl-3.0": (0.7, ("gpl 3 0", "gpl 3 0 only", "gpl 3 0 or later"), ("gnu general public license version 3",)),
    "agpl-3.0": (0.8, ("agpl 3 0", "agpl 3 0 only", "agpl 3 0 or later"), ("gnu affero general public license",)),
    "cc-by-nd-4.0": (0.9, (), ("cc by nd", "cc by nd 4 0", "creative commons attribution noderivatives")),
    "cc-by-nc-4.0": (0.9, (), ("cc by nc", "cc by nc 4 0", "creative commons attribution noncommercial")),
    "cc-by-nc-nd-4.0": (1.0, (), ("cc by nc nd", "cc by nc nd 4 0")),
    "proprietary": (1.0, ("proprietary",), ("all rights reserved",)),
}
#: Exceptions after "with", which take half of what a licence asks.
EXCEPTIONS = ("classpath exception 2 0", "llvm exception", "gcc exception 3 1", "font exception 2 0", "linking exception")
EASED = 0.5

_BINDS = {"or": 1, "and": 2, "with": 3}
_SIGNS = re.compile(rb"[()]|(?<![0-9a-z\x80-\xff])(?:and|or|with)(?![0-9a-z\x80-\xff])")
_FOUND = "doc_id long, n_words long, notices array<struct<label string, start long, words long, phrase boolean>>, demand double"


def complete(expression: list) -> list:
    """An expression with one operator between two parts: "and" where it has none, and without those that lack a side."""
    out, depth, sign, after_part = [], 0, None, False
    for x in expression:
        if x in _BINDS:
            sign = x
        elif x == ")":
            if depth and after_part:
                out.append(x)
                depth -= 1
            sign = None
        else:
            if after_part:
                out.append(sign or "and")
            out.append(x)
            depth += x == "("
            sign, after_part = None, x != "("
    while out and (out[-1] == "(" or out[-1] in _BINDS):
        depth -= out.pop() == "("
    return out + [")"] * depth


def postfix(expression: list) -> list:
    """A complete expression in order of evaluation, by the shunting-yard algorithm."""
    out, waiting = [], []
    for x in expression:
        if x == "(":
            waiting.append(x)
        elif x == ")":
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif x in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[x]:
                out.append(waiting.pop())
            waiting.append(x)
        else:
            out.append(x)
    return out + waiting[::-1]


def evaluate(expression: list) -> float:
    """How much an expression of numbers, operators and brackets asks of a reader; nothing if it has no number."""
    values: list[float] = []
    for x in postfix(complete(expression)):
        if x in _BINDS:
            right, left = values.pop(), values.pop()
            x = {"or": min, "and": max, "with": float.__mul__}[x](left, right)
        values.append(x)
    return values[0] if values else 0.0


@dataclass(frozen=True)
class Name:
    """What a run of words means, and where it counts."""

    words: int
    phrase: str | None = None
    licence: str | None = None
    asks: float = 0.0
    anywhere: bool = False
    introduces: bool = False
    exception: bool = False


def build_automaton() -> ahocorasick.Automaton:
    """Finds every name in text that has one blank before and after each word."""
    names: dict[str, Name] = {}

    def add(text: str, **meaning) -> None:
        names[text] = replace(names.get(text) or Name(text.count(" ") + 1), **meaning)

    for text, (label, asks) in PHRASES.items():
        add(text, phrase=label, asks=asks, anywhere=True)
    for label, (asks, identifiers, notices) in LICENCES.items():
        for text in identifiers:
            add(text, licence=label, asks=asks)
        for text in notices:
            add(text, licence=label, asks=asks, anywhere=True)
    for text in EXCEPTIONS:
        add(text, asks=EASED, exception=True)
    for text in INTRODUCTIONS:
        add(text, introduces=True)
    found = ahocorasick.Automaton()
    for text, name in names.items():
        found.add_word(f" {text} ", name)
    found.make_automaton()
    return found


def _longest(found: list[tuple[int, Name]]) -> list[tuple[int, Name]]:
    """Names that don't overlap: the leftmost first, the longest of those that start together."""
    out, free = [], 0
    for at, name in sorted(found, key=lambda f: (f[0], -f[1].words)):
        if at >= free:
            out.append((at, name))
            free = at + name.words
    return out


def _read(found: list[tuple[int, Name]], words: Words, raw: bytes, end: int) -> tuple[list[tuple[int, Name]], float]:
    """Names that count in a document whose words end before ``end``, and how much they ask together."""
    own, asks = [], 0.0
    names = _longest(found)
    heads = [k for k, (_, name) in enumerate(names) if name.introduces]
    for at, name in names[: heads[0] if heads else len(names)]:
        if name.anywhere:
            own.append((at, name))
            asks = max(asks, name.asks)
    for k, after in zip(heads, [*heads[1:], len(names)]):
        place = int(words.end[names[k][0] + names[k][1].words - 1])
        limit = int(words.start[names[after][0]]) if after < len(names) else int(words.end[end - 1])
        line = raw.find(b"\n", place, limit)
        line = limit if line < 0 else line
        expression: list = []
        for at, name in names[k + 1 : after]:
            start = int(words.start[at])
            if start < line:
                expression += [s.decode() for s in _SIGNS.findall(raw, place, start)]
                place = int(words.end[at + name.words - 1])
                if name.exception != (expression[-1:] == ["with"]):
                    if name.exception:  # without a licence before it
                        continue
                    expression.append("and")
                expression.append(name.asks)
            elif name.anywhere:
                asks = max(asks, name.asks)
            if name.licence and (start < line or name.anywhere) or name.phrase:
                own.append((at, name))
        if line > place:
            expression += [s.decode() for s in _SIGNS.findall(raw, place, line)]
        asks = max(asks, evaluate(expression))
    return own, asks


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = build_automaton()
    for batch in batches:
        for chunk in chunks(batch):
            words = split_words(chunk["text"], ALPHANUMERIC, fold=True)
            spaced = spaced_words(words)
            hits = list(automaton.iter(" " + spaced.data.tobytes().decode("latin-1")))
            last = np.searchsorted(spaced.end, [end - 1 for end, _ in hits])
            start = last - [name.words - 1 for _, name in hits] if hits else last
            row = np.searchsorted(words.first, start, side="right") - 1
            by_row: dict[int, list[tuple[int, Name]]] = {}
            for r, at, until, (_, name) in zip(row.tolist(), start.tolist(), last.tolist(), hits):
                if until < words.first[r + 1]:
                    by_row.setdefault(r, []).append((at, name))
            notices, demand = [[] for _ in range(len(chunk))], np.zeros(len(chunk))
            raw = words.data.tobytes() if by_row else b""
            for r, found in by_row.items():
                first = int(words.first[r])
                own, demand[r] = _read(found, words, raw, int(words.first[r + 1]))
                notices[r] = [{"label": name.licence, "start": at - first, "words": name.words, "phrase": False} for at, name in own if name.licence]
                notices[r] += [{"label": name.phrase, "start": at - first, "words": name.words, "phrase": True} for at, name in found if name.phrase]
            kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("phrase", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(words.counts()), pa.array(notices, kind), pa.array(demand)], names=["doc_id", "n_words", "notices", "demand"])


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence notices in each of ``docs`` (doc_id, text).

    Returns a row for each row: doc_id, n_words, notices (label, start and
    number of words, and whether it is one of ``PHRASES``, of which each place
    is listed), and demand, how much all notices ask together: 0 without any.
    Null and empty texts have no words and no notices; other columns are not
    read. Texts are lower-cased in A-Z; words are runs of ASCII letters, digits
    and characters beyond ASCII.
    """
    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(_scan, _FOUND)
