"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

Patterns are all runs of ``window`` consecutive words of a benchmark item; an
item with fewer words is one pattern. A table of shifts, indexed by a hash of
the last few words at a text position, says how far the search may jump
without missing a pattern; where it says zero, the pattern is looked up by its
last and first words and compared word by word. All stretches of a text
advance side by side, each as far as the next one's first position.

Text is lower-cased in A-Z, and runs of ASCII letters, digits and characters
beyond ASCII are words. Null and empty texts have no words and no hits; items
without words are never found. Rows that share an item id are one item, and a
null item id counts as an item named ``null``. Each document row has a result
row, also for repeated ids and when either table is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import ALPHANUMERIC, chunks, mix, ngrams, split_words

#: Benchmark text that one search table is built from; more text is searched for in further passes.
PASS_BYTES = 64 << 20
_MIX = np.random.default_rng(5).integers(1, 1 << 63, 3, dtype=np.uint64) | np.uint64(1)


def _block(code: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that end at each index of ``last``."""
    total = np.zeros(len(last), np.uint64)
    for k in range(size):
        total += code[last - k] * _MIX[k]
    return mix(total)


@dataclass
class Patterns:
    """Search tables for patterns of one length."""

    length: int
    block: int
    shift: np.ndarray
    key: np.ndarray
    words: np.ndarray
    items_from: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, code: np.ndarray, start: np.ndarray, item: np.ndarray, length: int) -> Patterns:
        """Tables for the runs of ``length`` words at ``start`` in ``code``, which belong to ``item``."""
        block = min(3, length)
        words = code[start[:, None] + np.arange(length)]
        shift = np.full(1 << int(np.clip(np.ceil(np.log2(len(start) * length + 1)) + 3, 12, 26)), length - block + 1, np.uint8)
        for k in range(block - 1, length):
            np.minimum.at(shift, _block(code, start + k, block) & np.uint64(len(shift) - 1), length - 1 - k)
        key = mix(_block(code, start + length - 1, block) + _block(code, start + block - 1, block) * _MIX[0])
        # One entry for each different pattern, with all items that hold it.
        order = np.lexsort((*words.T, key))
        words, key, item = words[order], key[order], item[order]
        new = np.append(True, (words[1:] != words[:-1]).any(axis=1))
        return cls(length, block, shift, key[new], words[new], np.append(np.flatnonzero(new), len(key)), item)

    def find(self, code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each occurrence in ``code`` (rows begin at ``first``), and the pattern found there."""
        step, count = self.length - self.block + 1, np.diff(first)
        runs = np.maximum(0, -(-(count - self.length + 1) // step))
        row = np.repeat(np.arange(len(count)), runs)
        at = first[row] + self.length - 1 + (np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)) * step
        until = np.minimum(at + step, first[row + 1])
        found = []
        while len(at):
            jump = self.shift[_block(code, at, self.block) & np.uint64(len(self.shift) - 1)].astype(np.int64)
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            on = at < until
            at, until = at[on], until[on]
        last = np.concatenate(found) if found else np.zeros(0, np.int64)
        start = last - self.length + 1
        key = mix(_block(code, last, self.block) + _block(code, start + self.block - 1, self.block) * _MIX[0])
        low, high = np.searchsorted(self.key, key), np.searchsorted(self.key, key, side="right")
        start, low, high = start[low < high], low[low < high], high[low < high]
        start, which = np.repeat(start, high - low), np.repeat(low, high - low) + np.arange(int((high - low).sum())) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        same = (code[start[:, None] + np.arange(self.length)] == self.words[which]).all(axis=1)
        return start[same], which[same]


def build_patterns(texts: pa.Array, window: int) -> list[Patterns]:
    """Search tables for benchmark texts, one for each pattern length; items are row numbers."""
    words = split_words(texts, ALPHANUMERIC, fold=True)
    count, out = words.counts(), []
    for length in range(1, window + 1):
        code, at, row = ngrams(words, length)
        own = np.flatnonzero((count[row] == length) | (length == window)) if len(row) else np.zeros(0, np.int64)
        if len(own):
            out.append(Patterns.build(words.code, at[own], row[own], length))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with its own columns (text among them) and where benchmark (item_id, text) items occur.

    Adds ``n_words`` long, ``hit_words`` array<long> (indexes of the words that
    lie in an occurrence) and ``item_ids`` array<string> (the items found, sorted).
    """
    bench = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    size = bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    own = [c for c in docs.columns if c not in ("n_words", "hit_words", "item_ids")]
    found = docs.select(own).withColumns({"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<long>"), "item_ids": F.array().cast("array<string>")})
    schema = found.schema
    for k in range(passes):
        part = bench.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow().combine_chunks()
        texts = part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string())
        tables = docs.sparkSession.sparkContext.broadcast((build_patterns(texts, window), np.asarray(part["item"].to_pylist(), object)))
        found = found.mapInArrow(_search(tables, own), schema)
        if k + 1 < passes:  # one table at a time in memory
            found = found.checkpoint()
    return found


def _search(tables, own: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, names = tables.value
        for batch in batches:
            for chunk in chunks(batch):
                words = split_words(chunk["text"], ALPHANUMERIC, fold=True)
                hits = [np.zeros(0, np.int64)]
                pairs = [np.zeros((0, 2), np.int64)]
                for p in patterns:
                    start, which = p.find(words.code, words.first)
                    hits.append((start[:, None] + np.arange(p.length)).ravel())
                    n = p.items_from[which + 1] - p.items_from[which]
                    item = p.items[np.repeat(p.items_from[which] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]
                    row = np.repeat(np.searchsorted(words.first, start, side="right") - 1, n)
                    pairs.append(np.unique(np.stack((row, item), axis=1), axis=0))
                hit, pair = np.unique(np.concatenate(hits)), np.concatenate(pairs)
                row = np.searchsorted(words.first, hit, side="right") - 1
                hit_words, item_ids = chunk["hit_words"].to_pylist(), chunk["item_ids"].to_pylist()
                for r in np.unique(row).tolist():
                    hit_words[r] = sorted({*hit_words[r], *(hit[row == r] - words.first[r]).tolist()})
                    item_ids[r] = sorted({*item_ids[r], *names[pair[pair[:, 0] == r, 1]]})
                new = [pa.array(words.counts()), pa.array(hit_words, pa.list_(pa.int64())), pa.array(item_ids, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*(chunk.column(i) for i in range(len(own))), *new], names=[*own, "n_words", "hit_words", "item_ids"])

    return run


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an occurrence), n_items, items_sha256, contaminated."""
    found = find_benchmark(docs.select("doc_id", "text"), benchmark, window)
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
