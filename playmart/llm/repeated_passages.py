"""Removing passages that an earlier document already holds.

A passage repeats if a run of ``window`` words also stands in a document with
a smaller id.

1. Every window is stood for by one short phrase in it, the one with the
   smallest hash, so equal windows choose equal phrases. Phrases chosen in one
   document only end the search for their windows.
2. The other windows are counted over all documents. Those that recur are
   confirmed, and joined to passages of the first document that holds them.
3. Documents are dealt out to shards. Each shard compiles an Aho-Corasick
   automaton of the chosen phrases in the passages that its documents may
   hold, and streams its documents through it. The windows around every
   occurrence are then compared with those of the passages.

A passage that stands in very many documents is sent once to each shard, so
no task gets more than its share of them. Words are runs of characters other
than ASCII white space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.joins import if_small
from playmart.llm.words import SPACED, chunks, ngrams, split_words
from playmart.session import checkpoint_root

PHRASE = 8
#: Phrases of all documents together that may travel to every task.
BROADCAST_PHRASES = 4_000_000
#: Document text that one automaton serves. A passage goes once to each shard that needs it, so small shards mean many copies.
SHARD_BYTES = 8 << 20
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CLEAN = "doc_id long, n_words long, n_removed long, text string"


def chosen_phrases(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of each text: the code of its phrase, its first word's index in the text, and its row."""
    words = split_words(texts, SPACED)
    code, at, row = ngrams(words, PHRASE)
    span, size = window - PHRASE + 1, 1
    if len(code) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = code
    while size * 2 <= span:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    low = np.minimum(low[: len(code) - span + 1], low[span - size :])
    whole = row[: len(low)] == row[span - 1 :]
    return low[whole], (at - words.first[row])[: len(low)][whole], row[: len(low)][whole]


def _phrases(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                code, _, row = chosen_phrases(chunk["text"], window)
                new = np.append(True, (code[1:] != code[:-1]) | (row[1:] != row[:-1]))[: len(code)]
                yield pa.RecordBatch.from_arrays([chunk["doc_id"].take(pa.array(row[new])), pa.array(code[new].view(np.int64))], names=["doc_id", "phrase"])

    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                phrase, at, row = chosen_phrases(chunk["text"], window)
                code, _, _ = ngrams(split_words(chunk["text"], SPACED), window)
                known = [np.asarray(x, np.int64).view(np.uint64) for x in chunk["phrases"].to_pylist()]
                ends = np.searchsorted(row, np.arange(len(chunk) + 1))
                keep = np.concatenate([np.isin(phrase[a:b], k) for a, b, k in zip(ends, ends[1:], known)])
                yield pa.RecordBatch.from_arrays([pa.array(code[keep].view(np.int64)), chunk["doc_id"].take(pa.array(row[keep])), pa.array(at[keep])], names=["window", "doc_id", "at"])

    return run


def _passages(window: int):
    """The runs of confirmed windows that a document is the first to hold, with each phrase that may lead to them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, starts in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["starts"].to_pylist()):
                words, starts = _WORD.findall(text), np.unique(starts)
                for own in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                    passage = " ".join(words[own[0] : own[-1] + window])
                    phrases = np.unique(chosen_phrases(pa.array([passage]), window)[0])
                    rows.append((doc_id, passage, phrases.view(np.int64).tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.string(), pa.list_(pa.int64())))], names=["doc_id", "text", "phrases"])

    return run


class Passages:
    """An automaton of the phrases of some passages, and the passages' windows."""

    def __init__(self, passages: list[tuple[int, str]], window: int) -> None:
        self.window, self.automaton = window, ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        code, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        batch = pa.RecordBatch.from_arrays([pa.array([f for f, _ in passages], pa.int64()), pa.array([text for _, text in passages], pa.string())], names=["first", "text"])
        for chunk in chunks(batch):
            words = split_words(chunk["text"], SPACED)
            own, _, row = ngrams(words, window)
            code.append(own)
            first.append(np.asarray(chunk["first"])[row])
            phrase, at, _ = ngrams(words, PHRASE)
            known, one = np.unique(phrase, return_index=True)
            raw, at = words.data.tobytes(), at[one[np.isin(known, chosen_phrases(chunk["text"], window)[0])]]
            for x, y in zip(words.start[at].tolist(), words.end[at + PHRASE - 1].tolist()):
                self.automaton.add_word(f" {raw[x:y].decode()} ")
        if len(self.automaton):
            self.automaton.make_automaton()
        code, first = np.concatenate(code), np.concatenate(first)
        order = np.lexsort((first, code))
        self.code, self.first = code[order], first[order]

    def covered(self, doc_id: int, words: list[str]) -> np.ndarray:
        """Which words lie in a window that an earlier document holds."""
        count = len(words) - self.window + 1
        if not len(self.automaton) or count < 1:
            return np.zeros(len(words), bool)
        text = f" {' '.join(words)} "
        stops = [stop for stop, _ in self.automaton.iter(text)]
        if not stops:
            return np.zeros(len(words), bool)
        # Only windows around an occurrence can be in a passage.
        start = np.searchsorted(np.cumsum([len(w) + 1 for w in words]), stops) - PHRASE + 1
        near = np.flatnonzero(_marked(np.maximum(start + PHRASE - self.window, 0), np.minimum(start + 1, count), count))
        code = ngrams(split_words(pa.array([text]), SPACED), self.window)[0][near]
        at = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
        found = near[(self.code[at] == code) & (self.first[at] < doc_id)]
        return _marked(found, found + self.window, len(words))


def _marked(start: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie between a start and its stop."""
    edges = np.bincount(start, minlength=size + 1)[: size + 1] - np.bincount(np.maximum(start, stop), minlength=size + 1)[: size + 1]
    return np.cumsum(edges)[:size] > 0


def _remove(window: int):
    """Rows of a shard: first its passages, then its documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, automaton = None, [], None
        for batch in batches:
            rows = []
            for own, is_text, doc_id, text in zip(*(batch[c].to_pylist() for c in ("shard", "is_text", "doc_id", "text"))):
                if own != shard:
                    shard, held, automaton = own, [], None
                if not is_text:
                    held.append((doc_id, text))
                    continue
                automaton = automaton or Passages(held, window)
                words = _WORD.findall(text or "")
                gone = automaton.covered(doc_id, words)
                rows.append((doc_id, len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone.tolist()) if not g)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], names=["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word of ``docs`` (doc_id, text) that lies in a passage which an earlier document holds.

    Returns doc_id, n_words, n_removed, and text: the words kept, joined by
    one blank. What counts is the input, not what is left of earlier
    documents. A null text has no words. Ids should be unique; a row without
    id is neither cut nor a source. ``window`` is more than 8 and at most 64.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = texts.where("doc_id IS NOT NULL").mapInArrow(_phrases(window), "doc_id long, phrase long").checkpoint()
    recurring = chosen.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("phrase")
    found = chosen.join(if_small(recurring), "phrase").distinct().checkpoint()
    own = found.groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases"))
    own = F.broadcast(own) if found.count() <= BROADCAST_PHRASES else own
    suspects = texts.join(own, "doc_id")
    firsts = suspects.mapInArrow(_windows(window), "window long, doc_id long, at long").groupBy("window").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
    starts = firsts.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list("first.at").alias("starts"))
    passages = texts.join(starts, "doc_id").mapInArrow(_passages(window), "doc_id long, text string, phrases array<long>").checkpoint()

    shards = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // SHARD_BYTES)
    tasks = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards))
    wanted = found.select("phrase", shard.alias("shard")).distinct()
    sent = passages.withColumn("passage", F.xxhash64("doc_id", "text"))
    routes = sent.select("passage", F.explode("phrases").alias("phrase")).join(wanted, "phrase").select("passage", "shard").distinct()
    sent = sent.join(routes, "passage").select("shard", F.lit(False).alias("is_text"), "doc_id", "text")
    dealt = suspects.select(shard.alias("shard"), F.lit(True).alias("is_text"), "doc_id", "text").unionByName(sent)
    cut = dealt.repartition(tasks, "shard").sortWithinPartitions("shard", "is_text").mapInArrow(_remove(window), _CLEAN)
    rest = texts.join(own.select("doc_id"), "doc_id", "left_anti").select(F.lit(0).cast("long").alias("shard"), F.lit(True).alias("is_text"), "doc_id", "text")
    return cut.unionByName(rest.mapInArrow(_remove(window), _CLEAN))
