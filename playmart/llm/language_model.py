"""Cross-entropy difference: how much more a document is like target text than like the corpus.

Two word-pair models, one of the target documents and one of all documents,
share one vocabulary: every word of the corpus and the edge of a document.
Counts of the background are scaled to the target's number of tokens, so both
models are smoothed alike. Each token's loss is the negative logarithm of its
probability after the token before it, and a document's score is the mean loss
under the target model less that under the background: below zero, it is more
like the target. A document's own counts are taken out of both models before
it is scored, so that one of the target is judged like any other.

The models are never gathered. Each block of documents sends its distinct pairs
to parts of the hash range, packed and compressed; a part counts its pairs over
the corpus, works out their losses and sends the sums of each document back. A
document is a circle, from its edge through all words and back to the edge, so
each token stands once before and once after another. A part that holds all
pairs of a word thus has all counts that the word's losses need. Words and pairs
too frequent for one part are counted first; pairs among those are scored where
the document is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.joins import BROADCAST_ROWS
from playmart.llm.words import SPACED, chunks, mix, split_words
from playmart.session import new_run_dir

PRIOR = 50.0
#: Code of the edge of a document.
EDGE = 0
HELD_CODES = 1_000_000
BLOCK_BYTES = 1 << 21
#: Tokens of the corpus for each part of the hash range.
PART_TOKENS = 2_000_000
#: At most so many words, and as many pairs, are too frequent for one part.
FREQUENT = 1_000_000
_COUNTED = "code long, n long, target_n long"
_SENT = "block long, part long, docs array<long>, size long, packed binary"
_ENTRY = [("word", np.int64), ("pair", np.int64), ("row", np.int32), ("n", np.int32), ("own", np.int32), ("target", np.int8)]
_SUMS = [("row", np.int32), ("n", np.int32), ("target_loss", np.float32), ("background_loss", np.float32)]
Counts = tuple[np.ndarray, np.ndarray]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's words and its edge, and the row of each."""
    words = split_words(texts, SPACED, fold=True)
    return np.insert(words.code.view(np.int64), words.first[1:], EDGE), np.repeat(np.arange(len(texts)), words.counts() + 1)


def _pairs(now: np.ndarray) -> np.ndarray:
    """Codes of each token with the one before it; each text ends with an edge, so the first word follows one."""
    before = np.concatenate(([EDGE], now[:-1]))
    return mix(mix(now.view(np.uint64)) + before.view(np.uint64)).view(np.int64)


def _pack(columns: dict[str, np.ndarray], layout: list) -> bytes:
    return pa.compress(b"".join(columns[name].astype(kind).tobytes() for name, kind in layout), codec="zstd", asbytes=True)


def _unpack(table: pa.Table, layout: list) -> dict[str, np.ndarray]:
    """The columns of all packed rows, one after the other."""
    width, out = sum(np.dtype(kind).itemsize for _, kind in layout), {name: [np.zeros(0, kind)] for name, kind in layout}
    for size, packed in zip(table["size"].to_pylist(), table["packed"]):
        data, at = pa.decompress(packed.as_buffer(), size * width, codec="zstd"), 0
        for name, kind in layout:
            out[name].append(np.frombuffer(data, kind, size, at))
            at += size * np.dtype(kind).itemsize
    return {name: np.concatenate(own) for name, own in out.items()}


def _find(codes: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each code is in the sorted ``among``, and where."""
    at = np.minimum(np.searchsorted(among, codes), max(len(among) - 1, 0))
    return (among[at] == codes) if len(among) else np.zeros(len(codes), bool), at


def _sums(code: np.ndarray, n: np.ndarray) -> Counts:
    """Distinct codes and the sums of ``n`` (all, target) of each."""
    code, at = np.unique(code, return_inverse=True)
    return code, np.stack([np.bincount(at, x, len(code)) for x in n])


def _count(batches: Iterator[pa.RecordBatch], pick: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """How often each code that ``pick`` makes of tokens occurs in all texts and in those of the target."""
    held = [(np.zeros(0, np.int64), np.zeros((2, 0)))]
    merged = lambda: _sums(np.concatenate([c for c, _ in held]), np.concatenate([n for _, n in held], axis=1))
    rows = lambda code, n: pa.RecordBatch.from_arrays([pa.array(code), *map(pa.array, n.astype(np.int64))], names=["code", "n", "target_n"])
    for batch in batches:
        for chunk in chunks(batch):
            now, row = tokens(chunk["text"])
            code, at = pick(now)
            target = chunk["is_target"].to_numpy(zero_copy_only=False)[row[at]]
            held.append(_sums(code, np.stack([np.ones(len(code)), target])))
            if sum(len(c) for c, _ in held) > 2 * HELD_CODES:
                held = [merged()]
                if len(held[0][0]) > HELD_CODES:
                    yield rows(*held.pop())
                    held = [(np.zeros(0, np.int64), np.zeros((2, 0)))]
    yield rows(*merged())


def _counted(texts: DataFrame, pick: Callable) -> DataFrame:
    found = texts.select("text", "is_target").mapInArrow(partial(_count, pick=pick), _COUNTED)
    return found.groupBy("code").agg(F.sum("n").alias("n"), F.sum("target_n").alias("target_n"))


def _gathered(counted: DataFrame, above: float) -> Counts:
    """Codes that occur more than ``above`` times, in order; the caller's limit bounds their number."""
    table = counted.where(F.col("n") > above).toArrow().sort_by("code")
    return table["code"].to_numpy(), np.stack([table[c].to_numpy() for c in ("n", "target_n")]).astype(float)


def _words_of(now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return now, np.arange(len(now))


def _pairs_among(words: np.ndarray) -> Callable:
    def pick(now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = _find(np.concatenate(([EDGE], now)), words)[0]
        at = np.flatnonzero(known[1:] & known[:-1])
        return _pairs(now)[at], at
    return pick


class _Models:
    """Both models' losses, from counts over the corpus and a document's own."""

    def __init__(self, size: int, total: int, target_total: int, words: Counts, pairs: Counts):
        self.scale, self.tokens = target_total / max(total, 1), target_total + size
        self.words, self.pairs = words, pairs

    def sums(self, e: dict[str, np.ndarray], word: np.ndarray, pair: np.ndarray, rows: int) -> dict[str, np.ndarray]:
        """Losses of entries, added up by row; ``word`` and ``pair`` hold the (all, target) counts of each."""
        out = {"n": np.bincount(e["row"], e["n"], rows)}
        for k, (name, scale, mine) in enumerate((("background_loss", self.scale, 1), ("target_loss", 1, e["target"]))):
            w, p = (word[k] - mine * e["own"]) * scale, (pair[k] - mine * e["n"]) * scale
            # The second part belongs to the token before; over a whole document it adds up to the same.
            loss = np.log(w + PRIOR) - np.log(p + PRIOR * (w + 1) / self.tokens)
            out[name] = np.bincount(e["row"], e["n"] * loss, rows)
        out["row"] = np.flatnonzero(out["n"])
        return {name: x if name == "row" else x[out["row"]] for name, x in out.items()}


def _send(models, parts: int) -> Callable:
    """Pairs of each block of documents for the parts of the hash range, and what the block can score by itself."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block = models.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for chunk in chunks(batch, size=BLOCK_BYTES):
                now, row = tokens(chunk["text"])
                in_row = mix(row.astype(np.uint64) + np.uint64(1))
                _, at, n = np.unique(mix(_pairs(now).view(np.uint64) + in_row), return_index=True, return_counts=True)
                _, same, of_word = np.unique(mix(now.view(np.uint64) + in_row), return_inverse=True, return_counts=True)
                e = {"word": now[at], "pair": _pairs(now)[at], "row": row[at], "n": n, "own": of_word[same[at]],
                     "target": chunk["is_target"].to_numpy(zero_copy_only=False)[row[at]].astype(np.int8)}
                frequent, word_at = _find(e["word"], own.words[0])
                here, pair_at = _find(e["pair"], own.pairs[0])
                done = own.sums({c: x[here] for c, x in e.items()}, own.words[1][:, word_at[here]], own.pairs[1][:, pair_at[here]], len(chunk))
                part = (mix(np.where(frequent, e["pair"], e["word"]).view(np.uint64)) % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((e["word"], part))
                order = order[~here[order]]
                e, part = {c: x[order] for c, x in e.items()}, part[order]
                cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
                spans = [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]
                # A block's own sums go to a part below zero, which passes them on.
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * (len(spans) + 1)), pa.array([-1 - block % parts, *(int(part[a]) for a, _ in spans)]),
                    pa.array([chunk["doc_id"].to_pylist(), *[None] * len(spans)], pa.list_(pa.int64())),
                    pa.array([len(done["row"]), *(b - a for a, b in spans)]),
                    pa.array([_pack(done, _SUMS), *(_pack({c: x[a:b] for c, x in e.items()}, _ENTRY) for a, b in spans)], pa.binary())],
                    names=["block", "part", "docs", "size", "packed"])
                block += 1

    return send


def _score_part(models) -> Callable:
    """Count a part's pairs and words over the corpus, and add up the losses of each document."""

    def score(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            return table
        own, e = models.value, _unpack(table, _ENTRY)
        counts = []
        for name, n in (("word", e["n"]), ("pair", e["n"])):
            code, found = _sums(e[name], np.stack([n, n * e["target"]]))
            counts.append(found[:, np.searchsorted(code, e[name])])
        frequent, at = _find(e["word"], own.words[0])
        counts[0][:, frequent] = own.words[1][:, at[frequent]]
        sizes, out = table["size"].to_numpy(), []
        ends = np.cumsum(sizes)
        for a, b in zip(ends - sizes, ends):
            mine = {c: x[a:b] for c, x in e.items()}
            out.append(own.sums(mine, counts[0][:, a:b], counts[1][:, a:b], int(mine["row"].max()) + 1))
        return pa.table({"block": table["block"], "part": table["part"], "docs": table["docs"], "size": pa.array([len(x["row"]) for x in out], pa.int64()),
                         "packed": pa.array([_pack(x, _SUMS) for x in out], pa.binary())})

    return score


def _add_up(table: pa.Table) -> pa.Table:
    """Mean losses of a block's documents."""
    docs = table["docs"].drop_null()[0].values
    e = _unpack(table, _SUMS)
    n, target, background = (np.bincount(e["row"], e[c], len(docs)) for c in ("n", "target_loss", "background_loss"))
    return pa.table({"doc_id": docs, "n_tokens": n.astype(np.int64), "target_loss": target / n, "background_loss": background / n})


def _marked(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, text and whether the target holds the row, in an order that a repeated task finds again."""
    wanted = target.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct().withColumn("found", F.lit(True))
    small = wanted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(wanted) if small else wanted, "doc_id", "left")
    texts = texts.select("doc_id", "text", F.coalesce("found", F.lit(False)).alias("is_target"))
    if small:
        return texts
    path = new_run_dir(docs.sparkSession, "marked-texts")
    texts.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(texts.schema).parquet(path)


def cross_entropy_difference(docs: DataFrame, target: DataFrame, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) against the documents whose ids ``target`` (doc_id) holds.

    Returns doc_id, n_tokens (words, and one for the end), target_loss,
    background_loss and score. Empty and null texts have the end token alone;
    rows of one doc_id are scored each by itself. Without any target document
    the target model knows no word, and the scores say so evenly. ``docs``
    should come from files or a checkpoint, so that a repeated task reads its
    rows in the same order. ``part_tokens`` sets how much of the corpus one
    task counts at a time, and changes no score.
    """
    spark, texts = docs.sparkSession, _marked(docs, target)
    path = new_run_dir(spark, "vocabulary")
    _counted(texts, _words_of).write.parquet(path)
    vocabulary = spark.read.schema(_COUNTED).parquet(path)
    size, total, target_total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("target_n"), F.lit(0))).first()
    above = max(part_tokens / 8, total / FREQUENT)
    words = _gathered(vocabulary, above)
    pairs = _gathered(_counted(texts, _pairs_among(words[0])), above)
    models = spark.sparkContext.broadcast(_Models(size, total, target_total, words, pairs))
    sent = texts.mapInArrow(_send(models, total // part_tokens + 1), _SENT)
    found = sent.groupBy("part").applyInArrow(_score_part(models), _SENT).groupBy("block").applyInArrow(
        _add_up, "doc_id long, n_tokens long, target_loss double, background_loss double")
    return found.withColumn("score", F.col("target_loss") - F.col("background_loss"))
