"""Importance resampling: drawing documents by how much their words are like a target's.

Features are runs of consecutive words, hashed into a fixed number of buckets
by crc32. A bucket's gain is the logarithm of its share in the target over its
share in the corpus, in whole thousandths, and a document weighs the mean gain
of its features. Adding Gumbel noise to the weights and keeping the highest
sums draws documents without replacement, in proportion to their weights.

Corpora repeat many lines, and a line break always ends a word. So texts are
cut into lines, each distinct line's features are counted once and multiplied
by its occurrences, and runs of words that go on over a line break are added
from the documents themselves.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.words import ALPHANUMERIC, Words, chunks, spaced_words, split_words
from playmart.session import new_run_dir

#: Longer features are hashed one by one.
SIDE_BY_SIDE = 64
_COUNTED = "bucket int, n long"
_WEIGHED = "doc_id long, n_words long, n_features long, weight long"


def _crc_table() -> np.ndarray:
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ np.where(step & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return step


_CRC = _crc_table()


def crc32s(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unsigned crc32 of each stretch of bytes; all stretches advance side by side, longest first."""
    size = end - start
    order = np.argsort(-np.minimum(size, SIDE_BY_SIDE + 1).astype(np.int8), kind="stable")
    at, left = start[order], size[order]
    crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for k in range(min(int(size.max(initial=0)), SIDE_BY_SIDE)):
        n = np.count_nonzero(left > k)
        crc[:n] = _CRC[(crc[:n] ^ data[at[:n] + k]) & np.uint32(255)] ^ (crc[:n] >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~crc
    for i in np.flatnonzero(size > SIDE_BY_SIDE).tolist():
        out[i] = zlib.crc32(data[start[i] : end[i]].tobytes())
    return out


def _features(words: Words, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: buckets of all runs of that many words within a row, the first word of each, and its row."""
    words = spaced_words(words)
    row = np.repeat(np.arange(len(words.first) - 1), words.counts())
    for n in range(1, longest + 1):
        at = np.flatnonzero(row[: max(len(row) - n + 1, 0)] == row[n - 1 :])
        yield crc32s(words.data, words.start[at], words.end[at + n - 1]) % np.uint32(buckets), at, row[at]


def _filled(total: np.ndarray) -> pa.RecordBatch:
    bucket = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(total[bucket])], names=["bucket", "n"])


def _count_lines(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Features of distinct lines, each times the line's occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in chunks(batch):
                times = chunk["n"].to_numpy()
                for bucket, _, row in _features(split_words(chunk["text"], ALPHANUMERIC, fold=True), longest, buckets):
                    np.add.at(total, bucket, times[row])
        yield _filled(total)

    return run


def _count_crossings(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of words that begin on one line of a document and end on a later one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in chunks(batch):
                words = split_words(chunk["text"], ALPHANUMERIC, fold=True)
                line = np.searchsorted(np.flatnonzero(words.data == 10), words.start)
                row = np.repeat(np.arange(len(chunk)), words.counts())
                words = spaced_words(words)
                for n in range(2, longest + 1):
                    last = np.arange(n - 1, len(line))
                    last = last[(line[last] != line[last - n + 1]) & (row[last] == row[last - n + 1])]
                    total += np.bincount(crc32s(words.data, words.start[last - n + 1], words.end[last]) % np.uint32(buckets), minlength=buckets)
        yield _filled(total)

    return run


def feature_counts(docs: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How often features of up to ``longest`` words fall into each of ``buckets``, over all texts of ``docs`` (text).

    ``buckets`` numbers reach the driver, however large the corpus is. Null
    texts have no words.
    """
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("n"))
    counts = lines.mapInArrow(_count_lines(longest, buckets), _COUNTED)
    if longest > 1:
        counts = counts.unionByName(docs.select("text").mapInArrow(_count_crossings(longest, buckets), _COUNTED))
    total = np.zeros(buckets, np.int64)
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r.bucket] = r.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, with one added to every count."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gain: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                words = split_words(chunk["text"], ALPHANUMERIC, fold=True)
                n, total = np.zeros((2, len(chunk)), np.int64)
                for bucket, _, row in _features(words, longest, len(gain)):
                    n += np.bincount(row, minlength=len(chunk))
                    total += np.bincount(row, gain[bucket], len(chunk)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [chunk["doc_id"], *map(pa.array, (words.counts(), n, total // np.maximum(n, 1)))], names=["doc_id", "n_words", "n_features", "weight"])

    return run


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
                        least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) with ``least_words`` or more, by likeness to ``target`` (text).

    Returns doc_id, n_words, n_features, weight, score and rank for every row;
    rank counts drawn rows from 1, highest score first, ties to the smaller
    doc_id, and is null for the others. The noise depends on ``seed`` and
    doc_id alone, so a draw can be repeated. Null and empty texts have no
    features, weigh 0 and are not drawn; other columns are not read. Rows that
    share a doc_id are drawn each on their own. With an empty target all
    gains come from the corpus.
    """
    gain = gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    path = new_run_dir(docs.sparkSession, "weights")
    texts.mapInArrow(_weigh(gain, longest), _WEIGHED).withColumn("score", F.col("weight") + noise).write.parquet(path)
    scored = docs.sparkSession.read.schema(_WEIGHED + ", score long").parquet(path)
    able = F.col("n_words") >= least_words

    # Scores are whole numbers in a range that does not grow with the corpus: one row for each.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    levels = levels.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("wanted"))
    levels = levels.where("above < wanted").withColumnRenamed("score", "level")
    placed = scored.join(F.broadcast(levels), able & (F.col("score") == F.col("level")), "left")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = placed.where("above IS NOT NULL").withColumn("rank", F.when(place <= F.col("wanted"), place))
    rest = placed.where("above IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
