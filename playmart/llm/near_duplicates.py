"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Documents with the same set of shingles form one class.
2. Each class's minima under many hash functions are grouped into bands;
   classes that share a band with another are candidates. Rows and bands are
   set so that a pair at the threshold is missed once in a million.
3. Within a family of candidates, signatures made of the low bits of each
   minimum are compared by bit counts. The expected share of chance matches
   is taken off, and pairs that may reach the threshold are compared on their
   full sets, best first, unless known links already join them.
4. The links' connected components are the groups of near duplicates.

A large family is compared in pairs of blocks, in as many tasks, and returns
at most one link for each document and task. Words are runs of characters
other than ASCII white space, lower-cased in A-Z.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.graph import components
from playmart.llm.joins import if_small
from playmart.llm.words import SPACED, chunks, mix, ngrams, split_words
from playmart.session import new_run_dir

BAND_ROWS = 7
LOW_BITS = 2
BLOCK_DOCUMENTS = 1024
_HASHED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def bands_for(percent: int) -> int:
    """Bands of ``BAND_ROWS`` minima that find a pair at the threshold but once in a million."""
    return math.ceil(math.log(1e-6) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles; a text of fewer words has one shingle, an empty one none."""
    words = split_words(texts, SPACED, fold=True)
    code, _, row = ngrams(words, size)
    count = words.counts()
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            own, _, at = ngrams(words, n)
            keep = count[at] == n
            code, row = np.concatenate((code, own[keep])), np.concatenate((row, at[keep]))
    order = np.lexsort((code, row))
    code, row = code[order], row[order]
    if len(code):
        new = np.append(True, (code[1:] != code[:-1]) | (row[1:] != row[:-1]))
        code, row = code[new], row[new]
    return np.split(code, np.searchsorted(row, np.arange(1, len(count))))


def _factors(count: int) -> np.ndarray:
    return np.random.default_rng(3).integers(1, 1 << 32, count, dtype=np.uint32) | np.uint32(1)


def minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each of the hash functions."""
    hashes, low = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(hashes), 1024):
        np.minimum(low, (hashes[i : i + 1024, None] * factors).min(axis=0), out=low)
    return low


def signature(low: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, packed into 64-bit words, one bit plane after another."""
    bits = (low * np.uint32(0x9E3779B1)) >> np.uint32(32 - LOW_BITS)
    planes = [np.packbits((bits >> np.uint32(b)).astype(np.uint8) & 1) for b in range(LOW_BITS)]
    size = -(-len(planes[0]) // 8) * 8
    return np.concatenate([np.pad(p, (0, size - len(p))) for p in planes]).view(np.uint64)


def estimate(one: np.ndarray, many: np.ndarray, count: int) -> np.ndarray:
    """Similarity of one signature to each of many: the share of equal minima, less chance matches."""
    planes = np.bitwise_xor(one, many).reshape(len(many), LOW_BITS, -1)
    differ = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1, dtype=np.int64)
    chance = 0.5**LOW_BITS
    return ((1 - differ / count) - chance) / (1 - chance)


def _hash(size: int, bands: int):
    factors = _factors(bands * BAND_ROWS)
    place = np.random.default_rng(4).integers(1, 1 << 63, (bands, BAND_ROWS), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                sets = shingle_sets(chunk["text"], size)
                keys = [mix((minima(s, factors).reshape(bands, BAND_ROWS).astype(np.uint64) * place).sum(axis=1)).view(np.int64).tolist() if len(s) else None for s in sets]
                total = [[int(x.sum().view(np.int64)) for x in (s, mix(s))] if len(s) else [None, None] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [chunk["doc_id"], pa.array([len(s) for s in sets], pa.int64()), *(pa.array(x, pa.int64()) for x in zip(*total)), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _confirm(size: int, bands: int, percent: int):
    """Links within the families of one group, enough to join all that belong together."""
    factors = _factors(bands * BAND_ROWS)
    margin = percent / 100 - 5 * math.sqrt(0.25 / len(factors)) / (1 - 0.5**LOW_BITS)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("block_a", "ascending"), ("block_b", "ascending")]).combine_chunks()
        sets = [s for chunk in table.to_batches() for part in chunks(chunk) for s in shingle_sets(part["text"], size)]
        doc, block, key = table["doc_id"].to_pylist(), np.asarray(table["block"]), list(zip(*(table[c].to_pylist() for c in ("family", "block_a", "block_b"))))
        cuts = [i for i in range(len(key)) if not i or key[i] != key[i - 1]] + [len(key)]
        links = []
        for a, b in zip(cuts, cuts[1:]):
            parent = list(range(a, b))

            def root(x: int) -> int:
                while parent[x - a] != x:
                    parent[x - a] = x = parent[parent[x - a] - a]
                return x

            marks = np.stack([signature(minima(s, factors)) for s in sets[a:b]])
            across = key[a][1] != key[a][2]
            for i in range(a, b - 1):
                like = estimate(marks[i - a], marks[i - a + 1 :], len(factors))
                near = np.flatnonzero(like >= margin)
                for j in (near[np.argsort(-like[near], kind="stable")] + i + 1).tolist():
                    if across and block[i] == block[j] or root(i) == root(j):
                        continue
                    x, y = len(sets[i]), len(sets[j])
                    if 100 * min(x, y) < percent * max(x, y):
                        continue
                    shared = x + y - len(np.union1d(sets[i], sets[j]))
                    if 100 * shared >= percent * (x + y - shared):
                        parent[root(j) - a] = root(i)
                        links.append((doc[i], doc[j]))
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*links) if links else ([], []))], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text) that share ``percent`` % of their ``words``-word shingles.

    Returns per row: doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id reachable over links), and kept (whether that is its own).
    Documents without words are linked with nothing. Rows of one doc_id are
    one document to the groups; rows without doc_id stay out of them, with a
    null component, and are kept.
    """
    spark, bands = docs.sparkSession, bands_for(percent)
    path = new_run_dir(spark, "minima")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(_hash(words, bands), _HASHED).write.parquet(path)
    hashed = spark.read.schema(_HASHED).parquet(path)
    classes = hashed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    banded = classes.select("first", F.posexplode("bands").alias("band", "key")).select("first", F.xxhash64("band", "key").alias("key"))
    shared = banded.groupBy("key").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    families = components(banded.join(shared, "key").where("first > low").select(F.col("first").alias("a"), F.col("low").alias("b")))
    found = _links(texts, families, words, percent)
    joined = components(found)
    groups = classes.select("set_a", "set_b", "first").join(joined, F.col("first") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    return hashed.drop("bands").join(groups, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _links(texts: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links between the first documents of different classes."""
    families = families.withColumnsRenamed({"node": "doc_id", "component": "family"})
    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int")
    members = families.join(sizes, "family").select("doc_id", "family", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("block"))
    members = members.checkpoint()
    count = members.count()
    texts = texts.join(if_small(members), "doc_id")
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"))
    # A large family's pair of blocks is a group of its own; small families share one.
    group = F.when(F.col("blocks") > 1, F.xxhash64("family", "block_a", "block_b")).otherwise(F.pmod(F.xxhash64("family"), F.lit(-(-count // BLOCK_DOCUMENTS) or 1)))
    return pairs.withColumn("at", group).groupBy("at").applyInArrow(_confirm(words, bands_for(percent), percent), "a long, b long")
