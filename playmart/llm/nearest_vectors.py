"""Approximate nearest neighbours by cosine: a forest of random-projection trees.

The trees are fitted on a sample of at most ``SAMPLE`` different vectors; a
node splits its part of the sample at the median of a random projection. All
vectors are then dropped into a leaf of each tree. A query walks all trees at
once with one priority queue: the next node opened is the one whose splits
the query was closest to on the way, in whichever tree. What lies in the
leaves it reaches is compared with it exactly, in double precision.

The number of leaves is that of the sample, so leaves grow with the table. A
large one is compared in cells: its vectors and its queries are each dealt into
parts of about ``CELL_ROWS``, and every part of the one meets every part of the
other in a task of bounded size.

Equal vectors are one entry with its smallest ids, as many as an answer can
hold, so a vector that fills a third of the table is compared once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.words import mix

SAMPLE = 20_000
TREES = 12
LEAF_SAMPLE = 80
#: Share of all leaves that a query opens. Vectors without clusters need this
#: much for a recall of 0.9; a smaller share does for others.
OPENED = 0.05
CELL_ROWS = 10_000
SENT_ROWS = 20_000


class Tree:
    """A random-projection tree over rows of unit length."""

    def __init__(self, rows: np.ndarray, rng: np.random.Generator) -> None:
        self.normals, self.middles, self.children = [], [], []
        self.sizes = []
        self.root = self._grow(rows, rng)
        self.normals = np.array(self.normals).reshape(-1, rows.shape[1])

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> int:
        """Number of the new node; leaves are numbered -1, -2, ... and ``sizes`` has the rows of each."""
        if len(rows) > LEAF_SAMPLE:
            a, b = rows[rng.choice(len(rows), 2, replace=False)]
            normal = a - b + 1e-3 * rng.normal(size=len(a))
            normal /= np.linalg.norm(normal)
            side = rows @ normal
            middle = float(np.median(side))
            left = side < middle
            if left.any():
                node = len(self.middles)
                self.normals.append(normal)
                self.middles.append(middle)
                self.children.append(None)
                self.children[node] = (self._grow(rows[left], rng), self._grow(rows[~left], rng))
                return node
        self.sizes.append(len(rows))
        return -len(self.sizes)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        out, work = np.zeros(len(rows), np.int64), [(self.root, np.arange(len(rows)))]
        while work:
            node, at = work.pop()
            if node < 0:
                out[at] = node
            elif len(at):
                left = rows[at] @ self.normals[node] < self.middles[node]
                work += [(self.children[node][0], at[left]), (self.children[node][1], at[~left])]
        return out


def reached_leaves(trees: list[Tree], row: np.ndarray, probes: int) -> list[tuple[int, int]]:
    """The first ``probes`` leaves (tree, leaf) that a common priority queue over all trees opens."""
    sides = [t.normals @ row - np.array(t.middles) if t.middles else [] for t in trees]
    queue, out = [(0.0, k, t.root) for k, t in enumerate(trees)], []
    heapq.heapify(queue)
    while queue and len(out) < probes:
        far, k, node = heapq.heappop(queue)
        while node >= 0:
            side = float(sides[k][node])
            near, other = trees[k].children[node] if side < 0 else trees[k].children[node][::-1]
            heapq.heappush(queue, (max(far, abs(side)), k, other))
            node = near
        out.append((k, node))
    return out


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows / np.abs(rows).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(axis=1, keepdims=True)


def _cells(part: np.ndarray, asks: np.ndarray, blocks: np.ndarray, query_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows go to which cells of their leaf.

    ``part`` is any fixed number of a row's vector and ``blocks`` the number of
    blocks that its leaf deals candidates into. A candidate goes to its own block
    beside each block of queries, and a query to its own beside each of candidates.
    """
    copies = np.where(asks, blocks, query_blocks)
    row = np.repeat(np.arange(len(part)), copies)
    other = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
    own = part[row] % np.where(asks[row], query_blocks, blocks[row])
    return row, np.where(asks[row], other * query_blocks + own, own * query_blocks + other)


def _place(forest, probes: int):
    """Each vector's leaves, as a candidate, and those it asks for as a query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, blocks, query_blocks = forest.value
        starts = np.cumsum([0, *map(len, blocks)])
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                rows = _unit(part["vector"])
                at = [np.arange(len(part))] * len(trees)
                tree = [np.full(len(part), k) for k in range(len(trees))]
                leaf, asks = [t.leaf_of(rows) for t in trees], [np.zeros(len(part) * len(trees), bool)]
                for i in np.flatnonzero(np.asarray(part["is_query"].to_pylist(), bool)).tolist():
                    found = np.array(reached_leaves(trees, rows[i], probes), np.int64)
                    at.append(np.full(len(found), i))
                    tree.append(found[:, 0])
                    leaf.append(found[:, 1])
                    asks.append(np.ones(len(found), bool))
                at, tree, leaf, asks = map(np.concatenate, (at, tree, leaf, asks))
                number = (mix(np.asarray(part["entry"]).view(np.uint64)) >> np.uint64(1)).astype(np.int64)
                row, cell = _cells(number[at], asks, np.concatenate(blocks)[starts[tree] - leaf - 1], query_blocks)
                for i in range(0, len(row), SENT_ROWS):
                    own = row[i : i + SENT_ROWS]
                    sent = part.select(["entry", "vector"]).take(pa.array(at[own]))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (tree[own], leaf[own], cell[i : i + SENT_ROWS], asks[own])), *sent.columns],
                                                     names=["tree", "leaf", "cell", "asks", "entry", "vector"])

    return run


def _compare(most: int):
    """The best candidates of one cell for each of its queries."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks, entry = np.asarray(table["asks"].to_pylist(), bool), np.asarray(table["entry"])
        out = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
        if asks.any() and not asks.all():
            rows = np.asarray(table["vector"].combine_chunks().flatten(), np.float64).reshape(len(table), -1)
            norm = np.sqrt((rows * rows).sum(axis=1))
            others, ids = rows[~asks], entry[~asks]
            for i in np.flatnonzero(asks).tolist():
                score = others @ rows[i] / (norm[~asks] * norm[i])
                best = np.flatnonzero(score >= np.partition(score, -most)[-most]) if len(score) > most else np.arange(len(score))
                best = best[np.lexsort((ids[best], -score[best]))[:most]]
                out[0].append(np.stack((np.full(len(best), entry[i]), ids[best]), axis=1))
                out[1].append(score[best])
        pairs = np.concatenate(out[0])
        return pa.table({"query": pairs[:, 0], "entry": pairs[:, 1], "score": np.concatenate(out[1])})

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, opened: float = OPENED) -> DataFrame:
    """The ``k`` nearest rows found for each query row of ``vectors`` (vec_id, embedding), the row itself aside.

    Returns query_id, rank from 1, vec_id and score (the cosine); equal
    scores go by vec_id. Null or zero vectors, those with a null or
    non-finite part, those of another length than most, and rows without an
    id take no part. With too few rows, all of them are returned.
    """
    spark = vectors.sparkSession
    one = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), one.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x != 0)")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length.n if length else 0)).withColumn("key", F.struct(F.xxhash64("vector"), F.hash("vector")))
    # An answer holds at most k ids besides the query's own, so an entry needs no more.
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    entries = first.groupBy("key").agg(F.min("vec_id").alias("entry"), F.array_sort(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector"))
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "key")
    entries = entries.join(queries.select("key").distinct().withColumn("asked", F.lit(True)), "key", "left").select(
        "key", "entry", "ids", "vector", F.coalesce("asked", F.lit(False)).alias("is_query")).checkpoint()
    sample = entries.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    units, rng = _unit(sample["vector"].combine_chunks()), np.random.default_rng(1)
    trees = [Tree(units, rng) for _ in range(TREES if len(units) > LEAF_SAMPLE else 1)]
    leaves = sum(len(t.sizes) for t in trees)
    probes = max(min(leaves, 2 * len(trees)), round(opened * leaves))
    held, asked = entries.agg(F.count("*"), F.count_if("is_query")).first()
    # The sample tells how much of the table each leaf will hold.
    blocks = [np.ceil(np.array(t.sizes) * held / (len(units) * CELL_ROWS)).astype(np.int64) for t in trees]
    forest = spark.sparkContext.broadcast((trees, blocks, max(1, -(-asked * probes // (leaves * CELL_ROWS)))))
    placed = entries.select("entry", "vector", "is_query").mapInArrow(_place(forest, probes), "tree long, leaf long, cell long, asks boolean, entry long, vector array<double>")
    found = placed.groupBy("tree", "leaf", "cell").applyInArrow(_compare(k + 1), "query long, entry long, score double").groupBy("query", "entry").agg(F.max("score").alias("score"))
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "entry"))).where(F.col("place") <= k + 1)
    answers = best.join(entries.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("vec_id"))
    answers = answers.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= k + 1)
    asked = queries.join(entries.select("key", F.col("entry").alias("query")), "key").join(answers.drop("place"), "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return asked.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
