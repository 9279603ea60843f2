"""For each vector of one table, the vectors of another with the largest inner products.

An inner product is at most the product of both lengths.  The other table is
therefore searched from its longest vector down, and a vector is done as soon
as the next length can't lead to its ``k`` best any more.  The result is that
of comparing all pairs.

The longest vectors, a fixed number, are sent to every task, which is enough
where lengths differ much, as those of learned item factors do.  Vectors that
are not done then meet the rest in cells of bounded size and similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import top_k_per_group
from playmart.session import stored

#: Vectors sent to every task: a megabyte at 16 dimensions.
LONGEST = 8192
#: Vectors compared in one step, after which it is seen who is done.
STEP = 512
#: Vectors of either table in a cell of the rest.
CELL = 16_384
#: Covers the rounding of scores, which are in single precision, up to some hundred dimensions.
SLACK = 1 + 1e-4

_FOUND = "id int, least double, needs double, items array<int>, scores array<float>"


def _needs(lengths: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The length from which on another vector may reach a score of ``least``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        needs = least / (lengths * SLACK)
    # A zero vector scores 0 with all others, so those found are as good as any.
    return np.where((lengths == 0) & (least > -np.inf), np.inf, needs)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("float32")


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype("float64"), axis=1)


def _products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products added in the order of the dimensions: the same digits however the vectors are dealt."""
    total = np.zeros((len(rows), len(others)), dtype="float32")
    for x, y in zip(rows.T, others.T, strict=True):
        total += np.multiply.outer(x, y)
    return total


def _search(rows: pd.DataFrame, items: np.ndarray, others: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of ``others``, which are sorted from the longest down, for each of ``rows``.

    ``rows`` have an id, features, the positions that are left out (``known``)
    and a score that is reached already (``least``).
    """
    vectors, least = _matrix(rows["features"]), rows["least"].to_numpy("float64")
    lengths, reach = _lengths(vectors), _lengths(others)
    known = [np.asarray([] if x is None else x, dtype="int64") for x in rows["known"]]
    known_row, known_at = np.repeat(np.arange(len(rows)), [len(x) for x in known]), np.concatenate(known)
    found = []
    for start in range(0, len(others), STEP):
        going = np.flatnonzero(_needs(lengths, least) <= reach[start])
        if not len(going):
            break
        scores = np.full((len(rows), min(STEP, len(others) - start)), -np.inf, dtype="float32")
        scores[going] = _products(vectors[going], others[start:start + STEP])
        own = (known_at >= start) & (known_at < start + STEP)
        scores[known_row[own], known_at[own] - start] = -np.inf
        if scores.shape[1] >= k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        row, at = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        found.append(pd.DataFrame({"row": row, "item": items[start + at], "score": scores[row, at]}))
    best = pd.concat(found or [pd.DataFrame({"row": [], "item": [], "score": []})])
    best = best.sort_values(["row", "score", "item"], ascending=[True, False, True])
    best = best[best.groupby("row").cumcount() < k]
    sizes = np.bincount(best["row"].astype("int64"), minlength=len(rows))
    ends = np.cumsum(sizes)
    full = sizes == k
    reached = np.full(len(rows), -np.inf)
    reached[full] = best["score"].to_numpy("float64")[ends[full] - 1]
    least = np.maximum(least, reached)
    return pd.DataFrame({
        "id": rows["id"].to_numpy(), "least": least, "needs": _needs(lengths, least),
        "items": np.split(best["item"].to_numpy("int32"), ends[:-1]),
        "scores": np.split(best["score"].to_numpy("float32"), ends[:-1])})


def _among_rest(found: DataFrame, left: DataFrame, rest: DataFrame, known: DataFrame, k: int) -> DataFrame | None:
    """What the vectors that are not done find in ``rest``; None if all are done."""
    top = rest.agg(F.max("length")).first()[0]
    if top is None:
        return None
    going = found.where(F.col("needs") <= top).select("id", "least", "needs")
    count, needs = going.agg(F.count(F.lit(1)), F.min("needs")).first()
    if not count:
        return None
    # Bands of similar length (a quarter of a power of two), cut into cells.
    rest = rest.where(F.col("length") >= needs).withColumn(
        "band", F.when(F.col("length") > 0, F.floor(4 * F.log2("length")).cast("int")).otherwise(F.lit(-10_000)))
    bands = F.broadcast(rest.groupBy("band").agg(
        F.max("length").alias("longest"), F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("cells")))
    rest = rest.join(bands, "band").select(
        "band", F.pmod(F.xxhash64("id"), "cells").cast("int").alias("cell"), F.col("id").alias("item"), "length", "features")
    hands = -(-count // CELL)
    own = known.join(going.select("id"), "id").join(rest.select("item", "band", "cell"), "item") \
        .groupBy("id", "band", "cell").agg(F.collect_list("item").alias("known"))
    rows = going.join(left, "id").join(bands, F.col("needs") <= F.col("longest")) \
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))) \
        .join(own, ["id", "band", "cell"], "left") \
        .select(F.col("band").alias("to_band"), F.col("cell").alias("to_cell"),
                F.pmod(F.xxhash64("id"), F.lit(hands)).cast("int").alias("to_hand"), "id", "features", "least", "known")
    dealt = rest.withColumn("hand", F.explode(F.sequence(F.lit(0), F.lit(hands - 1))))

    def in_cell(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or others.empty:
            return pd.DataFrame(columns=["id", "least", "needs", "items", "scores"])
        others = others.sort_values(["length", "item"], ascending=[False, True])
        places = pd.Index(others["item"])
        rows["known"] = [None if x is None else places.get_indexer(x) for x in rows["known"]]
        return _search(rows, others["item"].to_numpy(), _matrix(others["features"]), k)

    return rows.groupBy("to_band", "to_cell", "to_hand").cogroup(dealt.groupBy("band", "cell", "hand")).applyInPandas(in_cell, _FOUND)


def largest_products(left: DataFrame, right: DataFrame, known: DataFrame, k: int, longest: int = LONGEST) -> DataFrame:
    """The ``k`` rows of ``right`` with the largest inner products for each row of ``left``: id, item, score, rank.

    ``left`` and ``right`` have a unique int ``id`` and ``features``; pairs in
    ``known`` (id, item) are left out.  Ties go to the smaller item.
    """
    square = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    right = right.select("id", "features", F.sqrt(square).alias("length"))
    first = right.orderBy(F.col("length").desc(), "id").limit(longest).collect()
    items = np.array([r["id"] for r in first], dtype="int64")
    others = np.array([r["features"] for r in first], dtype="float32").reshape(len(first), len(first[0]["features"]) if first else 0)
    places = left.sparkSession.createDataFrame([(r["id"], at) for at, r in enumerate(first)], "item int, at int")
    own = known.join(F.broadcast(places), "item").groupBy("id").agg(F.collect_list("at").alias("known"))

    def among_longest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield _search(rows.assign(least=-np.inf), items, others, k)

    found = stored(left.join(own, "id", "left").select("id", "features", "known").mapInPandas(among_longest, _FOUND), "products")
    if len(first) == longest:
        last = first[-1]
        rest = right.where((F.col("length") < last["length"]) | ((F.col("length") == last["length"]) & (F.col("id") > last["id"])))
        more = _among_rest(found, left, rest, known, k)
        found = found if more is None else found.unionByName(more)
    pairs = found.select("id", F.explode(F.arrays_zip("items", "scores")).alias("pair")).select(
        "id", F.col("pair.items").alias("item"), F.col("pair.scores").cast("double").alias("score"))
    return top_k_per_group(pairs, "id", "score", "item", k)
