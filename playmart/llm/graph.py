"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import checkpoint_root

#: Links that one task finishes alone: two numbers each, some tens of megabytes.
LAST_LINKS = 2_000_000


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links of one task: each node takes the smallest label around it until none changes."""
    a, b = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *((x["a"].to_numpy(), x["b"].to_numpy()) for x in batches)))
    node, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label = np.arange(len(node))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (label[a], label[b]):  # the labels' own nodes, so that whole groups move together
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    for k in range(0, len(node), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(node[k : k + 100_000]), pa.array(node[label[k : k + 100_000]])], names=["node", "component"])


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Up to ``LAST_LINKS`` links are finished in one task. Before that, and for
    as long as there are more, two steps alternate: every node's larger
    neighbours, then its smaller ones, are linked to the smallest node it
    knows. Chains shorten by half or better each time, so long ones take few
    rounds, and the number of links never grows.
    """
    checkpoint_root(links.sparkSession)
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        count, digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count <= LAST_LINKS:
            return now.coalesce(1).mapInArrow(_finish, "node long, component long")
        if (count, digest) == before:
            break
        before = count, digest
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _nearest(both).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_nearest(large), "a")
        now = small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            small.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    ends = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
