"""PageRank over a weighted directed graph held as DataFrames.

Each iteration is one join of the edge list with the current ranks and one
aggregation by target node; the mass of nodes without out-edges is
collected as a single scalar and spread evenly.  Ranks are checkpointed to
the session's checkpoint folder every few iterations so the lineage (and a
recomputation after an executor loss) stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             max_iter: int = 300, checkpoint_every: int = 5) -> DataFrame:
    """Fixed point of r(v) = (1-d)/N + d (sum_u r(u) w(u,v)/W(u) + D/N).

    ``nodes``: (node); ``edges``: (src, dst, weight) with positive weights;
    D is the rank held by nodes without out-edges.  Iterates until no rank
    changes by more than ``tol`` relative to its value (or ``max_iter``).
    Each iteration runs one Spark action, which returns both the largest
    change and the next iteration's dangling mass.  Returns (node, rank).
    """
    from playmart.session import checkpoint_root

    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    edges = edges.select("src", "dst", "weight").checkpoint()  # read twice below
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")).checkpoint()
    flagged = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("_out")), "node", "left") \
        .select("node", F.col("_out").isNull().alias("_dangling")).checkpoint()
    ranks = flagged.withColumn("rank", F.lit(1.0 / n))
    dangling = flagged.where("_dangling").count() / n
    for i in range(max_iter):
        contrib = ranks.join(norm, ranks["node"] == norm["src"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in"))
        new = flagged.join(contrib, flagged["node"] == contrib["dst"], "left").select(
            "node", "_dangling",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n)))
            .alias("rank"))
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.persist()
        stats = new.join(ranks.select("node", F.col("rank").alias("_old")), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")).alias("delta"),
            F.sum(F.when(F.col("_dangling"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    return ranks.select("node", "rank")
