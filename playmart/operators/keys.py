"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` sends every row to one task, and
``monotonically_increasing_id`` depends on partitioning, so neither gives
dense, reproducible ids at scale.  Instead rows are hashed into a bounded
number of buckets; each bucket's size is counted (a table of at most
``buckets`` rows, safe to broadcast), a running total over that small table
gives each bucket's first id, and ``row_number`` within the bucket, ordered by
the row's own columns, fills in the rest.  Hashing the full row spreads rows
evenly even when one user or song dominates, and the ids depend only on the
data, so a recomputed partition after an executor loss gets the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition: the session is sized for its data."""
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def with_surrogate_key(
    df: DataFrame,
    name: str,
    order: Sequence[str],
    start: int | Column = 0,
    buckets: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``name`` holding ``start .. start + n - 1``, each value once.

    ``order`` should identify a row (the fact's rows are distinct over it);
    ties still get distinct ids, in an unspecified order.  ``start`` may be
    a literal or a one-row scalar column expression such as a table's
    current maximum plus one.  With ``distinct``, ``order`` must name all
    columns, and repeated rows are dropped first: they share a bucket, so this
    takes no shuffle of its own.
    """
    b = buckets or default_buckets(df)
    cols = [F.col(c) for c in order]
    # coalesce() makes the bucket provably non-NULL, so the join below infers
    # no extra filter and both uses of `hashed` stay identical: Spark then
    # computes the input once and reuses its shuffle for the bucket sizes.
    hashed = df.withColumn("_bucket", F.coalesce(F.pmod(F.xxhash64(*cols), F.lit(b)).cast("int"), F.lit(0)))
    if distinct:
        hashed = hashed.repartition("_bucket").distinct()
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # A running total over at most `b` rows: the single window partition is bounded.
    offsets = sizes.select(
        "_bucket",
        (F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(*[c.asc_nulls_last() for c in cols])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        hashed.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (start_col + F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )
