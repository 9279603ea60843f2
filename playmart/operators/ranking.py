"""Counting and ranking operators.

Counts use hash aggregation with a map-side partial aggregate, so a hot key
is pre-counted in every task before the shuffle.  Top-k is planned as
``TakeOrderedAndProject`` (one bounded heap per task); per-group top-k uses
``row_number`` under a rank filter, which Spark plans with a partial
``WindowGroupLimit`` before the exchange, so no task receives more than k
rows per group from each upstream task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: str | Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key; NULL keys form their own group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def top_k_by_count(df: DataFrame, key: str, alias: str, k: int = 10, drop_null: bool = True) -> DataFrame:
    """The ``k`` keys with most rows, ties broken by key ascending."""
    src = df.where(F.col(key).isNotNull()) if drop_null else df
    return (
        count_by(src.select(key), key, alias)
        .orderBy(F.col(alias).desc(), F.col(key).asc_nulls_last())
        .limit(k)
    )


def top_k_per_group(
    counts: DataFrame,
    group: str | Sequence[str],
    value: str,
    tie: str | Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``k`` rows with the largest ``value`` within each group, ranked 1..k.

    Ties are broken by ``tie`` ascending, so the ranks are a total order.
    """
    group = [group] if isinstance(group, str) else list(group)
    tie = [tie] if isinstance(tie, str) else list(tie)
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), *[F.col(t).asc_nulls_last() for t in tie])
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def mean_group_size(df: DataFrame, keys: str | Sequence[str], alias: str, integer: bool = False) -> DataFrame:
    """Average rows per group, as one row; NULL for empty input.

    ``integer=True`` gives the integer part (rounding toward zero) as bigint,
    the form an integer ``avg`` returns in some warehouses.
    """
    sizes = count_by(df.select(*([keys] if isinstance(keys, str) else keys)), keys, "_n")
    if integer:
        total, groups = F.sum("_n"), F.count(F.lit(1))
        return sizes.agg(
            F.when(groups > 0, (total - total % groups) / groups).cast("long").alias(alias)
        )
    return sizes.agg(F.avg(F.col("_n").cast("double")).alias(alias))


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key with ``values`` from the row greatest in ``order``.

    Implemented as ``max(struct(order..., values...))``, a hash aggregate with
    a partial aggregate before the shuffle, so a key holding a large share of
    the rows never lands whole in one task (a ``row_number`` window would).
    Struct comparison is field by field with NULL below any value and strings
    by code point, so "greatest" means: largest first field, NULLs last, and
    so on down the list.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fields = []
    for i, o in enumerate(order):
        fields.append((F.col(o) if isinstance(o, str) else o).alias(f"_o{i}"))
    fields += [F.col(v).alias(v) for v in values]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[v].alias(v) for v in values])
