"""Ordered scans within a key that stay balanced when one key is huge.

``lag`` or a running total over ``Window.partitionBy(user)`` puts all of one
user's rows in one task; if a single listener holds a third of the log, that
task holds a third of the data.  These operators split each key's sequence
into buckets that follow the order (for example the hour of the event), run
the window per (key, bucket), and stitch the buckets together through a
small per-(key, bucket) summary: the previous bucket's last row, or the
total of all earlier buckets.  The summary has one row per bucket a key
touches, so its window over a key stays small whatever the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _never_null(bucket: Column) -> Column:
    """The bucket, with the lowest one for NULL: a join on it then adds no filter, so both its sides can share one shuffle."""
    return F.coalesce(bucket.cast("long"), F.lit(-(1 << 63)))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row.

    Rows are ordered by ``order`` (ascending) within ``keys``.  ``bucket``
    must never decrease along that order (a floor of the leading order
    column does).  The first row of each key gets NULLs.  Rows equal in all
    of ``order`` are taken in an unspecified order.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    w = Window.partitionBy(*keys, "_b").orderBy(*_cols(order))
    within = df.withColumn("_b", _never_null(bucket)).select(
        "*",
        *[F.lag(c).over(w).alias(f"_in_{c}") for c in carry],
        (F.row_number().over(w) == 1).alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_ends"),
    )
    # Last row of every (key, bucket), from the rows as shuffled above, then the previous bucket's last row.
    last = within.where("_ends").select(*keys, "_b", F.struct(*carry).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    boundary = last.select(*keys, "_b", F.lag("_last").over(wb).alias("_before"))
    out = within.join(boundary, [*keys, "_b"], "left")
    return out.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col("_before")[c]).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}")
            for c in carry
        ],
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    alias: str,
    how: str = "sum",
) -> DataFrame:
    """Add ``alias``: the running sum (or max) of ``value`` up to each row, peers included.

    Rows equal in ``order`` share the total (a RANGE frame), so the result
    does not depend on how ties are broken.  ``bucket`` must never decrease
    along ``order``.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    keys, order = list(keys), list(order)
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(*_cols(order)).rangeBetween(Window.unboundedPreceding, 0) \
        if len(order) == 1 else Window.partitionBy(*keys, "_b").orderBy(*_cols(order))
    within = b.withColumn("_in", agg(value).over(w))
    per_bucket = b.groupBy(*keys, "_b").agg(agg(value).alias("_tot"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*keys, "_b", agg("_tot").over(wb).alias("_before"))
    out = within.join(before, [*keys, "_b"], "left")
    if how == "sum":
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        total = F.greatest(F.col("_before"), F.col("_in"))
    return out.select(*df.columns, total.alias(alias))


def time_bucket(ts_ms: str | Column, width_ms: int = 3_600_000) -> Column:
    """Floor of epoch milliseconds to buckets of ``width_ms`` (an hour by default)."""
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.floor(t / F.lit(width_ms)).cast("long")
