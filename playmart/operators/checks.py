"""Data checks that stand in for constraints Parquet tables do not enforce.

Each check is one distributed aggregation that returns a small report;
nothing is rejected or rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.text import utf8_bytes


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``<c>`` = number of NULLs in column ``c``, for each column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def duplicate_keys(df: DataFrame, keys: str | Sequence[str], alias: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with how many; NULL keys are not reported."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    present = df.where(F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1
                       else F.col(keys[0]).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) > 1)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def width_report(df: DataFrame, table: str, max_bytes: int = 256) -> DataFrame:
    """Per string column: values over ``max_bytes`` UTF-8 bytes and the widest value's bytes.

    One aggregation pass over the table; the one-row result is unpivoted to
    one row per column.
    """
    cols = string_columns(df)
    wide = df.agg(
        *[F.count_if(utf8_bytes(c) > F.lit(max_bytes)).alias(f"o_{i}") for i, c in enumerate(cols)],
        *[F.max(utf8_bytes(c)).alias(f"m_{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"o_{i}").cast("long").alias("over_limit"),
                 F.col(f"m_{i}").cast("int").alias("max_bytes"))
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows)).select(F.lit(table).alias("table_name"), "*")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact empty strings and distinct non-NULL values.

    Rows are unpivoted to (column, value as text) and counted with two hash
    aggregations; every column's distinct values are counted in the same
    pass instead of one ``count(DISTINCT)`` plan per column.  Values are
    compared as their text, which for these types is exact.
    """
    fields = df.schema.fields
    cells = F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f.name).cast("string").alias("v"),
                 (F.col(f.name) == F.lit("")).alias("e") if isinstance(f.dataType, T.StringType)
                 else F.lit(False).alias("e"))
        for i, f in enumerate(fields)
    ])
    long = df.select(F.inline(cells))
    per_value = long.groupBy("i", "v").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce("e", F.lit(False))).alias("e"))
    names = F.array(*[F.lit(f.name) for f in fields])
    out = per_value.groupBy("i").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("e"), F.col("n")).otherwise(0)).alias("empty_count"),
        F.count_if(F.col("v").isNotNull()).alias("distinct_count"),
    )
    return out.select(
        F.element_at(names, F.col("i") + 1).alias("column_name"),
        F.col("row_count").cast("long"), F.col("null_count").cast("long"),
        F.col("empty_count").cast("long"), F.col("distinct_count").cast("long"),
    )
