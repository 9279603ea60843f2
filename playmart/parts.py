"""Warehouse tables stored in parts (by day), so that a change rewrites only the parts it touches.

A parted table has one more column, ``part``, the text that names a row's
part. Changed parts are replaced whole through Spark's dynamic partition
overwrite: rows that leave a table are then in none of its files, and parts
without a changed row are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.functions.time import epoch_ms_to_utc_date
from playmart.warehouse import Warehouse

PART = "part"
#: Rows without a time share a part.
UNDATED = "undated"
_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"
_NEXT_ID = "next_id"


def day_of(time: str) -> Column:
    """The part of a row by a timestamp column."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit(UNDATED))


def day_of_ms(ms: str) -> Column:
    """The part of a row by a column of epoch milliseconds, in UTC."""
    return F.coalesce(epoch_ms_to_utc_date(ms).cast("string"), F.lit(UNDATED))


def create(wh: Warehouse, table: str, schema: T.StructType | None = None) -> None:
    """Create an empty parted table; fails if it exists."""
    schema = schema or schemas.TABLES[table]
    wh.spark.sql(f"CREATE TABLE {wh.name(table)} ({schemas.ddl(schema)}, {PART} STRING) "
                 f"USING parquet OPTIONS (compression 'zstd') PARTITIONED BY ({PART})")


def rows(wh: Warehouse, table: str, parts: Iterable[str] | None = None) -> DataFrame:
    """Rows with their part; with ``parts``, those alone, and no other files are read."""
    own = wh.table(table)
    return own if parts is None else own.where(F.col(PART).isin(sorted(parts)))


def names(df: DataFrame) -> list[str]:
    """The parts that rows lie in: one short text a day reaches the driver."""
    return sorted(r[0] for r in df.select(PART).distinct().collect())


def append(wh: Warehouse, df: DataFrame, table: str) -> None:
    """Add rows that have a ``part``; a part's rows are gathered, and large parts split, before they are written."""
    df.select(*wh.table(table).columns).hint("rebalance", PART).write.insertInto(wh.name(table))


def replace(wh: Warehouse, df: DataFrame, table: str, parts: Iterable[str], gather: bool = True) -> None:
    """Put ``df`` in place of all rows of ``parts``; it may read the table, and parts without rows are dropped.

    Each part is exchanged whole. A run that stops half-way leaves some parts
    old and some new, and can be repeated. Rows that are still dealt as they
    were read from the table need not be gathered by part (``gather``) again.
    """
    filled = names(df)
    before = wh.spark.conf.get(_OVERWRITE)
    wh.spark.conf.set(_OVERWRITE, "dynamic")
    try:
        df = df.select(*wh.table(table).columns)
        (df.hint("rebalance", PART) if gather else df).write.insertInto(wh.name(table), overwrite=True)
    finally:
        wh.spark.conf.set(_OVERWRITE, before)
    for part in sorted(set(parts) - set(filled)):
        wh.spark.sql(f"ALTER TABLE {wh.name(table)} DROP IF EXISTS PARTITION ({PART} = '{part}')")


def next_id(wh: Warehouse, table: str, column: str) -> int:
    """The smallest id above all that the table holds or ever gave out."""
    top = wh.max_value(table, column)
    given = wh.spark.sql(f"SHOW TBLPROPERTIES {wh.name(table)}").where(F.col("key") == _NEXT_ID).first()
    return max(0 if top is None else top + 1, int(given["value"]) if given else 0)


def give_out_ids(wh: Warehouse, table: str, until: int) -> None:
    """Note that ids below ``until`` are taken, also those of rows that leave the table later."""
    wh.spark.sql(f"ALTER TABLE {wh.name(table)} SET TBLPROPERTIES ('{_NEXT_ID}' = '{until}')")
