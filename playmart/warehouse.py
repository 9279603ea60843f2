"""The warehouse: seven catalog tables in one database, stored as ZSTD Parquet.

Tables are Spark managed tables, so dropping one removes its files and a
re-created table starts empty.  Writes are positional appends or overwrites
(``insertInto``), after selecting columns in table order by name.  Columns
declared NOT NULL are guarded on the write path: a NULL aborts the job
before any file of that write is committed.  ``songs`` is stored range
partitioned and sorted by title so that title filters skip files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.session import new_run_dir

SORT_KEYS: dict[str, tuple[str, ...]] = {"songs": ("title",)}


def guard_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Fail the job when a NOT NULL column holds NULL; pass rows through otherwise."""
    out = []
    for c in df.columns:
        if c in columns:
            msg = f"NULL in NOT NULL column {table}.{c}"
            out.append(F.when(F.col(c).isNull(), F.raise_error(F.lit(msg)).cast(df.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


class Warehouse:
    """A database of the seven tables at a location the caller chooses."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        clause = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{clause}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty database under the session's shared checkpoint folder."""
        name = f"{label}_{uuid.uuid4().hex[:10]}"
        return cls(spark, name, new_run_dir(spark, label))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{table}`")

    def create_table(self, table: str, schema: T.StructType | None = None) -> None:
        """Create an empty table; fails if it exists."""
        schema = schema or schemas.TABLES[table]
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({schemas.ddl(schema)}) "
            f"USING parquet OPTIONS (compression 'zstd')"
        )

    def create_tables(self, tables: Iterable[str] = tuple(schemas.TABLES)) -> None:
        for t in tables:
            self.create_table(t)

    def drop_tables(self, tables: Iterable[str] = tuple(schemas.TABLES)) -> None:
        """Drop tables with their data; absent tables are fine."""
        for t in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")

    def reset(self, tables: Iterable[str] = tuple(schemas.TABLES)) -> None:
        tables = list(tables)
        self.drop_tables(tables)
        self.create_tables(tables)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "overwrite",
        schema: T.StructType | None = None,
    ) -> None:
        """Write ``df`` into ``table`` by column name, creating the table if needed.

        ``mode`` is ``overwrite`` (replace the rows) or ``append``. A refused or
        failed overwrite leaves the old rows as they are, and ``df`` may read
        the table that it replaces.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be overwrite or append, not {mode!r}")
        schema = schema or schemas.TABLES.get(table) or df.schema
        if not self.exists(table):
            self.create_table(table, schema)
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if table in schemas.NOT_NULL:
            out = guard_not_null(out, table, schemas.NOT_NULL[table])
        if table in SORT_KEYS:
            keys = SORT_KEYS[table]
            out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        if mode == "append":
            out.write.insertInto(self.name(table))
            return
        # The new rows take the table's place only once all of them are written.
        mark = uuid.uuid4().hex[:10]
        new, old = f"{table}_new_{mark}", f"{table}_old_{mark}"
        self.create_table(new, schema)
        try:
            out.write.insertInto(self.name(new))
        except Exception:
            self.drop_tables([new])
            raise
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(old)}")
        self.spark.sql(f"ALTER TABLE {self.name(new)} RENAME TO {self.name(table)}")
        self.drop_tables([old])

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """One row per table: (table_name, row_count)."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count")
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def max_value(self, table: str, column: str) -> int | None:
        """Largest value of a column (one scalar to the driver), or None when empty."""
        row = self.table(table).agg(F.max(column).alias("m")).first()
        return None if row is None else row["m"]
