"""Loading the raw feeds into staging, with a quarantine of what cannot load."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_instant_ntz
from playmart.sources import feeds, tables

# Slot start encoded in an event-log file name: YYYY-MM-DD-HH (UTC).
SLOT_PATTERN = r"(\d{4}-\d{2}-\d{2})-(\d{2})-events"


def slot_start_ms(path: str = "path") -> F.Column:
    """Epoch milliseconds of the UTC slot start named in a log file's path."""
    day = F.regexp_extract(F.col(path), SLOT_PATTERN, 1)
    hour = F.regexp_extract(F.col(path), SLOT_PATTERN, 2)
    start = F.to_timestamp_ntz(F.concat(day, F.lit(" "), hour, F.lit(":00:00")), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(day != F.lit(""), F.timestamp_diff(
        "MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), start)).cast("long")


def late_log_lines_from(lines: DataFrame) -> DataFrame:
    """Files holding events from before their own slot: late lines and worst lateness."""
    parsed = feeds.parse_log_lines(lines).where(
        (F.col("_status") == F.lit(feeds.OK)) & F.col("ts").isNotNull())
    t = parsed.select("path", "ts", slot_start_ms("path").alias("_slot"))
    late = F.col("ts") < F.col("_slot")
    return t.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, F.col("_slot") - F.col("ts"))).cast("long").alias("max_late_ms"),
    ).where(F.col("late_lines") > 0)


def log_line_rejects_from(lines: DataFrame) -> DataFrame:
    return feeds.load_log_lines(lines).rejects.select("path", "line_no", "reason")


def load_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered event-log lines into a fresh events_stage, quarantining rejects."""
    from playmart.warehouse import Warehouse
    from playmart import schemas

    parsed = feeds.parse_log_lines(tables.log_lines(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    loaded = feeds.split_loaded(parsed, schemas.EVENTS_STAGE, "log_data")
    wh = Warehouse.fresh(spark, "logs")
    wh.write(loaded.rejects, "quarantine", schema=schemas.REJECTS)
    wh.write(loaded.rows, "events_stage")
    parsed.unpersist()
    return wh.table("events_stage")


def load_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered song files into a fresh songs_stage, quarantining rejects."""
    from playmart.warehouse import Warehouse
    from playmart import schemas

    parsed = feeds.parse_song_documents(tables.song_docs(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    loaded = feeds.split_loaded(parsed, schemas.SONGS_STAGE, "song_data")
    wh = Warehouse.fresh(spark, "songfiles")
    wh.write(loaded.rejects, "quarantine", schema=schemas.REJECTS)
    wh.write(loaded.rows, "songs_stage")
    parsed.unpersist()
    return wh.table("songs_stage")


def log_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return log_line_rejects_from(tables.log_lines(spark, folder))


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return late_log_lines_from(tables.log_lines(spark, folder))


def instant_of(ms: str) -> F.Column:
    return epoch_ms_to_instant_ntz(ms)
