"""The warehouse jobs: staging, the star schema, the whole ETL and incremental appends.

Jobs write through :class:`playmart.warehouse.Warehouse` and return small
report frames read back from the written tables, so a report always
describes what is stored.  The seven writes of a run are not atomic
together; rerunning a failed run in overwrite mode repairs it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans.star import (
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    build_users,
    events_stage_of,
    songs_stage_of,
)
from playmart.sources import feeds, tables
from playmart.warehouse import Warehouse


def stage_feeds_job(wh: Warehouse, lines: DataFrame, docs: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Load event-log lines and song files into the staging tables.

    Each feed is parsed once (persisted while its rows and its quarantine
    are written).  Returns (table_name, rows_loaded, rows_rejected):
    rows held after the run, and lines or files quarantined by this run.
    """
    rejected = {}
    for table, parsed, source in (
        ("events_stage", feeds.parse_log_lines(lines), "log_data"),
        ("songs_stage", feeds.parse_song_documents(docs), "song_data"),
    ):
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        loaded = feeds.split_loaded(parsed, schemas.TABLES[table], source)
        wh.write(loaded.rows, table, mode)
        quarantine = f"{table}_rejects"
        wh.write(loaded.rejects, quarantine, mode, schema=schemas.REJECTS)
        rejected[table] = parsed.where(F.col("_status").isin(feeds.NOT_JSON, feeds.BAD_VALUE)).count()
        parsed.unpersist()
    counts = wh.row_counts(["events_stage", "songs_stage"])
    report = wh.spark.createDataFrame(list(rejected.items()), "table_name string, rows_rejected bigint")
    return counts.join(report, "table_name").select(
        "table_name", F.col("row_count").alias("rows_loaded"), "rows_rejected")


def build_star_job(wh: Warehouse, events_stage: DataFrame, songs_stage: DataFrame,
                   mode: str = "overwrite") -> DataFrame:
    """Write songplays, users, songs, artists and time, in that order.

    In append mode new fact ids continue from the stored maximum plus one,
    and the time rows come from the fact rows this run adds.  Returns
    (table_name, row_count) of the five tables after the run.
    """
    start = 0
    if mode == "append" and wh.exists("songplays"):
        top = wh.max_value("songplays", "songplay_id")
        start = 0 if top is None else top + 1
    fact = build_songplays(events_stage, songs_stage, start=start)
    wh.write(fact, "songplays", mode)
    written = wh.table("songplays").where(F.col("songplay_id") >= F.lit(start))
    wh.write(build_users(events_stage), "users", mode)
    wh.write(build_songs(songs_stage), "songs", mode)
    wh.write(build_artists(songs_stage), "artists", mode)
    wh.write(build_time(written), "time", mode)
    return wh.row_counts(schemas.STAR_TABLES)


def run_etl_job(wh: Warehouse, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Reset the seven tables, stage both feeds and build the star from the staged rows."""
    wh.reset()
    stage_feeds_job(wh, lines, docs)
    build_star_job(wh, wh.table("events_stage"), wh.table("songs_stage"))
    return wh.row_counts(schemas.TABLES)


def append_batch_job(wh: Warehouse, lines: DataFrame) -> None:
    """Append a later batch of log lines to staging and its star rows to every star table.

    Nothing is deduplicated across batches: the new star rows come from
    the batch's staged events alone and the full song staging.
    """
    loaded = feeds.load_log_lines(lines)
    batch = f"events_batch_{abs(hash(wh.database)) % 10**8}"
    wh.write(loaded.rows, batch, schema=schemas.EVENTS_STAGE)
    wh.write(loaded.rejects, "events_stage_rejects", "append", schema=schemas.REJECTS)
    staged = wh.table(batch)
    wh.write(staged, "events_stage", "append")
    build_star_job(wh, staged, wh.table("songs_stage"), mode="append")
    wh.drop_tables([batch])


# ---------------------------------------------------------------- by folder


def stage_feeds(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "staging")
    return stage_feeds_job(wh, tables.log_lines(spark, folder), tables.song_docs(spark, folder))


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "star")
    return build_star_job(wh, events_stage_of(spark, folder), songs_stage_of(spark, folder))


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "etl")
    return run_etl_job(wh, tables.log_lines(spark, folder), tables.song_docs(spark, folder))
