"""The star schema: one play fact and four dimensions.

Lineage::

    events_stage --> plays --left join songs_stage--> songplays --> time
                 \\-> users             songs_stage --> songs, artists

The fact matches plays to catalogue records on exact artist name and title
(no trimming or case folding; NULL never matches; duration is ignored), so a
title held under two song ids doubles a play, and a play matching nothing
keeps NULL ids.  Time is truncated to whole seconds before the DISTINCT, so
plays that differ only in milliseconds, or only in unmatched song text, are
one fact row.  The join is left to AQE: it broadcasts the catalogue when its
measured size allows and otherwise sort-merges, splitting a hot song's
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import date_parts, epoch_ms_to_timestamp
from playmart.operators.keys import with_surrogate_key
from playmart.operators.ranking import latest_per_key
from playmart.sources import tables
from playmart.sources.staging import (
    SONGS_STAGE_SQL,
    STAGED_EVENTS_SQL,
    play_events,
    stage_song_catalog,
    staged_events,
)


def match_songs(plays: DataFrame, songs_stage: DataFrame) -> DataFrame:
    """Every play with every catalogue record of equal artist name and title (left join)."""
    s = songs_stage.select(
        F.col("artist_name").alias("_artist"), F.col("title").alias("_title"), "song_id", "artist_id"
    )
    return plays.join(
        s, (plays["artist"] == s["_artist"]) & (plays["song"] == s["_title"]), "left"
    ).drop("_artist", "_title")


def _matched_rows(events_stage: DataFrame, songs_stage: DataFrame) -> DataFrame:
    """The fact's eight play columns of every match, repeats included."""
    matched = match_songs(
        play_events(events_stage).select(
            "ts", "user_id", "level", "session_id", "location", "user_agent", "artist", "song"),
        songs_stage,
    )
    return matched.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
    )


def songplay_rows(events_stage: DataFrame, songs_stage: DataFrame) -> DataFrame:
    """The fact's distinct rows over its eight play columns, without ids."""
    return _matched_rows(events_stage, songs_stage).distinct()


def build_songplays(events_stage: DataFrame, songs_stage: DataFrame, start: int = 0) -> DataFrame:
    """The play fact with ``songplay_id`` taking each value ``start .. start+n-1`` once."""
    rows = _matched_rows(events_stage, songs_stage)
    keyed = with_surrogate_key(rows, "songplay_id", schemas.PLAY_COLUMNS, start=start, distinct=True)
    return keyed.select(*schemas.SONGPLAYS.fieldNames())


def build_users(events_stage: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) of plays with id and names.

    A user who played at two levels has two rows, as the load's SQL gives.
    """
    return (
        play_events(events_stage)
        .where(F.col("user_id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .select(*schemas.USERS.fieldNames())
        .distinct()
    )


def build_users_latest(events_stage: DataFrame) -> DataFrame:
    """One row per user with the details of their latest play.

    Latest is the largest ts (NULL ts comes after no other play); ties go to
    the larger item_in_session, then level, first_name, last_name and
    gender, strings by code point and NULLs last.
    """
    plays = play_events(events_stage).where(
        F.col("user_id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    return latest_per_key(
        plays, "user_id",
        order=["ts", "item_in_session", "level", "first_name", "last_name", "gender"],
        values=["first_name", "last_name", "gender", "level"],
    ).select(*schemas.USERS.fieldNames())


def build_songs(songs_stage: DataFrame) -> DataFrame:
    """Distinct song records with both ids present; nothing is cleaned."""
    return (
        songs_stage.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
        .select(*schemas.SONGS.fieldNames())
        .distinct()
    )


def build_artists(songs_stage: DataFrame) -> DataFrame:
    """Distinct artist attribute sets with id and name present, in dimension names."""
    return (
        songs_stage.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def build_time(songplays: DataFrame) -> DataFrame:
    """One row per distinct non-null start time with its date parts.

    Deduplicates before deriving the parts, so each part is computed once
    per distinct time.
    """
    times = songplays.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    return times.select("start_time", *date_parts("start_time"))


def with_current_user(songplays: DataFrame, users_latest: DataFrame) -> DataFrame:
    """Each fact row with its user's current level, names and gender (NULL when unknown).

    ``users_latest`` has one row per user, so no fact row multiplies.  AQE
    broadcasts it when its measured size allows and sort-merges otherwise.
    """
    u = users_latest.select(
        "user_id",
        F.col("level").alias("current_level"),
        "first_name", "last_name", "gender",
    )
    return songplays.join(u, "user_id", "left").select(
        *schemas.SONGPLAYS.fieldNames(), "current_level", "first_name", "last_name", "gender")


# DuckDB SQL for the fact's rows (without ids) and the dimensions, as CTEs
# over the delivered tables.
SONGPLAY_ROWS_SQL = STAGED_EVENTS_SQL + "," + SONGS_STAGE_SQL + """,
songplay_rows AS (
  SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.user_id, e.level,
         s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
  FROM events_stage e LEFT JOIN songs_stage s ON e.artist = s.artist_name AND e.song = s.title
  WHERE e.page = 'NextSong'
)"""

USERS_DIM_SQL = "WITH " + STAGED_EVENTS_SQL + """
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM events_stage
WHERE page = 'NextSong' AND user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL"""

SONGS_SELECT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM songs_stage
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"""
SONGS_DIM_SQL = "WITH " + SONGS_STAGE_SQL + SONGS_SELECT_SQL

ARTISTS_SELECT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM songs_stage WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL"""
ARTISTS_DIM_SQL = "WITH " + SONGS_STAGE_SQL + ARTISTS_SELECT_SQL

TIME_DIM_SQL = "WITH " + SONGPLAY_ROWS_SQL + """
SELECT DISTINCT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM songplay_rows WHERE start_time IS NOT NULL"""

USERS_LATEST_LEVEL_SQL = "WITH " + STAGED_EVENTS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST,
         item_in_session DESC NULLS LAST, level DESC NULLS LAST, first_name DESC NULLS LAST,
         last_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM events_stage
  WHERE page = 'NextSong' AND user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT user_id, first_name, last_name, gender, level FROM ranked WHERE rn = 1"""

STAGE_LISTEN_EVENTS_SQL = "WITH " + STAGED_EVENTS_SQL + " SELECT * FROM events_stage"


# ---------------------------------------------------------------- by folder

def events_stage_of(spark: SparkSession, folder: str) -> DataFrame:
    """The staged event table typed from the decoded log of ``folder``."""
    return staged_events(tables.listen_events(spark, folder))


def songs_stage_of(spark: SparkSession, folder: str) -> DataFrame:
    """The song staging table typed from the catalogue of ``folder``."""
    return stage_song_catalog(tables.song_catalog(spark, folder))


def fact_of(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with ids, built from ``folder``'s tables (not written)."""
    return build_songplays(events_stage_of(spark, folder), songs_stage_of(spark, folder))


def fact_rows_of(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's rows without ids, for questions that only count rows."""
    return songplay_rows(events_stage_of(spark, folder), songs_stage_of(spark, folder))


def songplays_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the play fact, write it to a fresh warehouse table and return the table."""
    from playmart.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "songplays")
    wh.write(fact_of(spark, folder), "songplays")
    return wh.table("songplays")


def users_dim(spark: SparkSession, folder: str) -> DataFrame:
    from playmart.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "users")
    wh.write(build_users(events_stage_of(spark, folder)), "users")
    return wh.table("users")


def songs_dim(spark: SparkSession, folder: str) -> DataFrame:
    from playmart.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "songs")
    wh.write(build_songs(songs_stage_of(spark, folder)), "songs")
    return wh.table("songs")


def artists_dim(spark: SparkSession, folder: str) -> DataFrame:
    from playmart.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "artists")
    wh.write(build_artists(songs_stage_of(spark, folder)), "artists")
    return wh.table("artists")


def time_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact, then derive the time table from the written fact."""
    from playmart.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "time")
    wh.write(fact_of(spark, folder), "songplays")
    wh.write(build_time(wh.table("songplays")), "time")
    return wh.table("time")


def users_latest_level(spark: SparkSession, folder: str) -> DataFrame:
    return build_users_latest(events_stage_of(spark, folder))


def songplays_with_current_level(spark: SparkSession, folder: str) -> DataFrame:
    events = events_stage_of(spark, folder)
    return with_current_user(
        build_songplays(events, songs_stage_of(spark, folder)), build_users_latest(events))


def stage_listen_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events; rejected rows are written to a quarantine table beside them."""
    from playmart.sources.staging import stage_listen_events as stage
    from playmart.warehouse import Warehouse

    staged = stage(tables.listen_events(spark, folder))
    wh = Warehouse.fresh(spark, "stage")
    wh.write(staged.rejects, "quarantine", schema=schemas.REJECTS)
    wh.write(staged.rows, "events_stage")
    return wh.table("events_stage")
