"""Analytic questions over the play fact and its dimensions.

Each ``*_from`` builder takes DataFrames; the function of the same name
without the suffix takes ``(spark, folder)`` and builds its inputs from the
delivered tables.  Counting questions read the fact's rows without ids
(``fact_rows_of``): the id adds nothing to a count and would cost a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import region_of
from playmart.functions.time import date_parts, week_start
from playmart.operators.ranking import count_by, mean_group_size, top_k_by_count, top_k_per_group
from playmart.plans.star import (
    ARTISTS_SELECT_SQL,
    SONGPLAY_ROWS_SQL,
    SONGS_SELECT_SQL,
    build_artists,
    build_songs,
    events_stage_of,
    fact_of,
    fact_rows_of,
    songs_stage_of,
    build_users_latest,
)

# ------------------------------------------------------------------ builders


def preview_from(songplays: DataFrame, n: int = 5) -> DataFrame:
    """``n`` fact rows, all columns; which rows is unspecified, as the question gives no order."""
    return songplays.limit(n)


def top_songs_from(songplays: DataFrame, k: int = 10) -> DataFrame:
    return top_k_by_count(songplays, "song_id", "num_plays", k)


def top_locations_from(songplays: DataFrame, k: int = 10) -> DataFrame:
    return top_k_by_count(songplays, "location", "number_of_plays", k)


def top_user_agents_from(songplays: DataFrame, k: int = 10) -> DataFrame:
    """Top agents by plays; the column is called num_users but counts plays."""
    return top_k_by_count(songplays, "user_agent", "num_users", k)


def top_users_from(songplays: DataFrame, k: int = 10) -> DataFrame:
    return top_k_by_count(songplays, "user_id", "num_songs_played", k)


def avg_plays_per_session_from(songplays: DataFrame, integer: bool = False) -> DataFrame:
    """Fact rows per session id (users sharing an id merge; NULL is one session)."""
    return mean_group_size(songplays, "session_id", "average_listens_per_session", integer=integer)


def plays_by_level_from(songplays: DataFrame) -> DataFrame:
    return count_by(songplays.select("level"), "level", "songplays_per_tier")


def plays_by_hour_from(songplays: DataFrame) -> DataFrame:
    """Plays per hour of day.  The time dimension's hour is a function of
    start_time, so it is derived in place instead of joining the dimension."""
    t = songplays.where(F.col("start_time").isNotNull())
    return count_by(t.select(F.hour("start_time").alias("hour")), "hour", "plays")


def plays_by_weekday_from(songplays: DataFrame) -> DataFrame:
    t = songplays.where(F.col("start_time").isNotNull())
    return count_by(t.select((F.dayofweek("start_time") - 1).alias("weekday")), "weekday", "plays")


def weekly_plays_by_level_from(songplays: DataFrame) -> DataFrame:
    """Plays per (calendar year, ISO week, level), as the time dimension defines year and week."""
    t = songplays.where(F.col("start_time").isNotNull())
    return count_by(
        t.select(F.year("start_time").alias("year"), F.weekofyear("start_time").alias("week"), "level"),
        ["year", "week", "level"], "plays",
    )


def plays_by_region_from(songplays: DataFrame) -> DataFrame:
    return count_by(songplays.select(region_of("location").alias("region")), "region", "plays")


def daily_active_users_from(songplays: DataFrame) -> DataFrame:
    t = songplays.where(F.col("start_time").isNotNull())
    return t.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.countDistinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("plays"),
    )


def new_listeners_daily_from(songplays: DataFrame) -> DataFrame:
    firsts = (
        songplays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("user_id").agg(F.to_date(F.min("start_time")).alias("first_date"))
    )
    return count_by(firsts.select("first_date"), "first_date", "new_users")


def weekly_retention_cohorts_from(songplays: DataFrame) -> DataFrame:
    """Cohorts by week of first play and the users of each still playing k weeks later.

    Works on distinct (user, week) pairs, at most one row per user and week,
    so the join to each user's cohort is far smaller than the fact.
    """
    active = (
        songplays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
        .select("user_id", week_start(F.to_date("start_time")).alias("week"))
        .distinct()
    )
    cohort = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = count_by(cohort.select("cohort_week"), "cohort_week", "cohort_size")
    offsets = active.join(cohort, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
    return (
        count_by(offsets, ["cohort_week", "week_offset"], "active_users")
        .join(sizes, "cohort_week")
        .select("cohort_week", "week_offset", "active_users", "cohort_size")
    )


def session_summary_from(songplays: DataFrame) -> DataFrame:
    s = songplays.where(F.col("session_id").isNotNull())
    out = s.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    return out.withColumn(
        "span_seconds", F.timestamp_diff("SECOND", F.col("first_play"), F.col("last_play")).cast("long"))


def session_length_histogram_from(songplays: DataFrame) -> DataFrame:
    sizes = count_by(songplays.select("session_id"), "session_id", "plays_in_session")
    return count_by(sizes.select("plays_in_session"), "plays_in_session", "sessions")


def approx_session_length_quantiles_from(songplays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of plays per (user, session), rank error about 1/accuracy."""
    plays = session_summary_from(songplays).select("plays")
    qs = [0.5, 0.9, 0.99]
    p = plays.agg(F.percentile_approx("plays", qs, accuracy).alias("v"))
    return p.select(
        F.posexplode(F.col("v")).alias("i", "plays")
    ).where(F.col("plays").isNotNull()).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("plays").cast("long").alias("plays"),
    )


def approx_song_reach_from(songplays: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated listeners of each song, within about 1 %.

    A sketch starts small and grows with its song's listeners up to
    ``2 ** lg_size`` bytes, so a catalogue of rarely played songs takes little memory.
    """
    s = songplays.where(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
    return s.groupBy("song_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).cast("double").alias("listeners_estimate"))


def song_daily_plays_from(songplays: DataFrame) -> DataFrame:
    s = songplays.where(F.col("song_id").isNotNull() & F.col("start_time").isNotNull())
    return count_by(s.select("song_id", F.to_date("start_time").alias("play_date")),
                    ["song_id", "play_date"], "plays")


def artist_daily_plays_from(songplays: DataFrame) -> DataFrame:
    a = songplays.where(F.col("artist_id").isNotNull() & F.col("start_time").isNotNull())
    return count_by(a.select("artist_id", F.to_date("start_time").alias("play_date")),
                    ["artist_id", "play_date"], "plays")


def top_songs_per_day_from(songplays: DataFrame, k: int = 3) -> DataFrame:
    counts = song_daily_plays_from(songplays)
    return top_k_per_group(counts, "play_date", "plays", "song_id", k).select(
        "play_date", "rank", "song_id", "plays")


def top_songs_by_level_from(songplays: DataFrame, k: int = 10) -> DataFrame:
    s = songplays.where(F.col("song_id").isNotNull() & F.col("level").isNotNull())
    counts = count_by(s.select("level", "song_id"), ["level", "song_id"], "plays")
    return top_k_per_group(counts, "level", "plays", "song_id", k).select("level", "rank", "song_id", "plays")


def _least_per_key(dim: DataFrame, keys: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Least ``value`` per key, only for the keys in the small ``keys`` frame.

    ``keys`` is a top-k result (at most k rows), so broadcasting it is safe;
    the dimension is filtered by a broadcast semi join before aggregating.
    """
    wanted = dim.join(F.broadcast(keys.select(key)), key, "left_semi")
    return wanted.groupBy(key).agg(F.min(value).alias(alias))


def top_artists_from(songplays: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    top = top_k_by_count(songplays, "artist_id", "plays", k)
    names = _least_per_key(artists, top, "artist_id", "name", "name")
    return top.join(names, "artist_id", "left").select("artist_id", "name", "plays")


def top_songs_with_titles_from(songplays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    top = top_songs_from(songplays, k)
    wanted = songs.join(F.broadcast(top.select("song_id")), "song_id", "left_semi")
    titles = wanted.groupBy("song_id").agg(F.min("title").alias("title"), F.min("artist_id").alias("artist_id"))
    with_titles = top.join(titles, "song_id", "left")
    names = _least_per_key(artists, with_titles.where(F.col("artist_id").isNotNull()),
                           "artist_id", "name", "artist_name")
    return with_titles.join(names, "artist_id", "left").select(
        "song_id", "num_plays", "title", "artist_id", "artist_name")


def plays_by_gender_from(with_current: DataFrame) -> DataFrame:
    return with_current.groupBy("gender").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users"))


def songs_never_played_from(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    played = songplays.select("song_id").where(F.col("song_id").isNotNull())
    return songs.select("song_id").distinct().join(played, "song_id", "left_anti")


def time_parts_from(songplays: DataFrame) -> DataFrame:
    """Date parts of each fact row's start time (the time dimension, repeated per play)."""
    return songplays.select("start_time", *date_parts("start_time"))


# ------------------------------------------------- DuckDB SQL of the same

_FACT = "WITH " + SONGPLAY_ROWS_SQL + "\n"


def _top_sql(key: str, alias: str) -> str:
    return _FACT + (
        f"SELECT {key}, count(*) AS {alias} FROM songplay_rows WHERE {key} IS NOT NULL "
        f"GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10")


TOP_SONGS_SQL = _top_sql("song_id", "num_plays")
TOP_LOCATIONS_SQL = _top_sql("location", "number_of_plays")
TOP_USER_AGENTS_SQL = _top_sql("user_agent", "num_users")
TOP_USERS_SQL = _top_sql("user_id", "num_songs_played")
AVG_PLAYS_PER_SESSION_SQL = _FACT + """SELECT avg(n)::DOUBLE AS average_listens_per_session
FROM (SELECT session_id, count(*) AS n FROM songplay_rows GROUP BY 1)"""
AVG_PLAYS_PER_SESSION_INT_SQL = _FACT + """SELECT (sum(n) // count(*))::BIGINT AS average_listens_per_session
FROM (SELECT session_id, count(*) AS n FROM songplay_rows GROUP BY 1)"""
PLAYS_BY_LEVEL_SQL = _FACT + "SELECT level, count(*) AS songplays_per_tier FROM songplay_rows GROUP BY 1"
PLAYS_BY_HOUR_SQL = _FACT + """SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays
FROM songplay_rows WHERE start_time IS NOT NULL GROUP BY 1"""
PLAYS_BY_WEEKDAY_SQL = _FACT + """SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, count(*) AS plays
FROM songplay_rows WHERE start_time IS NOT NULL GROUP BY 1"""
WEEKLY_PLAYS_BY_LEVEL_SQL = _FACT + """SELECT CAST(year(start_time) AS INTEGER) AS year,
  CAST(weekofyear(start_time) AS INTEGER) AS week, level, count(*) AS plays
FROM songplay_rows WHERE start_time IS NOT NULL GROUP BY 1, 2, 3"""
PLAYS_BY_REGION_SQL = _FACT + r"""SELECT CASE WHEN contains(location, ',') THEN
  regexp_replace(split_part(location, ',', -1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') END AS region,
  count(*) AS plays FROM songplay_rows GROUP BY 1"""
DAILY_ACTIVE_USERS_SQL = _FACT + """SELECT CAST(start_time AS DATE) AS play_date,
  count(DISTINCT user_id) AS active_users, count(*) AS plays
FROM songplay_rows WHERE start_time IS NOT NULL GROUP BY 1"""
NEW_LISTENERS_DAILY_SQL = _FACT + """SELECT first_date, count(*) AS new_users FROM (
  SELECT user_id, CAST(min(start_time) AS DATE) AS first_date FROM songplay_rows
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1) GROUP BY 1"""
WEEKLY_RETENTION_COHORTS_SQL = _FACT + """, active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(start_time AS DATE)) AS DATE) AS week
  FROM songplay_rows WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
cohort AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, a.week) // 7 AS INTEGER) AS week_offset,
  count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohort c USING (user_id) JOIN sizes s ON s.cohort_week = c.cohort_week GROUP BY 1, 2"""
SESSION_SUMMARY_SQL = _FACT + """SELECT user_id, session_id, count(*) AS plays, min(start_time) AS first_play,
  max(start_time) AS last_play, CAST(datediff('second', min(start_time), max(start_time)) AS BIGINT) AS span_seconds
FROM songplay_rows WHERE session_id IS NOT NULL GROUP BY 1, 2"""
SESSION_LENGTH_HISTOGRAM_SQL = _FACT + """SELECT n AS plays_in_session, count(*) AS sessions FROM (
  SELECT session_id, count(*) AS n FROM songplay_rows GROUP BY 1) GROUP BY 1"""
SONG_DAILY_PLAYS_SQL = _FACT + """SELECT song_id, CAST(start_time AS DATE) AS play_date, count(*) AS plays
FROM songplay_rows WHERE song_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2"""
ARTIST_DAILY_PLAYS_SQL = _FACT + """SELECT artist_id, CAST(start_time AS DATE) AS play_date, count(*) AS plays
FROM songplay_rows WHERE artist_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2"""
TOP_SONGS_PER_DAY_SQL =_FACT + """SELECT play_date, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song_id ASC) AS rank FROM (
    SELECT song_id, CAST(start_time AS DATE) AS play_date, count(*) AS plays FROM songplay_rows
    WHERE song_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 3"""
TOP_SONGS_BY_LEVEL_SQL = _FACT + """SELECT level, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY level ORDER BY plays DESC, song_id ASC) AS rank FROM (
    SELECT level, song_id, count(*) AS plays FROM songplay_rows
    WHERE song_id IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10"""
TOP_ARTISTS_SQL = "WITH " + SONGPLAY_ROWS_SQL + ", artists AS (" + ARTISTS_SELECT_SQL + """),
top AS (SELECT artist_id, count(*) AS plays FROM songplay_rows WHERE artist_id IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10)
SELECT t.artist_id, (SELECT min(name) FROM artists a WHERE a.artist_id = t.artist_id) AS name, t.plays
FROM top t"""
SONGS_NEVER_PLAYED_SQL = "WITH " + SONGPLAY_ROWS_SQL + ", songs AS (" + SONGS_SELECT_SQL + """)
SELECT DISTINCT song_id FROM songs WHERE song_id NOT IN (
  SELECT song_id FROM songplay_rows WHERE song_id IS NOT NULL)"""


# ---------------------------------------------------------------- by folder


def preview_songplays(spark: SparkSession, folder: str) -> DataFrame:
    return preview_from(fact_of(spark, folder))


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    return top_songs_from(fact_rows_of(spark, folder))


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    return top_locations_from(fact_rows_of(spark, folder))


def top_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    return top_user_agents_from(fact_rows_of(spark, folder))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    return top_users_from(fact_rows_of(spark, folder))


def avg_plays_per_session(spark: SparkSession, folder: str) -> DataFrame:
    return avg_plays_per_session_from(fact_rows_of(spark, folder))


def avg_plays_per_session_int(spark: SparkSession, folder: str) -> DataFrame:
    return avg_plays_per_session_from(fact_rows_of(spark, folder), integer=True)


def plays_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_level_from(fact_rows_of(spark, folder))


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_hour_from(fact_rows_of(spark, folder))


def plays_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_weekday_from(fact_rows_of(spark, folder))


def weekly_plays_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_plays_by_level_from(fact_rows_of(spark, folder))


def plays_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return plays_by_region_from(fact_rows_of(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return daily_active_users_from(fact_rows_of(spark, folder))


def new_listeners_daily(spark: SparkSession, folder: str) -> DataFrame:
    return new_listeners_daily_from(fact_rows_of(spark, folder))


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_retention_cohorts_from(fact_rows_of(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return session_summary_from(fact_rows_of(spark, folder))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return session_length_histogram_from(fact_rows_of(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_session_length_quantiles_from(fact_rows_of(spark, folder))


def approx_song_reach(spark: SparkSession, folder: str) -> DataFrame:
    return approx_song_reach_from(fact_rows_of(spark, folder))


def song_daily_plays(spark: SparkSession, folder: str) -> DataFrame:
    return song_daily_plays_from(fact_rows_of(spark, folder))


def artist_daily_plays(spark: SparkSession, folder: str) -> DataFrame:
    return artist_daily_plays_from(fact_rows_of(spark, folder))


def top_songs_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return top_songs_per_day_from(fact_rows_of(spark, folder))


def top_songs_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return top_songs_by_level_from(fact_rows_of(spark, folder))


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    return top_artists_from(fact_rows_of(spark, folder), build_artists(songs_stage_of(spark, folder)))


def top_songs_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    songs_stage = songs_stage_of(spark, folder)
    return top_songs_with_titles_from(
        fact_rows_of(spark, folder), build_songs(songs_stage), build_artists(songs_stage))


def plays_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per gender from each user's latest details; the fact's ids are not needed."""
    events = events_stage_of(spark, folder)
    latest = build_users_latest(events).select("user_id", "gender")
    return plays_by_gender_from(fact_rows_of(spark, folder).select("user_id").join(latest, "user_id", "left"))


def songs_never_played(spark: SparkSession, folder: str) -> DataFrame:
    return songs_never_played_from(build_songs(songs_stage_of(spark, folder)), fact_rows_of(spark, folder))
