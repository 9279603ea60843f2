"""Questions about the song catalogue itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.star import SONGS_DIM_SQL, build_songs, songs_stage_of


def songs_by_year_from(songs: DataFrame) -> DataFrame:
    """Distinct songs per release year; 0 (unknown) and NULL are their own groups."""
    return songs.groupBy("year").agg(F.countDistinct("song_id").alias("songs"))


def artist_catalog_stats_from(songs: DataFrame) -> DataFrame:
    """Per artist: distinct songs, first and last known year, total seconds.

    Durations are summed over distinct (song_id, duration) pairs, so a song
    listed twice with the same length counts once.  The pairs are formed by
    a first aggregation keyed by (artist, song, duration); the second keys by
    artist alone.
    """
    known = F.when(F.col("year") > 0, F.col("year"))
    pairs = songs.groupBy("artist_id", "song_id", "duration").agg(
        F.min(known).alias("_lo"), F.max(known).alias("_hi"))
    return pairs.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("songs"),
        F.min("_lo").cast("int").alias("first_year"),
        F.max("_hi").cast("int").alias("last_year"),
        F.sum("duration").alias("total_seconds"),
    )


def songs_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return songs_by_year_from(build_songs(songs_stage_of(spark, folder)))


def artist_catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    return artist_catalog_stats_from(build_songs(songs_stage_of(spark, folder)))


_SONGS = "WITH songs AS (" + SONGS_DIM_SQL + ")\n"

SONGS_BY_YEAR_SQL = _SONGS + "SELECT year, count(DISTINCT song_id) AS songs FROM songs GROUP BY 1"
ARTIST_CATALOG_STATS_SQL = _SONGS + """SELECT artist_id, count(DISTINCT song_id) AS songs,
  CAST(min(year) FILTER (WHERE year > 0) AS INTEGER) AS first_year,
  CAST(max(year) FILTER (WHERE year > 0) AS INTEGER) AS last_year,
  (SELECT sum(duration) FROM (SELECT DISTINCT song_id, duration FROM songs s2 WHERE s2.artist_id = s.artist_id))
    AS total_seconds
FROM songs s GROUP BY 1"""
