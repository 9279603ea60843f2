"""Artist graphs: where listeners go next, and who shares listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.overlap import most_shared
from playmart.operators.pagerank import pagerank
from playmart.plans.activity import song_transitions_from
from playmart.plans.star import events_stage_of
from playmart.sources.staging import STAGED_EVENTS_SQL, play_events


def artist_rank_from(events_stage: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of artists over next-artist moves within sessions.

    Nodes are the artists of the plays the transition count considers;
    edges join different artists, weighted by their summed transitions.
    """
    plays = play_events(events_stage).where(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("ts").isNotNull()
        & F.col("artist").isNotNull() & F.col("song").isNotNull())
    nodes = plays.select(F.col("artist").alias("node"))
    t = song_transitions_from(events_stage).where(F.col("from_artist") != F.col("to_artist"))
    edges = t.groupBy(F.col("from_artist").alias("src"), F.col("to_artist").alias("dst")).agg(
        F.sum("transitions").cast("double").alias("weight"))
    return pagerank(nodes, edges).select(F.col("node").alias("artist"), "rank")


def related_artists_from(events_stage: DataFrame, k: int = 5) -> DataFrame:
    """For each artist, the ``k`` artists that share the most listeners, ties by name."""
    return most_shared(play_events(events_stage), "artist", "user_id", k).select(
        F.col("item").alias("artist"), "rank", F.col("other").alias("related_artist"), F.col("shared").alias("shared_listeners"))


def artist_rank(spark: SparkSession, folder: str) -> DataFrame:
    return artist_rank_from(events_stage_of(spark, folder))


def related_artists(spark: SparkSession, folder: str) -> DataFrame:
    return related_artists_from(events_stage_of(spark, folder))


# ------------------------------------------------- DuckDB SQL of the same

RELATED_ARTISTS_SQL = "WITH " + STAGED_EVENTS_SQL + """, l AS (SELECT DISTINCT artist, user_id FROM events_stage
  WHERE page = 'NextSong' AND artist IS NOT NULL AND user_id IS NOT NULL),
p AS (SELECT a.artist, b.artist AS related_artist, count(*) AS shared_listeners
  FROM l a JOIN l b ON a.user_id = b.user_id AND a.artist <> b.artist GROUP BY 1, 2)
SELECT artist, CAST(rank AS INTEGER) AS rank, related_artist, shared_listeners FROM (
  SELECT *, row_number() OVER (PARTITION BY artist ORDER BY shared_listeners DESC, related_artist) AS rank FROM p)
WHERE rank <= 5"""
