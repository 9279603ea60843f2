"""Ad-hoc SQL over the warehouse's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.star import (
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    build_users,
    events_stage_of,
    songs_stage_of,
)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    """Expose frames to SQL under their table names (session-scoped temporary views)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def query(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run an analyst's SQL (Spark's dialect), with optional named parameters ``:name``."""
    return spark.sql(sql, args=args or None)


def star_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The two staging tables and the five star tables built from ``folder``."""
    events, songs_stage = events_stage_of(spark, folder), songs_stage_of(spark, folder)
    fact = build_songplays(events, songs_stage)
    return {
        "events_stage": events, "songs_stage": songs_stage, "songplays": fact,
        "users": build_users(events), "songs": build_songs(songs_stage),
        "artists": build_artists(songs_stage), "time": build_time(fact),
    }


# An example of the analyst questions the views serve: plays per artist name
# and tier, for artists with at least :min_plays plays.
EXAMPLE_SQL = """
SELECT a.name AS artist, p.level, count(*) AS plays, count(DISTINCT p.user_id) AS listeners
FROM songplays p JOIN (SELECT artist_id, min(name) AS name FROM artists GROUP BY artist_id) a
  ON p.artist_id = a.artist_id
GROUP BY a.name, p.level
HAVING count(*) >= :min_plays
"""


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    register_views(spark, star_views(spark, folder))
    return query(spark, EXAMPLE_SQL, min_plays=1)
