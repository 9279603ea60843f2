"""Audits of the staged and star tables: NULLs, repeated keys, widths, repeats, matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.checks import column_profile, duplicate_keys, null_counts, width_report
from playmart.plans.star import (
    SONGPLAY_ROWS_SQL,
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    build_users,
    events_stage_of,
    songplay_rows,
    songs_stage_of,
)
from playmart.session import stored
from playmart.sources import tables
from playmart.sources.staging import SONGS_STAGE_SQL, STAGED_EVENTS_SQL, play_events


def null_audit_from(events_stage: DataFrame, songs_stage: DataFrame, songplays: DataFrame,
                    songs: DataFrame, artists: DataFrame, users: DataFrame, time: DataFrame) -> DataFrame:
    """For each NOT NULL column: NULLs in the source the load filters, and NULLs in the built table.

    One aggregate per table counts all of its columns. The source and the built
    side of a column are then added up, so the whole report is one lazy plan.
    """
    plays = play_events(events_stage)
    sources = [
        (songs_stage, [("songs", "song_id", "song_id"), ("songs", "artist_id", "artist_id"),
                       ("artists", "artist_id", "artist_id"), ("artists", "name", "artist_name")]),
        (plays, [("users", c, c) for c in ("user_id", "first_name", "last_name")]),
        (songplays, [("time", "start_time", "start_time")]),
    ]
    built = [
        (songs, [("songs", c, c) for c in ("song_id", "artist_id")]),
        (artists, [("artists", c, c) for c in ("artist_id", "name")]),
        (users, [("users", c, c) for c in ("user_id", "first_name", "last_name")]),
        (time, [("time", "start_time", "start_time")]),
    ]
    parts = []
    for side, tables_of in (("source_nulls", sources), ("table_nulls", built)):
        for df, checks in tables_of:
            counts = null_counts(df, list(dict.fromkeys(own for _, _, own in checks)))
            parts.append(counts.select(F.inline(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(own).alias(side))
                for table, column, own in checks]))))
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return stacked.groupBy("table_name", "column_name").agg(
        F.sum("source_nulls").alias("source_nulls"), F.sum("table_nulls").alias("table_nulls"))


def duplicate_key_audit_from(songs: DataFrame, artists: DataFrame, users: DataFrame,
                             time: DataFrame, songplays: DataFrame) -> DataFrame:
    """Primary-key values held by two or more rows, per star table, as text."""
    parts = [
        ("songs", songs, F.col("song_id"), "song_id"),
        ("artists", artists, F.col("artist_id"), "artist_id"),
        ("users", users, F.col("user_id").cast("string"), "user_id"),
        ("time", time, F.date_format("start_time", "yyyy-MM-dd HH:mm:ss"), "start_time"),
        ("songplays", songplays, F.col("songplay_id").cast("string"), "songplay_id"),
    ]
    out = None
    for name, df, text, key in parts:
        d = duplicate_keys(df.select(key), key).select(
            F.lit(name).alias("table_name"), text.alias("key_value"), "row_count")
        out = d if out is None else out.unionByName(d)
    return out


def string_width_audit_from(events_stage: DataFrame, songs_stage: DataFrame, max_bytes: int = 256) -> DataFrame:
    return width_report(events_stage, "events_stage", max_bytes).unionByName(
        width_report(songs_stage, "songs_stage", max_bytes))


def duplicate_events_report_from(events: DataFrame) -> DataFrame:
    """How many rows repeat another row exactly (all columns, NULLs equal).

    Rows are first counted by a hash of all columns. One whose hash no other
    row has is no repeat, so only the rest are compared, and held, whole.
    """
    hashed = events.withColumn("_hash", F.xxhash64(*events.columns))
    by_hash = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    alike = hashed.join(by_hash.where("_n > 1").select("_hash"), "_hash", "left_semi")
    groups = by_hash.where("_n = 1").select("_n").unionByName(
        alike.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_n")).select("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    ).select("total_rows", "distinct_rows", "repeated_groups",
             (F.col("total_rows") - F.col("distinct_rows")).alias("extra_rows"))


def catalog_fanout_titles_from(catalog: DataFrame) -> DataFrame:
    """(artist_name, title) pairs held under two or more song ids."""
    c = catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull() & F.col("song_id").isNotNull())
    return c.groupBy("artist_name", "title").agg(
        F.countDistinct("song_id").alias("song_ids"), F.count(F.lit(1)).alias("records")
    ).where(F.col("song_ids") >= 2)


def match_duration_check_from(events_stage: DataFrame, songs_stage: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per song: matched (play, record) pairs and those whose durations differ by over ``tolerance`` s."""
    plays = play_events(events_stage).select("artist", "song", "length")
    s = songs_stage.where(F.col("song_id").isNotNull()).select(
        F.col("artist_name").alias("_a"), F.col("title").alias("_t"), "song_id", "duration")
    pairs = plays.join(s, (plays["artist"] == s["_a"]) & (plays["song"] == s["_t"]), "inner")
    mismatch = (F.col("length").isNull() | F.col("duration").isNull()
                | (F.abs(F.col("length") - F.col("duration")) > F.lit(tolerance)))
    return pairs.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("matched_pairs"), F.count_if(mismatch).alias("mismatched_pairs")
    ).where(F.col("mismatched_pairs") > 0)


def unmatched_plays_from(events_stage: DataFrame, songs_stage: DataFrame) -> DataFrame:
    """Plays whose artist and title match no catalogue record, per (artist, song) text."""
    plays = play_events(events_stage).select("artist", "song")
    keys = songs_stage.select(F.col("artist_name").alias("_a"), F.col("title").alias("_t")) \
        .where(F.col("_a").isNotNull() & F.col("_t").isNotNull()).distinct()
    unmatched = plays.join(keys, (plays["artist"] == keys["_a"]) & (plays["song"] == keys["_t"]), "left_anti")
    return unmatched.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))


def inactive_known_users_from(known: DataFrame, events_stage: DataFrame) -> DataFrame:
    """Known users whose id appears nowhere in the staged event log."""
    seen = events_stage.select(F.col("user_id").cast("long").alias("user_id")).where(F.col("user_id").isNotNull())
    return known.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .join(seen, "user_id", "left_anti")


def orphan_key_audit_from(songs: DataFrame, artists: DataFrame, users: DataFrame,
                          time: DataFrame, songplays: DataFrame) -> DataFrame:
    """Key values that no row of their dimension holds, with the rows that refer to them.

    Rows are counted by value before the dimension is asked, so a value that
    very many rows share is looked up once.
    """
    tables_ = {"songplays": songplays, "songs": songs}
    refers = [("songplays", "song_id", songs), ("songplays", "artist_id", artists), ("songplays", "user_id", users),
              ("songplays", "start_time", time), ("songs", "artist_id", artists)]
    parts = []
    for table, column, dimension in refers:
        text = F.date_format(column, "yyyy-MM-dd HH:mm:ss") if column == "start_time" else F.col(column).cast("string")
        used = tables_[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(used.join(dimension.select(column), column, "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), text.alias("key_value"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- by folder


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    events, songs_stage = events_stage_of(spark, folder), songs_stage_of(spark, folder)
    fact = songplay_rows(events, songs_stage)
    return null_audit_from(events, songs_stage, fact, build_songs(songs_stage), build_artists(songs_stage),
                           build_users(events), build_time(fact))


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    events, songs_stage = events_stage_of(spark, folder), songs_stage_of(spark, folder)
    fact = stored(build_songplays(events, songs_stage).select("songplay_id", "start_time"), "audited-keys")
    return duplicate_key_audit_from(build_songs(songs_stage), build_artists(songs_stage),
                                    build_users(events), build_time(fact), fact)


def orphan_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    events, songs_stage = events_stage_of(spark, folder), songs_stage_of(spark, folder)
    fact = stored(songplay_rows(events, songs_stage).select("song_id", "artist_id", "user_id", "start_time"), "audited-keys")
    return orphan_key_audit_from(build_songs(songs_stage), build_artists(songs_stage),
                                 build_users(events), build_time(fact), fact)


def string_width_audit(spark: SparkSession, folder: str) -> DataFrame:
    return string_width_audit_from(events_stage_of(spark, folder), songs_stage_of(spark, folder))


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(events_stage_of(spark, folder))


def duplicate_events_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_events_report_from(tables.listen_events(spark, folder))


def catalog_fanout_titles(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_fanout_titles_from(tables.song_catalog(spark, folder))


def match_duration_check(spark: SparkSession, folder: str) -> DataFrame:
    return match_duration_check_from(events_stage_of(spark, folder), songs_stage_of(spark, folder))


def unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_plays_from(events_stage_of(spark, folder), songs_stage_of(spark, folder))


def inactive_known_users(spark: SparkSession, folder: str) -> DataFrame:
    return inactive_known_users_from(tables.known_users(spark, folder), events_stage_of(spark, folder))


# ------------------------------------------------- DuckDB SQL of the same

_EVENTS = "WITH " + STAGED_EVENTS_SQL + "\n"
_BOTH = "WITH " + STAGED_EVENTS_SQL + "," + SONGS_STAGE_SQL + "\n"

DUPLICATE_EVENTS_REPORT_SQL = """SELECT sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows,
  count(*) FILTER (WHERE n > 1) AS repeated_groups, (sum(n) - count(*))::BIGINT AS extra_rows
FROM (SELECT count(*) AS n FROM listen_events GROUP BY artist, auth, firstName, gender, itemInSession,
  lastName, length, level, location, method, page, registration, sessionId, song, status, ts,
  userAgent, userId)"""
NULL_AUDIT_SQL = "WITH " + SONGPLAY_ROWS_SQL + """
SELECT 'songs' AS table_name, 'song_id' AS column_name, count(*) FILTER (WHERE song_id IS NULL) AS source_nulls,
  0::BIGINT AS table_nulls FROM songs_stage
UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), 0 FROM songs_stage
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), 0 FROM songs_stage
UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE artist_name IS NULL), 0 FROM songs_stage
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL), 0 FROM events_stage
  WHERE page = 'NextSong'
UNION ALL SELECT 'users', 'first_name', count(*) FILTER (WHERE first_name IS NULL), 0 FROM events_stage
  WHERE page = 'NextSong'
UNION ALL SELECT 'users', 'last_name', count(*) FILTER (WHERE last_name IS NULL), 0 FROM events_stage
  WHERE page = 'NextSong'
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL), 0 FROM songplay_rows"""
CATALOG_FANOUT_TITLES_SQL = """SELECT artist_name, title, count(DISTINCT song_id) AS song_ids, count(*) AS records
FROM song_catalog WHERE artist_name IS NOT NULL AND title IS NOT NULL AND song_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2"""
MATCH_DURATION_CHECK_SQL = _BOTH + """SELECT s.song_id, count(*) AS matched_pairs,
  count(*) FILTER (WHERE e.length IS NULL OR s.duration IS NULL OR abs(e.length - s.duration) > 1.0)
    AS mismatched_pairs
FROM events_stage e JOIN songs_stage s ON e.artist = s.artist_name AND e.song = s.title
WHERE e.page = 'NextSong' AND s.song_id IS NOT NULL GROUP BY 1 HAVING mismatched_pairs > 0"""
UNMATCHED_PLAYS_SQL = _BOTH + """SELECT artist, song, count(*) AS plays FROM events_stage e
WHERE page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM songs_stage s WHERE s.artist_name = e.artist AND s.title = e.song)
GROUP BY 1, 2"""
INACTIVE_KNOWN_USERS_SQL = _EVENTS + """SELECT DISTINCT user_id FROM known_users
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM events_stage WHERE user_id IS NOT NULL)"""
STRING_WIDTH_AUDIT_SQL = _BOTH + " UNION ALL ".join(
    [f"SELECT 'events_stage' AS table_name, '{c}' AS column_name, "
     f"count(*) FILTER (WHERE octet_length(encode({c})) > 256) AS over_limit, "
     f"CAST(max(octet_length(encode({c}))) AS INTEGER) AS max_bytes FROM events_stage"
     for c in ["artist", "auth", "first_name", "gender", "last_name", "level", "location", "method",
               "page", "song", "status", "user_agent"]]
    + [f"SELECT 'songs_stage', '{c}', count(*) FILTER (WHERE octet_length(encode({c})) > 256), "
       f"CAST(max(octet_length(encode({c}))) AS INTEGER) FROM songs_stage"
       for c in ["artist_id", "artist_location", "artist_name", "song_id", "title"]]
)
STAGING_PROFILE_SQL = _EVENTS + " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS row_count, count(*) - count({f.name}) AS null_count, "
    + (f"count(*) FILTER (WHERE {f.name} = '')" if f.dataType.simpleString() == "string" else "0::BIGINT")
    + f" AS empty_count, count(DISTINCT {f.name}) AS distinct_count FROM events_stage"
    for f in schemas.EVENTS_STAGE.fields
)
DUPLICATE_KEY_AUDIT_SQL = "WITH " + SONGPLAY_ROWS_SQL + """
SELECT 'songs' AS table_name, song_id AS key_value, count(*) AS row_count FROM (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM songs_stage
  WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM songs_stage
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL) GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), count(*) FROM (
  SELECT DISTINCT user_id, first_name, last_name, gender, level FROM events_stage
  WHERE page = 'NextSong' AND user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL)
GROUP BY 2 HAVING count(*) > 1"""
ORPHAN_KEY_AUDIT_SQL = "WITH " + SONGPLAY_ROWS_SQL + """,
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM songs_stage WHERE song_id IS NOT NULL AND artist_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id FROM songs_stage WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL),
users AS (SELECT DISTINCT user_id FROM events_stage
  WHERE page = 'NextSong' AND user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT 'songplays' AS table_name, 'song_id' AS column_name, song_id AS key_value, count(*) AS row_count
FROM songplay_rows WHERE song_id NOT IN (SELECT song_id FROM songs) GROUP BY 3
UNION ALL SELECT 'songplays', 'artist_id', artist_id, count(*)
FROM songplay_rows WHERE artist_id NOT IN (SELECT artist_id FROM artists) GROUP BY 3
UNION ALL SELECT 'songplays', 'user_id', CAST(user_id AS VARCHAR), count(*)
FROM songplay_rows WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY 3
UNION ALL SELECT 'songs', 'artist_id', artist_id, count(*)
FROM songs WHERE artist_id NOT IN (SELECT artist_id FROM artists) GROUP BY 3"""
