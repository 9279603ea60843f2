"""Listener activity read straight from the staged event log.

Per-user sequences (tier changes, tier history) are ordered scans over each
user's events.  They use the bucketed operators of
``playmart.operators.sequence``: a listener holding a large share of the log
is split into hourly pieces instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.text import strict_int
from playmart.functions.time import epoch_ms_to_timestamp, epoch_ms_to_utc_date, int_div, week_start
from playmart.operators.funnel import ordered_steps
from playmart.operators.overlaps import overlaps
from playmart.operators.ranking import latest_per_key
from playmart.operators.sequence import time_bucket, with_previous
from playmart.plans.star import build_users_latest, events_stage_of
from playmart.sources import tables
from playmart.sources.staging import STAGED_EVENTS_SQL, play_events
from playmart.streaming.logs import gap_sessions
from playmart.warehouse import Warehouse

CANCELLED = "Cancellation Confirmation"


def user_activity_summary_from(events_stage: DataFrame) -> DataFrame:
    plays = play_events(events_stage).where(F.col("user_id").isNotNull())
    song = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), F.struct("artist", "song"))
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("session_id").alias("sessions"),
        F.sum("length").alias("seconds_played"),
        F.countDistinct(song).alias("distinct_songs"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def page_counts_by_level_from(events_stage: DataFrame) -> DataFrame:
    return events_stage.groupBy("page", "level").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))


def error_rate_daily_from(events_stage: DataFrame) -> DataFrame:
    e = events_stage.where(F.col("ts").isNotNull())
    failed = F.coalesce(strict_int("status") >= F.lit(400), F.lit(False))
    return e.groupBy(epoch_ms_to_utc_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("errors")
    ).withColumn("error_rate", F.col("errors").cast("double") / F.col("requests"))


def approx_daily_listeners_from(events_stage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct listeners per UTC day by HyperLogLog++ (relative error about ``rsd``)."""
    p = play_events(events_stage).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return p.groupBy(epoch_ms_to_utc_date("ts").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners_estimate"))


def churned_users_from(events_stage: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when, their tier then, and plays before it."""
    cancels = events_stage.where((F.col("page") == F.lit(CANCELLED)) & F.col("user_id").isNotNull())
    first = cancels.groupBy("user_id").agg(F.min("ts").alias("cancelled_at"))
    level = cancels.join(first, "user_id").where(F.col("ts") == F.col("cancelled_at")) \
        .groupBy("user_id").agg(F.max("level").alias("level_at_cancel"))
    plays = play_events(events_stage).where(F.col("user_id").isNotNull()).select("user_id", "ts")
    before = plays.join(first.where(F.col("cancelled_at").isNotNull()), "user_id") \
        .where(F.col("ts") < F.col("cancelled_at")).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        first.join(level, "user_id", "left").join(before, "user_id", "left")
        .select(
            "user_id", "cancelled_at",
            F.when(F.col("cancelled_at").isNotNull(), F.coalesce("_n", F.lit(0))).cast("long").alias("plays_before"),
            "level_at_cancel",
        )
    )


def _tier_events(events_stage: DataFrame) -> DataFrame:
    return events_stage.where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull()
    ).select("user_id", "ts", "item_in_session", "level")


def _with_previous_level(events_stage: DataFrame) -> DataFrame:
    return with_previous(
        _tier_events(events_stage), ["user_id"], ["ts", "item_in_session", "level"],
        ["level", "ts"], time_bucket("ts"))


def level_changes_from(events_stage: DataFrame) -> DataFrame:
    """Every event whose tier differs from the user's previous event's tier."""
    e = _with_previous_level(events_stage)
    return e.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))).select(
        "user_id", F.col("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"), F.col("level").alias("to_level"))


def weekly_level_changes_from(changes: DataFrame) -> DataFrame:
    up = (F.col("from_level") == F.lit("free")) & (F.col("to_level") == F.lit("paid"))
    down = (F.col("from_level") == F.lit("paid")) & (F.col("to_level") == F.lit("free"))
    return changes.groupBy(week_start(epoch_ms_to_utc_date("changed_at")).alias("week_start")).agg(
        F.count_if(up).alias("upgrades"), F.count_if(down).alias("downgrades"))


def users_level_history_from(events_stage: DataFrame) -> DataFrame:
    """One validity interval per run of constant tier per user.

    A run starts at a user's first event or at a tier change.  Each run
    ends where the next starts; the last run is open and current.  The
    stitching between runs is a second bucketed scan over run starts only.
    """
    e = _with_previous_level(events_stage)
    starts = e.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))) \
        .select("user_id", "ts", "item_in_session", "level")
    linked = with_previous(starts, ["user_id"], ["ts", "item_in_session", "level"],
                           ["level", "ts"], time_bucket("ts", 86_400_000))
    closed = linked.where(F.col("prev_ts").isNotNull()).select(
        "user_id", F.col("prev_level").alias("level"), F.col("prev_ts").alias("valid_from"),
        F.col("ts").alias("valid_to"), F.lit(False).alias("is_current"))
    last = latest_per_key(starts, "user_id", ["ts", "item_in_session", "level"], ["level", "ts"]).select(
        "user_id", "level", F.col("ts").alias("valid_from"),
        F.lit(None).cast("long").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed.unionByName(last)


def song_transitions_from(events_stage: DataFrame) -> DataFrame:
    """Counts of (song, next song) within each (user, session), after removing repeated rows.

    A session is short, so the scan is partitioned by (user, session); the
    hour bucket still splits a pathological session. Of the columns that only
    tell repeated rows from others, a 64-bit hash is moved: it is compared among
    plays of one user, time and song alone.
    """
    used = ["user_id", "session_id", "ts", "item_in_session", "artist", "song"]
    rest = [c for c in events_stage.columns if c not in used]
    plays = play_events(events_stage).where(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("ts").isNotNull()
        & F.col("artist").isNotNull() & F.col("song").isNotNull()
    ).select(*used, F.xxhash64(*rest, *[F.isnull(c) for c in rest]).alias("_rest")).distinct()
    seq = with_previous(plays.select(*used),
                        ["user_id", "session_id"], ["ts", "item_in_session", "artist", "song"],
                        ["artist", "song"], time_bucket("ts"))
    return seq.where(F.col("prev_artist").isNotNull()).groupBy(
        F.col("prev_artist").alias("from_artist"), F.col("prev_song").alias("from_song"),
        F.col("artist").alias("to_artist"), F.col("song").alias("to_song"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def session_gap_summary_from(events_stage: DataFrame) -> DataFrame:
    """Each listener's sessions by gaps of more than 30 minutes, whatever the app's session ids say."""
    plays = play_events(events_stage).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return gap_sessions(plays).withColumn("span_ms", F.col("session_end") - F.col("session_start"))


def upsert_known_users_from(known: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge latest user details into an existing user dimension.

    Users with a latest row get exactly that row; the others keep their
    existing rows, exact repeats removed.  Applying it to its own output
    changes nothing.
    """
    fresh = latest.select(F.col("user_id").cast("long").alias("user_id"),
                          "first_name", "last_name", "gender", "level")
    kept = known.select("user_id", "first_name", "last_name", "gender", "level").distinct() \
        .join(fresh.select("user_id"), "user_id", "left_anti")
    return fresh.unionByName(kept)


def upgrade_funnel_from(events_stage: DataFrame) -> DataFrame:
    """Per week of a free listener's first advert: how many saw one, then opened the upgrade page, then upgraded."""
    steps = ordered_steps(events_stage, "user_id", "ts", [
        ("saw", (F.col("page") == "Roll Advert") & (F.col("level") == "free")),
        ("opened", F.col("page") == "Upgrade"),
        ("upgraded", F.col("page") == "Submit Upgrade")])
    return steps.groupBy(week_start(epoch_ms_to_utc_date("saw")).alias("week_start")).agg(
        F.count("*").alias("saw_advert"), F.count("opened").alias("opened_upgrade"), F.count("upgraded").alias("upgraded"))


def concurrent_plays_from(events_stage: DataFrame) -> DataFrame:
    """Per listener: the most songs played at once, since when, and for how many seconds two or more played.

    A play runs for the whole seconds of its length. Events delivered again
    are one play.
    """
    length = F.col("length")
    plays = play_events(events_stage).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & (length >= 1) & (length < float("inf")))
    plays = plays.select("user_id", "session_id", "artist", "song", int_div(F.col("ts"), 1000).alias("start"),
                         F.floor(length).cast("long").alias("seconds")).distinct()
    found = overlaps(plays.withColumn("end", F.col("start") + F.col("seconds")), "user_id", "start", "end")
    return found.select("user_id", F.col("peak").alias("peak_plays"), epoch_ms_to_timestamp(F.col("peak_at") * 1000).alias("peak_at"),
                        F.col("overlap").alias("overlap_seconds"))


# ---------------------------------------------------------------- by folder


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return user_activity_summary_from(events_stage_of(spark, folder))


def page_counts_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return page_counts_by_level_from(events_stage_of(spark, folder))


def error_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    return error_rate_daily_from(events_stage_of(spark, folder))


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_listeners_from(events_stage_of(spark, folder))


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    return churned_users_from(events_stage_of(spark, folder))


def level_changes(spark: SparkSession, folder: str) -> DataFrame:
    return level_changes_from(events_stage_of(spark, folder))


def weekly_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_level_changes_from(level_changes_from(events_stage_of(spark, folder)))


def users_level_history(spark: SparkSession, folder: str) -> DataFrame:
    return users_level_history_from(events_stage_of(spark, folder))


def song_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return song_transitions_from(events_stage_of(spark, folder))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return upgrade_funnel_from(events_stage_of(spark, folder))


def concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    return concurrent_plays_from(events_stage_of(spark, folder))


def session_gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    return session_gap_summary_from(events_stage_of(spark, folder))


def merge_known_users(wh: Warehouse, latest: DataFrame) -> DataFrame:
    """Merge latest user details into the warehouse's ``known_users``, replacing the table by the result."""
    known = wh.table("known_users")
    wh.write(upsert_known_users_from(known, latest), "known_users", schema=known.schema)
    return wh.table("known_users")


def upsert_known_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered user dimension into a warehouse and merge the log's users into it."""
    wh = Warehouse.fresh(spark, "users")
    wh.write(tables.known_users(spark, folder), "known_users")
    return merge_known_users(wh, build_users_latest(events_stage_of(spark, folder)))


# ------------------------------------------------- DuckDB SQL of the same

_EVENTS = "WITH " + STAGED_EVENTS_SQL + "\n"

USER_ACTIVITY_SUMMARY_SQL = _EVENTS + """SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
  sum(length) AS seconds_played,
  count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL THEN (artist, song) END) AS distinct_songs,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM events_stage WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY 1"""
PAGE_COUNTS_BY_LEVEL_SQL = _EVENTS + """SELECT page, level, count(*) AS events, count(DISTINCT user_id) AS users
FROM events_stage GROUP BY 1, 2"""
ERROR_RATE_DAILY_SQL = _EVENTS + """SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, count(*) AS requests,
  count(*) FILTER (WHERE TRY_CAST(status AS INTEGER) >= 400) AS errors,
  (count(*) FILTER (WHERE TRY_CAST(status AS INTEGER) >= 400))::DOUBLE / count(*) AS error_rate
FROM events_stage WHERE ts IS NOT NULL GROUP BY 1"""
CHURNED_USERS_SQL = _EVENTS + """, c AS (SELECT user_id, min(ts) AS cancelled_at FROM events_stage
  WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL GROUP BY 1)
SELECT c.user_id, c.cancelled_at,
  CASE WHEN c.cancelled_at IS NOT NULL THEN (SELECT count(*) FROM events_stage p WHERE p.page = 'NextSong'
    AND p.user_id = c.user_id AND p.ts < c.cancelled_at) END AS plays_before,
  (SELECT max(level) FROM events_stage x WHERE x.page = 'Cancellation Confirmation' AND x.user_id = c.user_id
    AND x.ts = c.cancelled_at) AS level_at_cancel
FROM c"""
_ORDERED_TIERS = _EVENTS + """, t AS (
  SELECT user_id, ts, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts, item_in_session, level) AS prev
  FROM events_stage WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL)
"""
LEVEL_CHANGES_SQL = _ORDERED_TIERS + """SELECT user_id, ts AS changed_at, prev AS from_level, level AS to_level
FROM t WHERE prev IS NOT NULL AND prev <> level"""
WEEKLY_LEVEL_CHANGES_SQL = _ORDERED_TIERS + """SELECT CAST(date_trunc('week', CAST(make_timestamp(ts * 1000) AS DATE))
  AS DATE) AS week_start,
  count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
  count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades
FROM t WHERE prev IS NOT NULL AND prev <> level GROUP BY 1"""
USERS_LEVEL_HISTORY_SQL = _EVENTS + """, t AS (
  SELECT user_id, ts, item_in_session, level,
    lag(level) OVER (PARTITION BY user_id ORDER BY ts, item_in_session, level) AS prev
  FROM events_stage WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
s AS (SELECT user_id, ts, level, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, item_in_session, level) AS nxt
  FROM t WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, ts AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current FROM s"""
SESSION_GAP_SUMMARY_SQL = _EVENTS + """, p AS (SELECT user_id, ts,
    CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS first
  FROM events_stage WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT user_id, ts, sum(first) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM p)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS plays, max(ts) - min(ts) AS span_ms
FROM s GROUP BY user_id, n"""
SONG_TRANSITIONS_SQL =_EVENTS + """, p AS (SELECT DISTINCT * FROM events_stage WHERE page = 'NextSong'
  AND user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL),
q AS (SELECT artist, song,
  lag(artist) OVER w AS pa, lag(song) OVER w AS ps FROM p
  WINDOW w AS (PARTITION BY user_id, session_id ORDER BY ts, item_in_session, artist, song))
SELECT pa AS from_artist, ps AS from_song, artist AS to_artist, song AS to_song, count(*) AS transitions
FROM q WHERE pa IS NOT NULL GROUP BY 1, 2, 3, 4"""
UPGRADE_FUNNEL_SQL = _EVENTS + """, saw AS (
  SELECT user_id, min(ts) AS saw FROM events_stage
  WHERE page = 'Roll Advert' AND level = 'free' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
), opened AS (
  SELECT user_id, saw, (SELECT min(ts) FROM events_stage e WHERE e.user_id = s.user_id AND page = 'Upgrade' AND ts > saw) AS opened
  FROM saw s
), upgraded AS (
  SELECT *, (SELECT min(ts) FROM events_stage e WHERE e.user_id = o.user_id AND page = 'Submit Upgrade' AND ts > opened) AS upgraded
  FROM opened o
)
SELECT CAST(date_trunc('week', CAST(make_timestamp(saw * 1000) AS DATE)) AS DATE) AS week_start, count(*) AS saw_advert,
       count(opened) AS opened_upgrade, count(upgraded) AS upgraded FROM upgraded GROUP BY 1"""
# Counts every second of every play.
CONCURRENT_PLAYS_SQL = _EVENTS + """, plays AS (
  SELECT DISTINCT user_id, session_id, artist, song, ts // 1000 AS start, CAST(floor(length) AS BIGINT) AS seconds
  FROM events_stage WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(length) AND length >= 1
), running AS (
  SELECT user_id, second, count(*) AS n
  FROM (SELECT user_id, unnest(range(start, start + seconds)) AS second FROM plays) GROUP BY 1, 2
), tops AS (SELECT user_id, max(n) AS peak, count(*) FILTER (WHERE n >= 2) AS shared FROM running GROUP BY 1)
SELECT user_id, peak AS peak_plays, make_timestamp(min(second) * 1000000) AS peak_at, any_value(shared) AS overlap_seconds
FROM tops JOIN running USING (user_id) WHERE n = peak GROUP BY 1, 2"""
