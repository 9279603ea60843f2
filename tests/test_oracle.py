"""Each question against its DuckDB statement over the same delivered tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from playmart.plans import activity, analytics, audits, catalog, graph, star, upkeep

TABLES = ["listen_events", "song_catalog", "log_lines", "song_docs", "known_users"]

CASES = [
    (star.users_dim, star.USERS_DIM_SQL),
    (star.songs_dim, star.SONGS_DIM_SQL),
    (star.artists_dim, star.ARTISTS_DIM_SQL),
    (star.time_dim, star.TIME_DIM_SQL),
    (star.users_latest_level, star.USERS_LATEST_LEVEL_SQL),
    (star.stage_listen_events, star.STAGE_LISTEN_EVENTS_SQL),
    (analytics.top_songs, analytics.TOP_SONGS_SQL),
    (analytics.top_locations, analytics.TOP_LOCATIONS_SQL),
    (analytics.top_user_agents, analytics.TOP_USER_AGENTS_SQL),
    (analytics.top_users, analytics.TOP_USERS_SQL),
    (analytics.avg_plays_per_session, analytics.AVG_PLAYS_PER_SESSION_SQL),
    (analytics.avg_plays_per_session_int, analytics.AVG_PLAYS_PER_SESSION_INT_SQL),
    (analytics.plays_by_level, analytics.PLAYS_BY_LEVEL_SQL),
    (analytics.plays_by_hour, analytics.PLAYS_BY_HOUR_SQL),
    (analytics.plays_by_weekday, analytics.PLAYS_BY_WEEKDAY_SQL),
    (analytics.weekly_plays_by_level, analytics.WEEKLY_PLAYS_BY_LEVEL_SQL),
    (analytics.plays_by_region, analytics.PLAYS_BY_REGION_SQL),
    (analytics.daily_active_users, analytics.DAILY_ACTIVE_USERS_SQL),
    (analytics.new_listeners_daily, analytics.NEW_LISTENERS_DAILY_SQL),
    (analytics.weekly_retention_cohorts, analytics.WEEKLY_RETENTION_COHORTS_SQL),
    (analytics.session_summary, analytics.SESSION_SUMMARY_SQL),
    (analytics.session_length_histogram, analytics.SESSION_LENGTH_HISTOGRAM_SQL),
    (analytics.song_daily_plays, analytics.SONG_DAILY_PLAYS_SQL),
    (analytics.top_songs_per_day, analytics.TOP_SONGS_PER_DAY_SQL),
    (analytics.top_songs_by_level, analytics.TOP_SONGS_BY_LEVEL_SQL),
    (analytics.top_artists, analytics.TOP_ARTISTS_SQL),
    (analytics.songs_never_played, analytics.SONGS_NEVER_PLAYED_SQL),
    (audits.null_audit, audits.NULL_AUDIT_SQL),
    (audits.duplicate_key_audit, audits.DUPLICATE_KEY_AUDIT_SQL),
    (audits.string_width_audit, audits.STRING_WIDTH_AUDIT_SQL),
    (audits.staging_profile, audits.STAGING_PROFILE_SQL),
    (audits.duplicate_events_report, audits.DUPLICATE_EVENTS_REPORT_SQL),
    (audits.catalog_fanout_titles, audits.CATALOG_FANOUT_TITLES_SQL),
    (audits.match_duration_check, audits.MATCH_DURATION_CHECK_SQL),
    (audits.unmatched_plays, audits.UNMATCHED_PLAYS_SQL),
    (audits.inactive_known_users, audits.INACTIVE_KNOWN_USERS_SQL),
    (audits.orphan_key_audit, audits.ORPHAN_KEY_AUDIT_SQL),
    (upkeep.erase_closed_accounts, upkeep.ERASE_CLOSED_ACCOUNTS_SQL),
    (activity.upgrade_funnel, activity.UPGRADE_FUNNEL_SQL),
    (activity.concurrent_plays, activity.CONCURRENT_PLAYS_SQL),
    (activity.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    (activity.page_counts_by_level, activity.PAGE_COUNTS_BY_LEVEL_SQL),
    (activity.error_rate_daily, activity.ERROR_RATE_DAILY_SQL),
    (activity.churned_users, activity.CHURNED_USERS_SQL),
    (activity.level_changes, activity.LEVEL_CHANGES_SQL),
    (activity.weekly_level_changes, activity.WEEKLY_LEVEL_CHANGES_SQL),
    (activity.users_level_history, activity.USERS_LEVEL_HISTORY_SQL),
    (activity.song_transitions, activity.SONG_TRANSITIONS_SQL),
    (activity.session_gap_summary, activity.SESSION_GAP_SUMMARY_SQL),
    (analytics.artist_daily_plays, analytics.ARTIST_DAILY_PLAYS_SQL),
    (graph.related_artists, graph.RELATED_ARTISTS_SQL),
    (catalog.songs_by_year, catalog.SONGS_BY_YEAR_SQL),
    (catalog.artist_catalog_stats, catalog.ARTIST_CATALOG_STATS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


@pytest.fixture(scope="module")
def con(data_root):
    folder = os.path.join(data_root, "sf0.001")
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_duckdb(spark, small, con, fn, sql):
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in fn(spark, small).collect())
    assert got == want
