"""Questions whose answers have no SQL statement, against plain counts over the same rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.plans import activity, adhoc, analytics, audits, graph, loads, models
from playmart.plans.star import build_artists, build_songs, build_users_latest, events_stage_of, fact_rows_of, songs_stage_of


@pytest.fixture(scope="module")
def fact(spark, small):
    return fact_rows_of(spark, small).collect()


@pytest.fixture(scope="module")
def events(spark, small):
    return events_stage_of(spark, small).collect()


def test_transitions_drop_repeated_rows_without_moving_them_whole(spark, small):
    play = events_stage_of(spark, small).where("page = 'NextSong' AND user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL").limit(1)
    play = play.withColumn("level", F.lit("free")).withColumn("location", F.lit(None).cast("string"))
    # Made-up copies: one equal in all columns, and two that differ in columns no transition shows.
    log = play.union(play).union(play.withColumn("level", F.lit(None).cast("string")).withColumn("location", F.lit("free"))).union(play.withColumn("user_agent", F.lit("other")))
    moves = activity.song_transitions_from(log)
    assert [r.transitions for r in moves.collect()] == [2]
    plan = activity.song_transitions_from(events_stage_of(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "user_agent" in line]


def test_preview_shows_rows_of_the_fact(spark, small):
    assert analytics.preview_songplays(spark, small).count() == 5


def test_adhoc_statement_counts_plays_by_artist_and_tier(spark, small, fact):
    names = defaultdict(list)
    for a in build_artists(songs_stage_of(spark, small)).collect():
        if a.name is not None:
            names[a.artist_id].append(a.name)
    plays, listeners = Counter(), defaultdict(set)
    for p in fact:
        if p.artist_id in names:
            key = min(names[p.artist_id]), p.level
            plays[key] += 1
            listeners[key] |= {p.user_id} - {None}
    got = {(r.artist, r.level): (r.plays, r.listeners) for r in adhoc.adhoc_sql(spark, small).collect()}
    assert got == {key: (n, len(listeners[key])) for key, n in plays.items()}


def test_titles_of_top_songs(spark, small):
    stage = songs_stage_of(spark, small)
    songs, artists = build_songs(stage).collect(), build_artists(stage).collect()
    least = lambda values: min((v for v in values if v is not None), default=None)
    rows = analytics.top_songs_with_titles(spark, small).collect()
    assert {(r.song_id, r.num_plays) for r in rows} == {tuple(r) for r in analytics.top_songs(spark, small).collect()}
    for r in rows:
        assert r.title == least(s.title for s in songs if r.song_id and s.song_id == r.song_id)
        assert r.artist_id == least(s.artist_id for s in songs if r.song_id and s.song_id == r.song_id)
        assert r.artist_name == least(a.name for a in artists if r.artist_id and a.artist_id == r.artist_id)


def test_plays_by_gender(spark, small, fact):
    gender = {u.user_id: u.gender for u in build_users_latest(events_stage_of(spark, small)).collect()}
    plays, users = Counter(), defaultdict(set)
    for p in fact:
        plays[gender.get(p.user_id)] += 1
        users[gender.get(p.user_id)] |= {p.user_id} - {None}
    assert {r.gender: (r.plays, r.users) for r in analytics.plays_by_gender(spark, small).collect()} == {g: (n, len(users[g])) for g, n in plays.items()}


def test_estimates_are_near_exact_counts(spark, small, fact):
    reach = defaultdict(set)
    for p in fact:
        if p.song_id is not None and p.user_id is not None:
            reach[p.song_id].add(p.user_id)
    got = {r.song_id: r.listeners_estimate for r in analytics.approx_song_reach(spark, small).collect()}
    assert got.keys() == reach.keys() and all(abs(got[s] - len(u)) <= 0.05 * len(u) for s, u in reach.items())
    daily = {r.event_date: r.listeners_estimate for r in activity.approx_daily_listeners(spark, small).collect()}
    exact = {r[0]: r[1] for r in analytics.daily_active_users(spark, small).collect()}
    assert all(abs(daily[d] - exact[d]) <= 0.05 * exact[d] + 1 for d in daily.keys() & exact.keys()) and daily.keys() & exact.keys()
    lengths = sorted(r.plays for r in analytics.session_summary(spark, small).collect())
    for r in analytics.approx_session_length_quantiles(spark, small).collect():
        assert r.plays == lengths[math.ceil(r.quantile * len(lengths)) - 1]


def test_rarely_played_songs_are_counted_exactly(spark):
    """A small sketch keeps its listeners themselves."""
    plays = spark.range(1, 400).select(F.col("id").cast("string").alias("song_id"), F.explode(F.sequence(F.lit(1), F.col("id").cast("int"))).alias("user_id"))
    got = {int(r.song_id): r.listeners_estimate for r in analytics.approx_song_reach_from(plays).collect()}
    assert got == {n: float(n) for n in range(1, 400)}


def test_late_lines_by_file(spark):
    """Made-up lines of one slot: two are late, one of them by an hour."""
    start = 1_772_323_200_000  # 2026-03-01 00:00 UTC
    path = "log_data/2026/03/2026-03-01-00-events-000.json"
    rows = [(path, k + 1, '{"ts": %d, "page": "Home"}' % (start + ms)) for k, ms in enumerate([0, 5, -1, -3_600_000])]
    rows += [(path.replace("000.json", "001.json"), 1, '{"ts": %d, "page": "Home"}' % start), (path, 9, "")]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string").withColumn("received_at", F.lit(None).cast("timestamp"))
    assert [tuple(r) for r in loads.late_log_lines_from(lines).collect()] == [(path, 4, 2, 3_600_000)]


def test_artist_ranks_share_one(spark, small):
    ranks = [r["rank"] for r in graph.artist_rank(spark, small).collect()]
    assert min(ranks) > 0 and math.isclose(sum(ranks), 1, abs_tol=1e-6)


def test_learned_answers_cover_every_user(spark, small, events):
    users = {e.user_id for e in events} - {None}
    cancelled = {e.user_id for e in events if e.page == "Cancellation Confirmation"}
    churn = models.churn_prediction(spark, small).collect()
    assert len(churn) == len(users) and {r.user_id for r in churn} == users
    assert all(r.label == (r.user_id in cancelled) and r.in_test == (r.user_id % 5 == 0) and 0 <= r.churn_score <= 1 for r in churn)
    segments = models.listener_segments(spark, small).collect()
    assert len(segments) == len({r.user_id for r in segments}) and {r.user_id for r in segments} <= users
    assert {r.segment for r in segments} <= set(range(4))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_orphan_keys_match_plays_to_songs_once(spark, small):
    """The audit reads stored keys of the fact: its own plan joins no play to a song by name."""
    assert "Join LeftOuter" not in _plan(audits.orphan_key_audit(spark, small))


def test_repeated_keys_match_plays_to_songs_once(spark, small):
    assert "Join LeftOuter" not in _plan(audits.duplicate_key_audit(spark, small))


def test_repeated_events_are_compared_whole_only_where_hashes_repeat(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, None, 1.0), (1, None, 1.0), (1, None, 1.0), (2, "a", None), (None, None, None)]
    report = audits.duplicate_events_report_from(spark.createDataFrame(rows, "n int, t string, d double"))
    assert tuple(report.first()) == (7, 4, 2, 3)
    assert "Join LeftSemi" in _plan(report)
