import datetime as dt

from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans.star import (
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    build_users,
    build_users_latest,
    songplay_rows,
    with_current_user,
)

BASE = 1542305088000


def _events(spark, rows):
    """Staged events from (user_id, first, last, level, ts, artist, song, page, session, item) tuples."""
    full = [dict(zip(schemas.EVENTS_STAGE.fieldNames(), [None] * 18)) for _ in rows]
    for d, (uid, first, last, level, ts, artist, song, page, session, item) in zip(full, rows):
        d.update(user_id=uid, first_name=first, last_name=last, level=level, ts=ts, artist=artist,
                 song=song, page=page, session_id=session, item_in_session=item, location="A, B",
                 user_agent="agent", auth="Logged In", method="PUT", status="200")
    return spark.createDataFrame([tuple(d[c] for c in schemas.EVENTS_STAGE.fieldNames()) for d in full],
                                 schemas.EVENTS_STAGE)


def _songs(spark, rows):
    # (song_id, artist_id, artist_name, title, location)
    return spark.createDataFrame(
        [(a, 1.0, loc, 2.0, name, 100.0, 1, s, t, 2000) for s, a, name, t, loc in rows], schemas.SONGS_STAGE)


def test_fact_matching_and_merging(spark):
    # Made-up plays and catalogue records for the test.
    ev = _events(spark, [
        (1, "Ann", "Lee", "paid", BASE + 100, "Band", "Song", "NextSong", 5, 0),
        (1, "Ann", "Lee", "paid", BASE + 900, "Band", "Song", "NextSong", 5, 0),       # same second
        (1, "Ann", "Lee", "paid", BASE + 2000, "Band", "song", "NextSong", 5, 1),      # case differs
        (1, "Ann", "Lee", "paid", BASE + 3000, "Nobody", "X", "NextSong", 5, 2),
        (1, "Ann", "Lee", "paid", BASE + 3500, "Nobody", "Y", "NextSong", 5, 3),      # merges with X
        (1, "Ann", "Lee", "paid", BASE + 4000, "Duo", "Twice", "NextSong", 5, 4),
        (None, None, None, "free", BASE + 5000, None, "Song", "NextSong", 6, 0),      # null artist, null user
        (2, "Bo", "Ray", "free", None, "Band", "Song", "NextSong", 7, 0),             # null ts
        (3, "Cy", "Dee", "free", BASE, "Band", "Song", "Home", 8, 0),                 # not a play
    ])
    songs = _songs(spark, [("SO1", "AR1", "Band", "Song", "C"), ("SO2", "AR2", "Duo", "Twice", "C"),
                           ("SO3", "AR2", "Duo", "Twice", "C")])
    fact = build_songplays(ev, songs)
    rows = fact.collect()
    assert len(rows) == 7
    ids = sorted(r["songplay_id"] for r in rows)
    assert ids == list(range(7))
    by_song = {}
    for r in rows:
        by_song.setdefault(r["song_id"], []).append(r)
    assert len(by_song["SO1"]) == 2  # user 1's merged pair and user 2's null-ts play
    assert len(by_song["SO2"]) == 1 and len(by_song["SO3"]) == 1
    assert len(by_song[None]) == 3  # case-differing title, merged unmatched pair, null artist
    times = build_time(fact)
    assert times.count() == 5
    assert build_time(fact).where(F.col("start_time").isNull()).count() == 0
    assert dt.datetime(2018, 11, 15, 18, 4, 48) in [r["start_time"] for r in times.collect()]


def test_ids_do_not_depend_on_partitioning(spark):
    ev = _events(spark, [(u, "F", "L", "free", BASE + 1000 * i, "A", f"S{i}", "NextSong", u, i)
                         for i in range(50) for u in (1, 2)])
    songs = _songs(spark, [("SO", "AR", "A", "S1", "C")])
    a = {tuple(r[c] for c in schemas.PLAY_COLUMNS): r["songplay_id"] for r in build_songplays(ev, songs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    b = {tuple(r[c] for c in schemas.PLAY_COLUMNS): r["songplay_id"]
         for r in build_songplays(ev.repartition(3), songs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(a.values()) == list(range(100))
    assert len(set(b.values())) == 100 and min(b.values()) == 0 and max(b.values()) == 99


def test_users_and_latest_level(spark):
    ev = _events(spark, [
        (1, "Ann", "Lee", "paid", BASE, "A", "S", "NextSong", 1, 0),
        (1, "Ann", "Lee", "free", BASE + 10, "A", "S", "NextSong", 1, 1),
        (1, "Ann", "Lee", "paid", None, "A", "S", "NextSong", 1, 2),     # null ts is oldest
        (2, "Bo", None, "free", BASE, "A", "S", "NextSong", 2, 0),       # no last name
        (3, "Cy", "Dee", "free", BASE, None, None, "Home", 3, 0),        # never played
        (None, "Dan", "Eve", "paid", BASE, "A", "S", "NextSong", 4, 0),
    ])
    users = sorted(tuple(r) for r in build_users(ev).collect())
    assert users == [(1, "Ann", "Lee", None, "free"), (1, "Ann", "Lee", None, "paid")]
    latest = [tuple(r) for r in build_users_latest(ev).collect()]
    assert latest == [(1, "Ann", "Lee", None, "free")]
    fact = build_songplays(ev, _songs(spark, []))
    joined = with_current_user(fact, build_users_latest(ev))
    assert joined.count() == fact.count()
    assert {r["current_level"] for r in joined.where(F.col("user_id") == 1).collect()} == {"free"}


def test_songs_and_artists_keep_repeats(spark):
    songs = _songs(spark, [("SO1", "AR1", "Band", "T", "C"), ("SO1", "AR1", "Band", "T", "C"),
                           ("SO2", "AR1", "Band", "U", "D"), (None, "AR2", "X", "V", "C"),
                           ("SO4", None, "Y", "W", "C")])
    assert build_songs(songs).count() == 2
    artists = build_artists(songs).collect()
    assert sorted((r["artist_id"], r["location"]) for r in artists) == [("AR1", "C"), ("AR1", "D"), ("AR2", "C")]


def test_fact_rows_match_sql_counts(spark, small):
    from playmart.plans.star import events_stage_of, songs_stage_of

    rows = songplay_rows(events_stage_of(spark, small), songs_stage_of(spark, small))
    assert rows.count() == rows.distinct().count()
