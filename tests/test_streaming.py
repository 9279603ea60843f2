import datetime as dt
import json
import os

from playmart import schemas
from playmart.streaming import logs

HOUR = 3_600_000
T0 = 1_772_323_200_000  # 2026-03-01 00:00 UTC


def _event(user, ts, page="NextSong", level="free", item=0):
    # A made-up app event for the test.
    return json.dumps({"artist": "A", "auth": "Logged In", "firstName": "F", "gender": "F",
                       "itemInSession": item, "lastName": "L", "length": 100.0, "level": level,
                       "location": "X, Y", "method": "PUT", "page": page, "registration": 1.0,
                       "sessionId": 1, "song": "S", "status": 200, "ts": ts, "userAgent": "ua",
                       "userId": str(user)})


def _deliver(root, rel, lines, arrived_ms):
    full = os.path.join(root, rel)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(full, (arrived_ms / 1000, arrived_ms / 1000))


def test_stage_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(src, "log_data/2026/03/a.json", [_event(1, T0), _event(1, T0), "{broken"], T0 + 6 * HOUR)
    _deliver(src, "log_data/2026/03/backfill/b.json", [_event(2, T0 + HOUR)], T0 + 7 * HOUR)
    logs.stage_log_stream(spark, src, out, ck)
    assert logs.staged_events(spark, out).count() == 3
    # A later file arrives, and an already loaded path is presented again.
    _deliver(src, "log_data/2026/03/c.json", [_event(3, T0 + 2 * HOUR), ""], T0 + 8 * HOUR)
    _deliver(src, "log_data/2026/03/a.json", [_event(9, T0)], T0 + 9 * HOUR)
    logs.stage_log_stream(spark, src, out, ck)
    staged = sorted(r["user_id"] for r in logs.staged_events(spark, out).collect())
    assert staged == [1, 1, 2, 3]
    ledger = {r["path"]: (r["rows_loaded"], r["rows_rejected"]) for r in logs.ledger(spark, out).collect()}
    assert ledger == {"log_data/2026/03/a.json": (2, 1), "log_data/2026/03/backfill/b.json": (1, 0),
                      "log_data/2026/03/c.json": (1, 0)}


def test_many_small_files_take_one_batch(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for i in range(5):
        _deliver(src, f"{i}.json", [_event(i, T0 + i)], T0 + (i + 1) * HOUR)
    logs.stage_log_stream(spark, src, out, str(tmp_path / "ck"))
    assert logs._committed_batches(spark, f"{out}/ledger") == [0]
    assert sorted(r.user_id for r in logs.staged_events(spark, out).collect()) == [0, 1, 2, 3, 4]


def test_hourly_plays_late_rule(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    arrived = T0 + 30 * HOUR
    _deliver(src, "log_data/f.json", [
        _event(1, T0 + 6 * HOUR + 5),          # on time: exactly 24 h before arrival
        _event(1, T0 + 6 * HOUR - 1),          # late by a millisecond
        _event(1, T0 + 29 * HOUR),
        _event(1, T0 + 29 * HOUR, page="Home"),
    ], arrived)
    logs.hourly_plays_stream(spark, src, out, ck)
    got = {r["window_start"]: (r["plays"], r["late_dropped"]) for r in logs.hourly_plays(spark, out).collect()}
    assert got == {
        dt.datetime(2026, 3, 1, 6): (1, 0),
        dt.datetime(2026, 3, 1, 5): (0, 1),
        dt.datetime(2026, 3, 2, 5): (1, 0),
    }


def test_each_hour_is_written_once_when_it_is_over(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    closed = lambda: sorted(tuple(r) for r in logs.read_batches(spark, f"{out}/closed", logs.T._parse_datatype_string(logs.HOURLY)).collect())
    _deliver(src, "a.json", [_event(1, T0), _event(1, T0 + HOUR)], T0 + 2 * HOUR)
    _deliver(src, "b.json", [_event(2, T0 + 5)], T0 + 24 * HOUR)
    logs.hourly_plays_stream(spark, src, out, ck)
    assert closed() == []  # another play of the first hour may still arrive in time
    _deliver(src, "c.json", [_event(2, T0 + 6), _event(2, T0 + HOUR)], T0 + 25 * HOUR)
    _deliver(src, "d.json", [_event(2, T0 + HOUR)], T0 + 40 * HOUR)
    logs.hourly_plays_stream(spark, src, out, ck)
    first, second = dt.datetime(2026, 3, 1, 0), dt.datetime(2026, 3, 1, 1)
    assert closed() == [(first, 2), (second, 2)]
    assert sorted(tuple(r) for r in logs.hourly_plays(spark, out).collect()) == [(first, 2, 1), (second, 2, 1)]


def test_batches_write_changed_users_and_new_plays_only(spark, tmp_path):
    src, levels, fact = str(tmp_path / "src"), str(tmp_path / "levels"), str(tmp_path / "fact")
    songs = spark.createDataFrame([], schemas.SONGS_STAGE)

    def run():
        logs.latest_levels_stream(spark, src, levels, str(tmp_path / "ck1"))
        logs.songplays_stream(spark, src, songs, fact, str(tmp_path / "ck2"))

    _deliver(src, "a.json", [_event(1, T0 + 5000), _event(2, T0), _event(2, T0 + 24 * HOUR)], T0 + 25 * HOUR)
    run()
    before = {r.start_time: r.songplay_id for r in logs.songplays(spark, fact).where("user_id = 2").collect()}
    _deliver(src, "b.json", [_event(2, T0 + 10, level="paid"), _event(2, T0, level="free"), _event(2, T0 + 48 * HOUR, level="paid")], T0 + 49 * HOUR)
    run()
    assert [r.user_id for r in spark.read.parquet(f"{levels}/batch_id=1").collect()] == [2]
    assert {r.user_id: r.level for r in logs.latest_levels(spark, levels).collect()} == {1: "free", 2: "paid"}
    assert spark.read.parquet(f"{fact}/batch_id=1").count() == 2  # one play of each new level and time
    ids = {r.songplay_id for r in logs.songplays(spark, fact).collect()}
    assert ids == set(range(5)) and set(before.values()) < ids
    days = logs._committed_fact(spark, fact, 2, ["2026-03-03"])
    assert days.count() == 1 and "PartitionFilters: [isnotnull(part" in days._jdf.queryExecution().toString()


def test_late_plays_move_only_the_sessions_next_to_them(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    minute = 60_000
    early = [(1, 0), (1, 10), (1, 50), (1, 23 * 60 + 50), (1, 24 * 60 + 5), (2, 0), (2, 24 * 60)]
    late = [(1, 30), (1, 30), (1, 200), (2, 24 * 60 + 31)]  # the first joins two sessions
    for name, plays, hours in (("a.json", early, 25), ("b.json", late, 26)):
        _deliver(src, name, [_event(user, T0 + at * minute) for user, at in plays], T0 + hours * HOUR)
        logs.session_windows_stream(spark, src, out, ck)
    got = sorted(tuple(r) for r in logs.session_windows(spark, out).collect())
    want = [(1, 0, 50, 5), (1, 200, 200, 1), (1, 1430, 1445, 2), (2, 0, 0, 1), (2, 1440, 1440, 1), (2, 1471, 1471, 1)]
    assert got == [(user, T0 + a * minute, T0 + b * minute, n) for user, a, b, n in want]
    plays = spark.createDataFrame([(user, T0 + at * minute) for user, at in early + late], "user_id int, ts long")
    assert got == sorted(tuple(r) for r in logs.gap_sessions(plays).collect())
    written = {(r.user_id, str(r.part)) for r in spark.read.parquet(f"{out}/batch_id=1").collect()}
    assert written == {(1, "2026-03-01"), (2, "2026-03-02")}
