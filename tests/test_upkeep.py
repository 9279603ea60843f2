"""Written tables after new songs arrive and after accounts are closed, on made-up listeners."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart import parts, schemas
from playmart.operators.edits import LONG, near_pairs
from playmart.plans import activity, matching, upkeep
from playmart.plans.star import build_songplays, build_users, songplay_rows
from playmart.warehouse import Warehouse

DAY = 86_400_000


def events(spark, rows):
    """Staged events from (user_id, ts, page, level, artist, song, length)."""
    names = ("user_id", "ts", "page", "level", "artist", "song", "length")
    df = spark.createDataFrame(rows, "user_id int, ts long, page string, level string, artist string, song string, length double")
    fixed = {"first_name": F.lit("Ann"), "last_name": F.lit("Made-Up"), "session_id": F.lit(1)}
    return df.select(*[F.col(f.name) if f.name in names else fixed.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schemas.EVENTS_STAGE.fields])


def songs(spark, rows):
    """Staged songs from (artist_name, title, song_id, artist_id)."""
    df = spark.createDataFrame(rows, "artist_name string, title string, song_id string, artist_id string")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SONGS_STAGE.fields])


def bag(df):
    return Counter(tuple(r) for r in df.select(*schemas.PLAY_COLUMNS).collect())


def test_new_songs_change_only_the_plays_that_name_them(spark):
    play = lambda user, ts, artist, song: (user, ts, "NextSong", "free", artist, song, 100.0)
    log = events(spark, [
        play(1, 1000, "A", "old"), play(1, 2000, "A", "new"), play(1, DAY, "A", "new"), play(1, DAY, "A", "unknown"),
        play(2, 2 * DAY, "A", "twice"), play(3, 3 * DAY, None, None), play(3, None, "A", "new"), play(4, 4 * DAY, "A", "nameless")])
    old = [("A", "old", "S1", "R1"), ("A", "twice", "S2", "R1")]
    late = [("A", "new", "S3", "R1"), ("A", "twice", "S4", "R1"), ("A", "twice", "S2", "R1"), ("A", "nameless", None, None), (None, "new", "S9", "R9")]
    wh = Warehouse.fresh(spark, "rematch")
    upkeep.write_fact_by_day(wh, log, songs(spark, old))
    before = {tuple(r)[1:9]: r.songplay_id for r in wh.table("songplays").collect()}
    first = upkeep.rematch_songplays(wh, log, songs(spark, old + late), songs(spark, late))
    after = {tuple(r)[1:9]: r.songplay_id for r in wh.table("songplays").collect()}
    assert bag(wh.table("songplays")) == bag(songplay_rows(log, songs(spark, old + late)))
    assert all(after[k] == v for k, v in before.items() if k in after) and len(set(after.values())) == len(after)
    assert first == len(before) and all(v >= first for k, v in after.items() if k not in before)
    # Again: nothing changes, and ids that were given out stay taken even if their rows go.
    assert upkeep.rematch_songplays(wh, log, songs(spark, old + late), songs(spark, late)) == max(after.values()) + 1
    assert {tuple(r)[1:9]: r.songplay_id for r in wh.table("songplays").collect()} == after
    parts.replace(wh, wh.table("songplays").limit(0), "songplays", parts.names(wh.table("songplays")))
    assert wh.table("songplays").count() == 0 and parts.next_id(wh, "songplays", "songplay_id") == max(after.values()) + 1


def test_new_songs_leave_the_files_of_other_matched_plays(spark):
    play = lambda user, artist, song: (user, DAY + user, "NextSong", "free", artist, song, 100.0)
    log = events(spark, [play(1, "A", "old"), play(2, "A", "new"), play(3, "A", "unknown")])
    old, late = [("A", "old", "S1", "R1")], [("A", "new", "S3", "R1")]
    wh = Warehouse.fresh(spark, "rematch")
    upkeep.write_fact_by_day(wh, log, songs(spark, old))
    matched = set(wh.table("songplays").where("song_id = 'S1'").select("_metadata.file_path").toPandas()["file_path"])
    upkeep.rematch_songplays(wh, log, songs(spark, old + late), songs(spark, late))
    assert matched == set(wh.table("songplays").where("song_id = 'S1'").select("_metadata.file_path").toPandas()["file_path"])
    assert sorted((r.user_id, r.song_id) for r in wh.table("songplays").collect()) == [(1, "S1"), (2, "S3"), (3, None)]


def test_fact_rows_are_made_distinct_and_numbered_in_one_shuffle(spark):
    log = events(spark, [(1, 1000 + i % 2, "NextSong", "free", "A", "song", 100.0) for i in range(6)] + [(2, 1000, "NextSong", "free", "A", "song", 1.0)])
    fact = build_songplays(log, songs(spark, [("A", "song", "S1", "R1")]))
    assert sorted((r.songplay_id, r.user_id) for r in fact.collect()) in ([(0, 1), (1, 2)], [(0, 2), (1, 1)])
    assert "hashpartitioning(start_time" not in fact._jdf.queryExecution().toString()


@pytest.mark.parametrize("few", [0, 10])
def test_many_and_few_closed_accounts_are_erased_alike(spark, monkeypatch, few):
    monkeypatch.setattr(upkeep, "FEW_USERS", few)
    log = events(spark, [(user, day * DAY, "NextSong", "free", "A", "song", 1.0) for user in (1, 2, 3, None) for day in (1, 2)])
    wh = Warehouse.fresh(spark, "people")
    parts.create(wh, "events_stage")
    parts.append(wh, log.withColumn(parts.PART, parts.day_of_ms("ts")), "events_stage")
    upkeep.write_fact_by_day(wh, log, songs(spark, []))
    wh.write(build_users(log), "users")
    wh.write(spark.createDataFrame([(3, "Ann")], "user_id long, first_name string"), "known_users")
    got = {tuple(r) for r in upkeep.erase_users(wh, spark.createDataFrame([(1,), (3,)], "user_id int")).collect()}
    assert got == {("events_stage", 8, 4, 2), ("songplays", 8, 4, 2), ("users", 3, 2, 2), ("known_users", 1, 1, 1)}
    for table in ("events_stage", "songplays"):
        assert Counter(r.user_id for r in wh.table(table).collect()) == {2: 2, None: 2}


def test_closed_accounts_leave_no_row_in_any_file(spark):
    play = lambda user, day: (user, day * DAY, "NextSong", "free", "A", "song", 100.0)
    log = events(spark, [play(1, 1), play(2, 1), play(2, 1), play(1, 2), play(2, 3), play(None, 3), (1, None, "Cancellation Confirmation", "free", None, None, None)])
    wh = Warehouse.fresh(spark, "people")
    parts.create(wh, "events_stage")
    parts.append(wh, log.withColumn(parts.PART, parts.day_of_ms("ts")), "events_stage")
    upkeep.write_fact_by_day(wh, log, songs(spark, []))
    wh.write(build_users(log), "users")
    wh.write(spark.createDataFrame([(1, "Ann"), (1, "Ann"), (7, "Cy")], "user_id long, first_name string"), "known_users")
    untouched = [f for f in wh.table("songplays").inputFiles() if "1970-01-04" in f]
    got = {r[0]: tuple(r)[1:] for r in upkeep.erase_closed_accounts_job(wh).collect()}
    assert got == {"events_stage": (7, 3, 1), "songplays": (5, 2, 1), "users": (2, 1, 1), "known_users": (3, 2, 1)}
    for table in got:
        files = wh.table(table).inputFiles()
        folders = {f.split("/part=")[0].rsplit("/", 1)[0] if "/part=" not in f else f.split("/part=")[0] for f in files}
        assert len(folders) == 1  # every file below the table's folder, listed or not
        assert spark.read.option("recursiveFileLookup", "true").parquet(*folders).where("user_id = 1").count() == 0
    assert [f for f in wh.table("songplays").inputFiles() if "1970-01-04" in f] == untouched
    again = {r[0]: tuple(r)[1:] for r in upkeep.erase_closed_accounts_job(wh).collect()}
    assert again == {k: (v[0] - v[1], 0, 0) for k, v in got.items()}


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, old = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(old[j + 1] + 1, row[j] + 1, old[j] + (x != y)))
    return row[-1]


def test_near_texts_equal_comparison_of_all_pairs(spark):
    r = random.Random(3)
    texts = ["", "a", "ab", "日本", "𝄞a"]
    for size in (3, 6, LONG - 1, LONG, LONG + 1, LONG + 2, 90):
        base = "".join(r.choice("ab é𝄞") for _ in range(size))
        for edits in (0, 1, 2, 2, 3):
            t = list(base)
            for _ in range(edits):
                at = r.randrange(len(t) + 1)
                t[at : at + r.choice([0, 1])] = r.choice([[], ["x"], ["é"]])
            texts.append("".join(t))
    left = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "i int, a string, ka string")
    right = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "j int, b string, kb string")
    want = {(i, j, d) for i, a in enumerate(texts) for j, b in enumerate(texts) if (d := edits_between(a, b)) <= 2}
    got = {(x.i, x.j, x.edits) for x in near_pairs(left, right, ("ka", "kb"), ("a", "b")).collect()}
    assert got == want
    got = {(x.i, x.j, x.edits) for x in near_pairs(left, right, ("ka", "kb"), ("a", "b"), small=10).collect()}
    assert got == want  # through the index


def test_index_of_near_texts_is_not_broadcast(spark):
    left = spark.createDataFrame([("River Song", "k")], "a string, ka string")
    right = spark.createDataFrame([("River Sing", "k")], "b string, kb string")
    plan = near_pairs(left, right, ("ka", "kb"), ("a", "b"))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_sought" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_suggestions_prefer_fewer_edits_then_smaller_ids(spark):
    catalogue = songs(spark, [("The Band", "River Song", "S2", "R"), ("the band", "river  song", "S1", "R"), ("The Band", "River Sing", "S0", "R"),
                              ("The Bond", "Glass", "S5", "R"), ("The Band", None, "S6", "R"), ("Other", "Far Away", "S7", "R")])
    asked = spark.createDataFrame([("THE BAND ", "River Song", 3), ("The Band", "Rivr Song", 2), ("The Bnd", "Glass", 1), ("The Band", "Far Away", 1), (None, "Glass", 9)],
                                  "artist string, song string, plays long")
    got = {tuple(r) for r in matching.suggest_catalog_matches_from(asked, catalogue).collect()}
    assert got == {("THE BAND ", "River Song", 3, "S1", 0), ("The Band", "Rivr Song", 2, "S1", 1), ("The Bnd", "Glass", 1, "S5", 1)} | {
        x for x in got if x[1] == "Far Away"} and len(got) == 3


@pytest.mark.parametrize("pages, want", [
    ([("Roll Advert", 5), ("Upgrade", 6), ("Submit Upgrade", 7)], (1, 1, 1)),
    ([("Submit Upgrade", 7), ("Upgrade", 6), ("Roll Advert", 5)], (1, 1, 1)),
    ([("Roll Advert", 5), ("Upgrade", 5), ("Submit Upgrade", 7)], (1, 0, 0)),
    ([("Roll Advert", 5), ("Upgrade", 6), ("Submit Upgrade", 6)], (1, 1, 0)),
    ([("Roll Advert", 5), ("Submit Upgrade", 6), ("Upgrade", 7), ("Upgrade", 7)], (1, 1, 0)),
])
def test_upgrade_steps_count_in_order_of_time(spark, pages, want):
    log = events(spark, [(1, ts, page, "free", None, None, None) for page, ts in pages] + [(2, 1, "Upgrade", "free", None, None, None)])
    assert [tuple(r)[1:] for r in activity.upgrade_funnel_from(log).collect()] == [want]
