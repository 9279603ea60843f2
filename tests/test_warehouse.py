import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import activity, jobs
from playmart.plans.star import build_songs, events_stage_of, songs_stage_of
from playmart.session import local_path
from playmart.sources import tables
from playmart.warehouse import Warehouse


def _files(wh, table):
    loc = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name(table)}").where("col_name = 'Location'").first()[1]
    return sorted(glob.glob(os.path.join(local_path(loc), "*.parquet")))


def test_create_drop_reset(spark):
    wh = Warehouse.fresh(spark, "ddl")
    wh.create_tables()
    with pytest.raises(Exception):
        wh.create_table("songs")
    assert wh.table("songplays").columns == schemas.SONGPLAYS.fieldNames()
    wh.drop_tables(["songs", "songs"])
    assert not wh.exists("songs")
    wh.reset()
    assert all(wh.exists(t) for t in schemas.TABLES)


def test_songs_sorted_and_zstd(spark, medium):
    wh = Warehouse.fresh(spark, "layout")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    wh.write(build_songs(songs_stage_of(spark, medium)), "songs")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = _files(wh, "songs")
    assert len(files) > 1
    ranges = []
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert meta.row_group(0).column(0).compression == "ZSTD"
        titles = [t for t in pq.read_table(f, columns=["title"]).column(0).to_pylist() if t is not None]
        assert titles == sorted(titles, key=lambda s: s.encode("utf-8"))
        if titles:
            ranges.append((titles[0], titles[-1]))
    ranges.sort(key=lambda r: r[0].encode("utf-8"))
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi.encode("utf-8") <= lo.encode("utf-8")


def test_not_null_guard_writes_nothing(spark):
    wh = Warehouse.fresh(spark, "guard")
    # Made-up song rows for the test; the second breaks the NOT NULL rule.
    bad = spark.createDataFrame([("SO1", "T", "AR1", 2000, 1.0), (None, "U", "AR2", 2001, 2.0)], schemas.SONGS)
    with pytest.raises(Exception):
        wh.write(bad, "songs")
    assert wh.table("songs").count() == 0


def test_star_job_overwrite_and_append(spark, small):
    wh = Warehouse.fresh(spark, "star")
    events, songs = events_stage_of(spark, small), songs_stage_of(spark, small)
    first = {r[0]: r[1] for r in jobs.build_star_job(wh, events, songs).collect()}
    again = {r[0]: r[1] for r in jobs.build_star_job(wh, events, songs).collect()}
    assert first == again
    doubled = {r[0]: r[1] for r in jobs.build_star_job(wh, events, songs, mode="append").collect()}
    assert doubled == {k: 2 * v for k, v in first.items()}
    ids = [r[0] for r in wh.table("songplays").select("songplay_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_run_etl_is_repeatable(spark, small):
    wh = Warehouse.fresh(spark, "etl")
    lines, docs = tables.log_lines(spark, small), tables.song_docs(spark, small)
    a = {r[0]: r[1] for r in jobs.run_etl_job(wh, lines, docs).collect()}
    b = {r[0]: r[1] for r in jobs.run_etl_job(wh, lines, docs).collect()}
    assert a == b and set(a) == set(schemas.TABLES)
    assert a["events_stage"] > 0 and a["songplays"] > 0


def test_refused_overwrite_keeps_the_old_rows(spark):
    wh = Warehouse.fresh(spark, "kept")
    cols = "user_id int, first_name string, last_name string, gender string, level string"
    wh.write(spark.createDataFrame([(1, "A", "B", "F", "free")], cols), "users")
    with pytest.raises(Exception, match="NOT NULL"):
        wh.write(spark.createDataFrame([(2, "C", "D", "M", "paid"), (None, "E", "F", "M", "paid")], cols), "users")
    assert [r["user_id"] for r in wh.table("users").collect()] == [1]
    wh.write(wh.table("users").selectExpr("user_id + 1 AS user_id", "first_name", "last_name", "gender", "level"), "users")
    assert [r["user_id"] for r in wh.table("users").collect()] == [2]


def test_merging_known_users_replaces_the_table_and_repeats_without_change(spark):
    """Made-up listeners: one changed tier, one is unknown so far, one has not been heard of since."""
    columns = "user_id long, first_name string, last_name string, gender string, level string"
    wh = Warehouse.fresh(spark, "merge")
    wh.write(spark.createDataFrame([(1, "Ann", "A", "F", "free"), (1, "Ann", "A", "F", "paid"), (2, "Bo", None, "M", "free")], columns), "known_users")
    latest = spark.createDataFrame([(1, "Ann", "A", "F", "paid"), (3, "Cy", "C", None, "free")], columns)
    want = [(1, "Ann", "A", "F", "paid"), (2, "Bo", None, "M", "free"), (3, "Cy", "C", None, "free")]
    for _ in range(2):
        activity.merge_known_users(wh, latest)
        assert sorted(tuple(r) for r in wh.table("known_users").collect()) == want
