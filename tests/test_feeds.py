import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.sources import feeds


def _lines(spark, texts):
    return spark.createDataFrame([("f.json", i + 1, t) for i, t in enumerate(texts)],
                                 "path string, line_no int, line string")


def test_log_lines_typing_and_rejects(spark):
    # Made-up log lines for the test.
    texts = [
        '{"userId":"39","status":200,"ts":1542305088796,"page":"NextSong","sessionId":"7"}',
        '{"userId":"","status":"307","ts":"1542305088796"}',
        '{"userId":"abc","ts":1}',
        '{"userId":"12.0"}',
        '{"userId":"5"}{"userId":"6"}',
        '{"userId":"5"',
        '   ',
        '{"userId":" 8 ","extra":{"deep":[1,2]},"Artist":"x"}',
        '[1, 2]',
    ]
    parsed = feeds.parse_log_lines(_lines(spark, texts)).orderBy("line_no").collect()
    status = [r["_status"] for r in parsed]
    assert status == ["ok", "ok", "bad_value", "bad_value", "not_json", "not_json", "blank", "ok", "not_json"]
    assert parsed[0]["user_id"] == 39 and parsed[0]["status"] == "200" and parsed[0]["session_id"] == 7
    assert parsed[1]["user_id"] is None and parsed[1]["status"] == "307" and parsed[1]["ts"] == 1542305088796
    assert parsed[7]["user_id"] == 8 and parsed[7]["artist"] is None
    loaded = feeds.load_log_lines(_lines(spark, texts))
    assert loaded.rows.count() == 3
    rej = sorted((r["line_no"], r["reason"]) for r in loaded.rejects.collect())
    assert rej == [(3, "bad_value"), (4, "bad_value"), (5, "not_json"), (6, "not_json"), (9, "not_json")]


def test_song_documents_by_name(spark):
    # Made-up song files for the test.
    docs = spark.createDataFrame([
        ("a.json", '{\n  "song_id": "SO1",\n  "title": "T",\n  "year": "1972",\n  "duration": 1.5\n}'),
        ("b.json", '{"song_id": "SO2", "Title": "T", "duration": "unknown"}'),
        ("c.json", ""),
        ("d.json", '{"song_id": "SO3", "nested": {"title": "no"}, "num_songs": 1, "duration": 0.1}'),
    ], "path string, body string")
    loaded = feeds.load_song_documents(docs)
    rows = {r["song_id"]: r for r in loaded.rows.collect()}
    assert set(rows) == {"SO1", "SO3"}
    assert rows["SO1"]["year"] == 1972 and rows["SO1"]["title"] == "T" and rows["SO1"]["duration"] == 1.5
    assert rows["SO3"]["title"] is None and rows["SO3"]["num_songs"] == 1
    assert [(r["path"], r["reason"]) for r in loaded.rejects.collect()] == [("b.json", "bad_value"), ("c.json", "not_json")]


def test_json_by_paths(spark):
    df = spark.createDataFrame([("p", 1, '{"n": {"x": [7, 8]}, "s": "v"}')], "path string, line_no int, line string")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    got = feeds.load_json_by_paths(df, "line", schema, ["$['n']['x'][0]", "$.s"]).rows.first()
    assert (got["a"], got["b"]) == (7, "v")
    with pytest.raises(ValueError):
        feeds.load_json_by_paths(df, "line", schema, ["$.s"])
    by_name = feeds.load_json_by_name(df, "line", T.StructType([T.StructField("s", T.StringType())])).rows
    assert by_name.first()["s"] == "v"


def test_read_nested_files(spark, tmp_path):
    root = tmp_path / "log_data"
    (root / "2026" / "03" / "backfill").mkdir(parents=True)
    # Made-up event log files for the test.
    (root / "2026" / "03" / "a.json").write_text('{"userId":"1","page":"NextSong"}\n{"userId":"2"}\n')
    (root / "2026" / "03" / "backfill" / "b.json").write_text('{"userId":"3"}\n\n{"userId":"u4"}')
    lines = feeds.read_text_lines(spark, str(root))
    got = sorted((r["path"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("2026/03/a.json", 1, '{"userId":"1","page":"NextSong"}'),
        ("2026/03/a.json", 2, '{"userId":"2"}'),
        ("2026/03/backfill/b.json", 1, '{"userId":"3"}'),
        ("2026/03/backfill/b.json", 2, ""),
        ("2026/03/backfill/b.json", 3, '{"userId":"u4"}'),
    ]
    loaded = feeds.load_log_files(spark, str(root))
    assert sorted(r["user_id"] for r in loaded.rows.collect()) == [1, 2, 3]
    assert [(r["path"], r["line_no"]) for r in loaded.rejects.collect()] == [("2026/03/backfill/b.json", 3)]


def test_round_trip_of_delivered_lines(spark, small, tmp_path):
    lines = spark.read.parquet(os.path.join(small, "log_lines.parquet")).dropDuplicates(["path", "line_no"])
    by_path = {}
    for r in lines.collect():
        by_path.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    for path, rows in by_path.items():
        full = tmp_path / path
        full.parent.mkdir(parents=True, exist_ok=True)
        full.write_text("\n".join(t for _, t in sorted(rows)) + "\n", encoding="utf-8")
    read = feeds.read_text_lines(spark, str(tmp_path)).select("path", "line_no", "line")
    want = sorted((p, n, t) for p, rows in by_path.items() for n, t in rows)
    assert sorted(tuple(r) for r in read.collect()) == want
    assert set(feeds.load_log_lines(read).rows.schema.fieldNames()) == set(schemas.EVENTS_STAGE.fieldNames())


def test_text_after_the_object_rejects_it(spark):
    texts = ['{"a":"1"}', '{"a":"1"},{"a":"2"}] junk', '{"a":"1"}] junk', '{"a":"1"}} junk', '{"a":"1"}{"a":"2"}', '{"a":["]"]}']
    df = spark.createDataFrame([("p", i, t) for i, t in enumerate(texts)], "path string, line_no int, line string")
    loaded = feeds.load_json_by_name(df, "line", T.StructType([T.StructField("a", T.StringType())]))
    assert sorted(r["line_no"] for r in loaded.rejects.collect()) == [1, 2, 3, 4]


def test_empty_song_file_is_rejected(spark):
    docs = spark.createDataFrame([("a.json", ""), ("b.json", " \n"), ("c.json", None)], "path string, body string")
    loaded = feeds.load_song_documents(docs)
    assert not loaded.rows.count()
    assert {(r["path"], r["reason"]) for r in loaded.rejects.collect()} == {(f"{x}.json", "not_json") for x in "abc"}
