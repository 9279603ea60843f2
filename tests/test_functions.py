import datetime as dt

from pyspark.sql import functions as F

from playmart.functions import (
    date_parts,
    epoch_ms_to_timestamp,
    epoch_ms_to_utc_date,
    region_of,
    strict_double,
    strict_int,
    utf8_bytes,
    week_start,
)


def test_epoch_ms_to_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(1542305088796,), (None,), (-1500,)], "ts long")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(epoch_ms_to_timestamp("ts")).collect()]
        assert got == [dt.datetime(2018, 11, 15, 18, 4, 48), None, dt.datetime(1969, 12, 31, 23, 59, 59)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_date_parts_of_known_rows(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 11, 15, 18, 4, 48),), (dt.datetime(2018, 11, 16, 4, 6, 55),),
         (dt.datetime(2018, 11, 18, 12, 0, 0),), (dt.datetime(2018, 12, 31, 0, 0, 0),),
         (dt.datetime(2021, 1, 1, 0, 0, 0),)],
        "t timestamp_ntz",
    )
    rows = [tuple(r) for r in df.select(*date_parts("t")).collect()]
    assert rows[0] == (18, 15, 46, 11, 2018, 4)
    assert rows[1] == (4, 16, 46, 11, 2018, 5)
    assert rows[2][5] == 0  # a Sunday
    assert rows[3][2] == 1 and rows[3][4] == 2018  # ISO week 1, calendar year
    assert rows[4][2] == 53 and rows[4][4] == 2021


def test_utc_date_and_week_start(spark):
    df = spark.createDataFrame([(1542305088796,)], "ts long")
    r = df.select(epoch_ms_to_utc_date("ts").alias("d"), week_start(epoch_ms_to_utc_date("ts")).alias("w")).first()
    assert r["d"] == dt.date(2018, 11, 15) and r["w"] == dt.date(2018, 11, 12)


def test_strict_numbers(spark):
    df = spark.createDataFrame([(" 12",), ("12.0",), ("u12",), ("-",), ("",), (None,), ("1e3",)], "s string")
    rows = df.select(strict_int("s"), strict_double("s")).collect()
    assert [r[0] for r in rows] == [12, None, None, None, None, None, None]
    assert [r[1] for r in rows] == [12.0, 12.0, None, None, None, None, 1000.0]


def test_region_and_bytes(spark):
    df = spark.createDataFrame([("Brill-Ash, QX-TR",), ("Nowhere",), (None,), ("é" * 129,)], "s string")
    rows = df.select(region_of("s"), utf8_bytes("s")).collect()
    assert [r[0] for r in rows] == ["QX-TR", None, None, None]
    assert rows[3][1] == 258
