"""Reading the delivered Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table: the decoded event log
(``listen_events``), the song catalogue (``song_catalog``), the raw feeds
(``log_lines``, ``song_docs``) and a user dimension from an earlier load
(``known_users``).  Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def listen_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listen_events")


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_catalog")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def song_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_docs")


def known_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "known_users")
