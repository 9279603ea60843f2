"""Keeping written tables true: plays matched again after new songs arrive, and closed accounts erased.

Both jobs work on parted tables (:mod:`playmart.parts`): they find the rows
that change, and rewrite only the days that hold them. Either can be repeated
after a stop and then finishes what is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import parts, schemas
from playmart.functions.time import epoch_ms_to_timestamp
from playmart.operators.keys import with_surrogate_key
from playmart.plans.activity import churned_users_from
from playmart.plans.star import SONGPLAY_ROWS_SQL, build_songplays, build_users, events_stage_of, songplay_rows, songs_stage_of
from playmart.session import stored
from playmart.sources import tables
from playmart.sources.staging import play_events
from playmart.warehouse import Warehouse

#: What a fact row tells of a play but the song.
LISTENED = [c for c in schemas.PLAY_COLUMNS if c not in ("song_id", "artist_id")]
SONGLESS = "song_id IS NULL AND artist_id IS NULL"


def _equal(left: DataFrame, right: DataFrame, columns: list[str] | tuple[str, ...]) -> Column:
    """Equal in all columns, NULLs included."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def _songless_part() -> Column:
    return F.concat(parts.day_of("start_time"), F.lit("-songless"))


def _fact_part() -> Column:
    """A fact row's part: its day, and apart from it the day's rows without a song, which new songs may change."""
    return F.when(F.expr(SONGLESS), _songless_part()).otherwise(parts.day_of("start_time"))


def write_fact_by_day(wh: Warehouse, events_stage: DataFrame, songs_stage: DataFrame) -> None:
    """Write the play fact as a new parted table."""
    parts.create(wh, "songplays")
    parts.append(wh, build_songplays(events_stage, songs_stage).withColumn(parts.PART, _fact_part()), "songplays")


def rematch_songplays(wh: Warehouse, events_stage: DataFrame, songs_stage: DataFrame, new_songs: DataFrame) -> int:
    """Bring the written fact up to date after ``new_songs`` joined ``songs_stage``; returns the first new id.

    Only plays that name a new song are matched again. Each gains a row for
    each new record it matches, unless the fact has that row. The row that such
    a play had without a song goes, unless another play still gives it. Other
    rows keep their ids, and the id of a row that goes is not given out again.
    """
    named = new_songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct()
    plays = play_events(events_stage)
    touched = plays.join(named, ["artist", "song"], "left_semi")

    rows = stored(songplay_rows(touched, new_songs).withColumn(parts.PART, _fact_part()), "rematched")
    held = parts.rows(wh, "songplays", parts.names(rows))
    new = stored(rows.join(held, _equal(rows, held, [parts.PART, *schemas.PLAY_COLUMNS]), "left_anti"), "new-rows")
    first = parts.next_id(wh, "songplays", "songplay_id")
    parts.give_out_ids(wh, "songplays", first + new.count())
    parts.append(wh, with_surrogate_key(new, "songplay_id", schemas.PLAY_COLUMNS, start=first), "songplays")

    # A play without a song may look like another one in the fact, which names a song that is still unknown.
    songless = stored(touched.select(epoch_ms_to_timestamp("ts").alias("start_time"), *LISTENED[1:]).distinct(), "songless")
    timed = plays.withColumn("start_time", epoch_ms_to_timestamp("ts"))
    alike = songplay_rows(timed.join(songless, _equal(timed, songless, LISTENED), "left_semi"), songs_stage)
    alike = alike.where(SONGLESS)
    gone = stored(songless.join(alike, _equal(songless, alike, LISTENED), "left_anti"), "matched-now")
    _erase(wh, "songplays", gone.withColumn(parts.PART, _songless_part()), [parts.PART, *LISTENED], SONGLESS)
    return first


def _erase(wh: Warehouse, table: str, gone: DataFrame, columns: list[str], only: str = "true") -> None:
    """Take out the rows that equal one of ``gone`` in ``columns`` and meet ``only``, from the parts that hold any."""
    among = parts.names(gone) if parts.PART in columns else None
    held = parts.rows(wh, table, among)
    touched = parts.names(held.where(only).join(gone, _equal(held, gone, columns), "left_semi"))
    if touched:
        held = parts.rows(wh, table, touched)
        parts.replace(wh, held.join(gone, _equal(held, gone, columns) & F.expr(only), "left_anti"), table, touched)


ERASED = "table_name string, rows_before bigint, rows_erased bigint, users_erased bigint"
#: So many user ids are sent to every task; the rows of a table then stay where they were read.
FEW_USERS = 1_000_000
#: Closed accounts are known from the staged events, so these go last: a stopped run can then be repeated.
PERSONAL_TABLES = ("known_users", "users", "songplays", "events_stage")


def erase_users(wh: Warehouse, gone: DataFrame) -> DataFrame:
    """Erase all rows of the users in ``gone`` (user_id) from the tables that tell of people.

    ``events_stage`` and ``songplays`` are parted, and only days with such rows
    are rewritten; ``users`` and ``known_users`` are rewritten if they have any.
    Returns, for each table, its rows before, and the rows and users erased.
    """
    gone = stored(gone.select(F.col("user_id").cast("long").alias("gone_id")).where("gone_id IS NOT NULL").distinct(), "closed-accounts")
    few = gone.count() <= FEW_USERS
    gone = F.broadcast(gone) if few else gone
    report = []
    for table in PERSONAL_TABLES:
        held = wh.table(table)
        found = held.join(gone, held["user_id"] == gone["gone_id"], "left")
        counts = found.agg(F.count("*"), F.count("gone_id"), F.countDistinct("gone_id")).first()
        report.append((table, *counts))
        if not counts[1]:
            continue
        if parts.PART in held.columns:
            touched = parts.names(found.where("gone_id IS NOT NULL"))
            held = parts.rows(wh, table, touched)
            parts.replace(wh, held.join(gone, held["user_id"] == gone["gone_id"], "left_anti"), table, touched, gather=not few)
        else:
            wh.write(held.join(gone, held["user_id"] == gone["gone_id"], "left_anti"), table)
    return wh.spark.createDataFrame(report, ERASED)


def erase_closed_accounts_job(wh: Warehouse) -> DataFrame:
    """Erase every user whose staged events confirm that the account was closed; a second run finds none."""
    return erase_users(wh, churned_users_from(wh.table("events_stage")))


# ---------------------------------------------------------------- by folder


def write_personal_tables(spark: SparkSession, folder: str) -> Warehouse:
    """A new warehouse with the four tables that tell of people."""
    wh = Warehouse.fresh(spark, "people")
    parts.create(wh, "events_stage")
    parts.append(wh, events_stage_of(spark, folder).withColumn(parts.PART, parts.day_of_ms("ts")), "events_stage")
    write_fact_by_day(wh, wh.table("events_stage"), songs_stage_of(spark, folder))
    wh.write(build_users(wh.table("events_stage")), "users")
    wh.write(tables.known_users(spark, folder), "known_users")
    return wh


def erase_closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return erase_closed_accounts_job(write_personal_tables(spark, folder))


# ------------------------------------------------- DuckDB SQL of the same

ERASE_CLOSED_ACCOUNTS_SQL = "WITH " + SONGPLAY_ROWS_SQL + """,
people AS (
  SELECT 'events_stage' AS table_name, user_id FROM events_stage
  UNION ALL SELECT 'songplays', user_id FROM songplay_rows
  UNION ALL SELECT 'users', user_id FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM events_stage
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL)
  UNION ALL SELECT 'known_users', user_id FROM known_users
), closed AS (
  SELECT DISTINCT user_id AS gone_id FROM events_stage WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL
)
SELECT table_name, count(*) AS rows_before, count(gone_id) AS rows_erased, count(DISTINCT gone_id) AS users_erased
FROM people LEFT JOIN closed ON user_id = gone_id GROUP BY 1"""
