"""Typing the decoded event log and the song catalogue into staging schemas.

``listen_events`` carries the feed's own key names and JSON value types:
``userId`` is text, ``status`` and ``sessionId`` are numbers.  Staging renames
to snake case, turns ``status`` into text and ``userId`` into an integer.
A user id that is not a plain run of digits rejects the row; rejected rows go
to a quarantine frame with the reason instead of disappearing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.text import trim_ws


class Staged(NamedTuple):
    """Rows that loaded, and the quarantine of rows that did not."""

    rows: DataFrame
    rejects: DataFrame


def _user_id(raw: Column) -> tuple[Column, Column]:
    """(parsed id, is_bad) for a raw ``userId`` text.

    Surrounding white space is removed; an empty value means "not logged in"
    and gives NULL; a run of ASCII digits gives that integer; anything else
    (``'12.0'``, ``'u12'``, ``'-'``, a value beyond the int range) is bad.
    """
    t = trim_ws(raw)
    digits = t.rlike("^[0-9]+$")
    parsed = F.when(digits, t.try_cast("int"))
    bad = raw.isNotNull() & (t != F.lit("")) & parsed.isNull()
    return parsed, bad


def stage_listen_events(events: DataFrame) -> Staged:
    """Type ``listen_events`` rows into the ``events_stage`` schema.

    Every row is kept (repeats included) except rows whose user id is not an
    integer; those are returned in ``rejects`` with reason ``bad_user_id``.
    """
    uid, bad = _user_id(F.col("userId"))
    typed = events.select(
        F.col("artist").cast("string").alias("artist"),
        F.col("auth").cast("string").alias("auth"),
        F.col("firstName").cast("string").alias("first_name"),
        F.col("gender").cast("string").alias("gender"),
        F.col("itemInSession").cast("int").alias("item_in_session"),
        F.col("lastName").cast("string").alias("last_name"),
        F.col("length").cast("double").alias("length"),
        F.col("level").cast("string").alias("level"),
        F.col("location").cast("string").alias("location"),
        F.col("method").cast("string").alias("method"),
        F.col("page").cast("string").alias("page"),
        F.col("registration").cast("double").alias("registration"),
        F.col("sessionId").cast("int").alias("session_id"),
        F.col("song").cast("string").alias("song"),
        F.col("status").cast("string").alias("status"),
        F.col("ts").cast("long").alias("ts"),
        F.col("userAgent").cast("string").alias("user_agent"),
        uid.alias("user_id"),
        bad.alias("_bad"),
        F.col("userId").alias("_raw_user_id"),
    )
    rows = typed.where(~F.col("_bad")).select(*schemas.EVENTS_STAGE.fieldNames())
    rejects = typed.where(F.col("_bad")).select(
        F.lit("listen_events").alias("source"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("int").alias("line_no"),
        F.lit("bad_user_id").alias("reason"),
        F.col("_raw_user_id").alias("raw"),
    )
    return Staged(rows, rejects)


def staged_events(events: DataFrame) -> DataFrame:
    """The accepted rows of :func:`stage_listen_events`."""
    return stage_listen_events(events).rows


def stage_song_catalog(catalog: DataFrame) -> DataFrame:
    """The song catalogue in the ``songs_stage`` schema (``num_songs``, ``year`` as int)."""
    return catalog.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SONGS_STAGE.fields]
    )


def play_events(events_stage: DataFrame) -> DataFrame:
    """Plays: staged events whose page is exactly ``'NextSong'``."""
    return events_stage.where(F.col("page") == F.lit("NextSong"))


# DuckDB SQL giving the same staged tables from the delivered ones, as CTEs;
# the tests compare queries built on the stagers above with SQL built on these.
STAGED_EVENTS_SQL = r"""
events_stage AS (
  SELECT artist, auth, firstName AS first_name, gender,
         CAST(itemInSession AS INTEGER) AS item_in_session, lastName AS last_name, length, level,
         location, method, page, registration, CAST(sessionId AS INTEGER) AS session_id, song,
         CAST(status AS VARCHAR) AS status, ts, userAgent AS user_agent,
         TRY_CAST(NULLIF(regexp_replace(userId, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '') AS INTEGER)
           AS user_id
  FROM listen_events
  WHERE userId IS NULL
     OR regexp_full_match(regexp_replace(userId, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[0-9]*')
)"""

SONGS_STAGE_SQL = r"""
songs_stage AS (
  SELECT artist_id, artist_latitude, artist_location, artist_longitude, artist_name, duration,
         CAST(num_songs AS INTEGER) AS num_songs, song_id, title, CAST(year AS INTEGER) AS year
  FROM song_catalog
)"""
