"""Table schemas of the warehouse, with their keys and NOT NULL columns.

Column order matters: appends into these tables are positional, as in
``INSERT INTO t SELECT ...``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENTS_STAGE = _schema(
    ("artist", S), ("auth", S), ("first_name", S), ("gender", S),
    ("item_in_session", I), ("last_name", S), ("length", D), ("level", S),
    ("location", S), ("method", S), ("page", S), ("registration", D),
    ("session_id", I), ("song", S), ("status", S), ("ts", L),
    ("user_agent", S), ("user_id", I),
)

SONGS_STAGE = _schema(
    ("artist_id", S), ("artist_latitude", D), ("artist_location", S),
    ("artist_longitude", D), ("artist_name", S), ("duration", D),
    ("num_songs", I), ("song_id", S), ("title", S), ("year", I),
)

SONGS = _schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))

ARTISTS = _schema(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))

USERS = _schema(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))

TIME = _schema(
    ("start_time", TS), ("hour", I), ("day", I), ("week", I),
    ("month", I), ("year", I), ("weekday", I),
)

SONGPLAYS = _schema(
    ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S),
    ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
    ("user_agent", S),
)

# Quarantine of input that could not be staged: where it came from and why.
REJECTS = _schema(("source", S), ("path", S), ("line_no", I), ("reason", S), ("raw", S))

TABLES: dict[str, T.StructType] = {
    "events_stage": EVENTS_STAGE,
    "songs_stage": SONGS_STAGE,
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}

STAGING_TABLES = ("events_stage", "songs_stage")
STAR_TABLES = ("songplays", "users", "songs", "artists", "time")

PRIMARY_KEYS: dict[str, str] = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
    "songplays": "songplay_id",
}

NOT_NULL: dict[str, tuple[str, ...]] = {
    "songs": ("song_id", "artist_id"),
    "artists": ("artist_id", "name"),
    "users": ("user_id", "first_name", "last_name"),
    "time": ("start_time",),
}

# The eight columns that identify a play in the fact (all but the id).
PLAY_COLUMNS = (
    "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
)

# Feed key -> events_stage column for the event log.
EVENT_KEYS: dict[str, str] = {
    "artist": "artist", "auth": "auth", "firstName": "first_name",
    "gender": "gender", "itemInSession": "item_in_session",
    "lastName": "last_name", "length": "length", "level": "level",
    "location": "location", "method": "method", "page": "page",
    "registration": "registration", "sessionId": "session_id",
    "song": "song", "status": "status", "ts": "ts",
    "userAgent": "user_agent", "userId": "user_id",
}


def ddl(schema: T.StructType) -> str:
    """Column list of a schema in Spark DDL, e.g. ``a STRING, b INT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
