"""Streaming jobs over the event-log folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playmart import schemas
from playmart.operators.keys import with_surrogate_key
from playmart.operators.ranking import latest_per_key
from playmart.operators.sequence import running_total, time_bucket, with_previous
from playmart.sources import feeds
from playmart.sources.staging import play_events
from playmart.parts import PART, day_of, day_of_ms, names
from playmart.plans.star import songplay_rows

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
SESSION_GAP_MS = 1_800_000
#: A user's latest play is the last one in this order.
LATEST_ORDER = ["ts", "item_in_session", "level", "first_name", "last_name", "gender"]


#: Bytes of log files in one micro-batch, whole files and at least one.
BATCH_BYTES = 512 * 1024 * 1024


def log_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving log files under ``source`` as numbered lines with the file's arrival time.

    Files are taken oldest first by modification time; ``maxFileAge`` is
    lifted so that late-arriving backfill files are never skipped. A
    micro-batch has a cost of its own, however little it reads, so batches are
    sized by bytes: a backlog of many small files takes few of them.
    ``max_files_per_trigger`` sizes them by files instead.
    """
    most = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option(most[0], str(most[1]))
        .option("maxFileAge", "36500d")
        .load(source)
        .select(
            feeds._relative(F.col("_metadata.file_path"), source).alias("path"),
            "value",
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
    )
    return feeds.split_lines(files)


def _batch_dir(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch_id={batch_id}"


def _write_batch(df: DataFrame, table_dir: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows, in folders by the columns ``by``; a replay of the same batch replaces them.

    A folder's rows are gathered first, so that not every task writes a file into each.
    """
    df = df.hint("rebalance", *by) if by else df
    df.write.mode("overwrite").partitionBy(*by).parquet(_batch_dir(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All committed micro-batch outputs of a table folder, in the table's schema."""
    names = schema.fieldNames()
    return spark.read.schema(schema).option("basePath", table_dir).parquet(f"{table_dir}/batch_id=*") \
        .select(*names)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(df: DataFrame, fn, checkpoint: str, name: str) -> StreamingQuery:
    return _run(
        df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).foreachBatch(fn).start()
    )


LEDGER = "path string, rows_loaded bigint, rows_rejected bigint"


def stage_log_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage every arriving log file into ``out``: events_stage, quarantine and a per-file ledger.

    Runs until the files present now are processed (``availableNow``), then
    stops; run it again to pick up later files.  Each file's rows appear in
    one micro-batch commit, so they are all present or all absent.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_log_lines(df.select("path", "line_no", "line")).persist()
        loaded = feeds.split_loaded(parsed, schemas.EVENTS_STAGE, "log_data")
        _write_batch(loaded.rows, f"{out}/events_stage", batch_id)
        _write_batch(loaded.rejects, f"{out}/quarantine", batch_id)
        ledger = parsed.groupBy("path").agg(
            F.count_if(F.col("_status") == F.lit(feeds.OK)).alias("rows_loaded"),
            F.count_if(F.col("_status").isin(feeds.NOT_JSON, feeds.BAD_VALUE)).alias("rows_rejected"))
        _write_batch(ledger, f"{out}/ledger", batch_id)
        parsed.unpersist()

    return _start(log_file_stream(spark, source, max_files_per_trigger), batch, checkpoint, "stage_logs")


def staged_events(spark: SparkSession, out: str) -> DataFrame:
    """Rows of the files that the ledger holds; it is written last, so a stopped batch shows none of its rows."""
    ids = _committed_batches(spark, f"{out}/ledger")
    if not ids:
        return spark.createDataFrame([], schemas.EVENTS_STAGE)
    return spark.read.schema(schemas.EVENTS_STAGE).parquet(*[_batch_dir(f"{out}/events_stage", i) for i in ids])


def ledger(spark: SparkSession, out: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    return read_batches(spark, f"{out}/ledger", _parse_datatype_string(LEDGER))


def dedup_log_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each distinct event (all 18 staged columns, NULLs equal) the first time it arrives.

    Deduplication is Spark's streaming ``dropDuplicates`` over all columns;
    its state holds one key per distinct event and lives in the checkpoint,
    so re-sent files and restarts add nothing.  The file sink is
    exactly-once through its own commit log.
    """
    lines = log_file_stream(spark, source, max_files_per_trigger)
    parsed = feeds.parse_log_lines(lines.select("path", "line_no", "line"))
    events = parsed.where(F.col("_status") == F.lit(feeds.OK)).select(*schemas.EVENTS_STAGE.fieldNames())
    return _run(
        events.dropDuplicates().writeStream.queryName("dedup_logs").format("parquet")
        .option("checkpointLocation", checkpoint).option("path", out)
        .outputMode("append").trigger(availableNow=True).start()
    )


HOURLY = "window_start timestamp, plays bigint"
LATE = "window_start timestamp, late_dropped bigint"


def hourly_plays_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Plays per event-time UTC hour, each hour written once, when it can no longer change.

    A play more than a day older than its file's arrival is late and only
    counted as such. Files come in order of arrival, so once one has arrived a
    day after an hour's end, no later file can add to that hour: its count is
    appended to ``closed``. Hours that are still open, little more than a day of
    them, are carried from batch to batch in ``open``.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_log_lines(df.select("path", "line_no", "line", F.col("received_at")))
        ok = parsed.where((F.col("_status") == F.lit(feeds.OK)) & (F.col("page") == F.lit("NextSong"))
                          & F.col("ts").isNotNull())
        files = df.select("path", "received_at").distinct()
        # unix_millis and timestamp_millis work on instants, so neither
        # depends on the session time zone.
        late = F.col("ts") < F.unix_millis("received_at") - F.lit(DAY_MS)
        hour = F.timestamp_millis(F.col("ts") - F.pmod(F.col("ts"), F.lit(HOUR_MS)))
        counts = ok.join(files, "path").groupBy(hour.alias("window_start")).agg(
            F.count_if(~late).alias("plays"), F.count_if(late).alias("late_dropped")).persist()
        _write_batch(counts.where("late_dropped > 0").select("window_start", "late_dropped"), f"{out}/late", batch_id)

        hours = counts.where("plays > 0").select("window_start", "plays")
        before = _latest_version(spark, f"{out}/open", before=batch_id)
        if before is not None:
            hours = hours.unionByName(before).groupBy("window_start").agg(F.sum("plays").alias("plays"))
        arrived = files.agg(F.max(F.unix_millis("received_at"))).first()[0] or 0
        ended = F.unix_millis("window_start") + F.lit(HOUR_MS + DAY_MS) <= F.lit(arrived)
        _write_batch(hours.where(ended), f"{out}/closed", batch_id)
        _write_batch(hours.where(~ended), f"{out}/open", batch_id)
        counts.unpersist()

    return _start(log_file_stream(spark, source, max_files_per_trigger), batch, checkpoint, "hourly_plays")


def hourly_plays(spark: SparkSession, out: str) -> DataFrame:
    """All hours with a play so far: closed ones, open ones, and those with late plays alone."""
    closed = read_batches(spark, f"{out}/closed", T._parse_datatype_string(HOURLY))
    late = read_batches(spark, f"{out}/late", T._parse_datatype_string(LATE))
    counts = closed.unionByName(_latest_version(spark, f"{out}/open")).unionByName(late, allowMissingColumns=True)
    return counts.groupBy("window_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("plays", "late_dropped")])


def latest_levels_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each user's latest details current as files arrive.

    A streaming maximum per user (the same ordering as the batch rule) lives in
    the state store, and each micro-batch writes only the users it has plays
    of. A late play with an older time never wins over a newer one.
    """
    lines = log_file_stream(spark, source, max_files_per_trigger)
    parsed = feeds.parse_log_lines(lines.select("path", "line_no", "line"))
    plays = play_events(parsed.where(F.col("_status") == F.lit(feeds.OK))).where(
        F.col("user_id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    latest = latest_per_key(plays, "user_id", LATEST_ORDER, LATEST_ORDER)
    return _run(
        latest.writeStream.queryName("latest_levels").option("checkpointLocation", checkpoint).outputMode("update")
        .trigger(availableNow=True).foreachBatch(lambda df, batch_id: _write_batch(df, out, batch_id)).start()
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _committed_batches(spark: SparkSession, out: str) -> list[int]:
    """Batch ids whose output folder was committed (holds ``_SUCCESS``)."""
    if not _exists(spark, out):
        return []
    jpath = spark._jvm.org.apache.hadoop.fs.Path(out)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    ids = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _latest_version(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version of a versioned table folder (older than ``before``), if any."""
    ids = [i for i in _committed_batches(spark, out) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(_batch_dir(out, max(ids)))


def latest_levels(spark: SparkSession, out: str) -> DataFrame:
    """The user table: of all versions of a user that batches wrote, the latest."""
    ids = _committed_batches(spark, out)
    if not ids:
        return spark.createDataFrame([], schemas.USERS)
    versions = spark.read.parquet(*[_batch_dir(out, i) for i in ids])
    return latest_per_key(versions, "user_id", LATEST_ORDER, LATEST_ORDER).select(*schemas.USERS.fieldNames())


def songplays_stream(spark: SparkSession, source: str, songs_stage: DataFrame, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the play fact current: append only fact rows not stored yet, with new ids.

    Each micro-batch builds its distinct fact rows, removes rows already in
    the fact (an anti join on the eight columns, NULLs equal) and numbers
    the rest from the first free id. The fact is stored by day, and a batch
    reads only the days that it has plays of. A replayed batch replaces its own
    earlier output, so ids already committed never change.
    """
    cols = [PART, *schemas.PLAY_COLUMNS]

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_log_lines(df.select("path", "line_no", "line"))
        rows = songplay_rows(parsed.where(F.col("_status") == F.lit(feeds.OK)), songs_stage)
        rows = rows.withColumn(PART, day_of("start_time")).persist()
        existing = _committed_fact(spark, out, batch_id, names(rows))
        new = rows
        if existing is not None:
            new = rows.join(existing, reduce(lambda a, b: a & b, [rows[c].eqNullSafe(existing[c]) for c in cols]), "left_anti")
        ids = _latest_version(spark, f"{out}/ids", before=batch_id)
        start = 0 if ids is None else ids.first()["next_id"]
        keyed = with_surrogate_key(new, "songplay_id", schemas.PLAY_COLUMNS, start=start)
        _write_batch(keyed.select(*schemas.SONGPLAYS.fieldNames(), PART), out, batch_id, by=(PART,))
        added = spark.read.schema(schemas.SONGPLAYS).parquet(_batch_dir(out, batch_id)).count()
        _write_batch(spark.createDataFrame([(start + added,)], "next_id long"), f"{out}/ids", batch_id)
        rows.unpersist()

    return _start(log_file_stream(spark, source, max_files_per_trigger), batch, checkpoint, "songplays")


def _committed_days(spark: SparkSession, out: str, schema: T.StructType, before: int | None, days: list[str] | None) -> DataFrame | None:
    """Rows stored by day, with their ``batch_id``, written by the micro-batches before ``before``; files of other days are not opened."""
    ids = [i for i in _committed_batches(spark, out) if before is None or i < before]
    if not ids:
        return None
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField(PART, T.StringType())])
    stored = spark.read.schema(schema).option("basePath", out).parquet(*[_batch_dir(out, i) for i in ids])
    return stored if days is None else stored.where(F.col(PART).isin(days))


def _committed_fact(spark: SparkSession, out: str, before: int, days: list[str]) -> DataFrame | None:
    return _committed_days(spark, out, schemas.SONGPLAYS, before, days)


def songplays(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, schemas.SONGPLAYS)


SESSIONS = "user_id int, session_start bigint, session_end bigint, plays bigint"


def session_windows_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each user's gap-based sessions current as files arrive.

    Sessions are stored by UTC day, cut at midnight. A micro-batch forms the
    sessions of its own plays, joins them with the stored ones of the same users
    and days, and writes those users' days anew; no other day is read and no
    other user written. A late play thus moves only the sessions next to it.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_log_lines(df.select("path", "line_no", "line"))
        plays = play_events(parsed.where(F.col("_status") == F.lit(feeds.OK))).where(
            F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        own = gap_sessions(plays.withColumn(PART, day_of_ms("ts")), keys=("user_id", PART)).persist()
        sessions, stored = own, _stored_sessions(spark, out, batch_id, names(own))
        if stored is not None:
            touched = stored.join(own.select("user_id", PART).distinct(), ["user_id", PART], "left_semi")
            sessions = join_sessions(own.unionByName(touched), keys=("user_id", PART))
        _write_batch(sessions, out, batch_id, by=(PART,))
        own.unpersist()

    return _start(log_file_stream(spark, source, max_files_per_trigger), batch, checkpoint, "session_windows")


def _stored_sessions(spark: SparkSession, out: str, before: int | None = None, days: list[str] | None = None) -> DataFrame | None:
    """The newest version of each user's day, from the micro-batches before ``before`` and for ``days`` alone if given."""
    stored = _committed_days(spark, out, T._parse_datatype_string(SESSIONS), before, days)
    if stored is None:
        return None
    newest = F.max("batch_id").over(Window.partitionBy("user_id", PART))
    return stored.withColumn("_newest", newest).where("batch_id = _newest").drop("batch_id", "_newest")


def join_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Make one session of all that overlap or lie at most ``gap_ms`` apart.

    A day has room for few sessions, however many plays they hold, so a user's
    fit one window.
    """
    rows = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    ended = F.max("session_end").over(rows.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(ended.isNull() | (F.col("session_start") - ended > F.lit(gap_ms)), F.col("session_start"))
    joined = sessions.withColumn("_opened", opened).withColumn("_opened", F.max("_opened").over(rows.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy(*keys, F.col("_opened").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("plays").alias("plays"))


def gap_sessions(plays: DataFrame, gap_ms: int = SESSION_GAP_MS, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Sessions by inactivity gap: a play starts a session when the user's previous play is
    more than ``gap_ms`` earlier.  Returns the keys, session_start, session_end and plays.

    The per-user scan is split into hourly buckets.
    """
    prev = with_previous(plays.select(*keys, "ts"), list(keys), ["ts"], ["ts"], time_bucket("ts"))
    flagged = prev.withColumn(
        "_start", F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > F.lit(gap_ms)),
                         F.col("ts")))
    assigned = running_total(flagged, list(keys), ["ts"], "_start", time_bucket("ts"), "session_start", how="max")
    return assigned.groupBy(*keys, "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("plays"))


def session_windows(spark: SparkSession, out: str) -> DataFrame:
    """All sessions so far, joined over midnight."""
    stored = _stored_sessions(spark, out)
    return spark.createDataFrame([], SESSIONS) if stored is None else join_sessions(stored.drop(PART))
