"""Loading the raw JSON feeds: the event log (JSON lines) and the song files.

Both feeds are text.  A record loads only when its text is exactly one JSON
object; values are mapped to columns either by an ordered list of JSON paths
(the event log, whose keys differ from the column names) or by key name (the
song feed), and typed strictly: a number may arrive quoted, but text that is
not a literal of the column's type rejects the record.  Rejected records are
kept in a quarantine frame with a reason, never silently dropped or nulled.

Parsing runs in the JVM (``try_parse_json`` and ``variant_get``).  Spark's
JSON parsers keep the first object of ``{...}{...}`` or ``{...} junk`` and
ignore the rest, so a record's text ``X`` must parse both as ``[X]`` and as
``{"a":X}``: a stray bracket or brace in ``X`` that closes one of them early
breaks the other, and ``X`` must start with ``{`` to be an object.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.functions.text import strict_double, strict_int, strict_long, trim_ws

OK, NOT_JSON, BAD_VALUE, BLANK = "ok", "not_json", "bad_value", "blank"


class Loaded(NamedTuple):
    """Rows that loaded, and the quarantine (path, line_no, reason) of the rest."""

    rows: DataFrame
    rejects: DataFrame


def key_path(key: str) -> str:
    """JSON path selecting a top-level key by its exact name."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.IntegerType):
        return strict_int(text)
    if isinstance(dtype, T.LongType):
        return strict_long(text)
    if isinstance(dtype, T.DoubleType):
        return strict_double(text)
    raise TypeError(f"unsupported column type {dtype}")


def parse_json_records(
    df: DataFrame,
    text_col: str,
    schema: T.StructType,
    paths: Sequence[str],
    keep: Sequence[str] = (),
    empty_is_null: Sequence[str] = (),
    skip_blank: bool = True,
) -> DataFrame:
    """Parse one JSON object per row of ``df[text_col]`` into ``schema``.

    The i-th path fills the i-th column.  Returns the typed columns, the
    ``keep`` columns and ``_status``: ``ok``, ``not_json``, ``bad_value`` or
    ``blank`` (text of only white space, which is neither loaded nor
    rejected, unless ``skip_blank`` is false: then it is ``not_json``).  Missing keys and JSON null give NULL; extra keys are ignored.
    Columns in ``empty_is_null`` read the empty string ``""`` as NULL.
    """
    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} JSON paths for {len(schema.fields)} columns")
    keep_cols = [F.col(k) for k in keep]
    text = F.col(text_col)
    # Every step is its own projection and carries a fresh spark_partition_id()
    # that the next step reads.  The id is non-deterministic, so the optimizer
    # neither merges the steps nor pushes filters through them: merged, the
    # parse would be inlined into every column (code beyond the 64 KB method
    # limit, and an exponential blow-up of inferred constraints).
    barrier = F.spark_partition_id().alias("_part")
    step1 = df.select(
        *keep_cols,
        (F.lit(skip_blank) & (text.isNull() | (trim_ws(text) == F.lit("")))).alias("_blank"),
        (trim_ws(text).startswith(F.lit("{"))
         & F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()).alias("_closed"),
        F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>").alias("_list"),
        barrier,
    )
    step2 = step1.where(F.col("_part") >= 0).select(
        *keep_cols, "_blank",
        F.coalesce(F.col("_closed") & (F.array_size("_list") == F.lit(1)), F.lit(False)).alias("_one"),
        F.get("_list", F.lit(0)).alias("_obj"),
        barrier,
    )
    names = [f"_r{i}" for i in range(len(paths))]
    raws = []
    for p, f in zip(paths, schema.fields):
        r = F.variant_get(F.col("_obj"), p, "string")
        raws.append(F.when(r != F.lit(""), r) if f.name in empty_is_null else r)
    step3 = step2.where(F.col("_part") >= 0).select(
        *keep_cols, "_blank", "_one", *[r.alias(n) for r, n in zip(raws, names)], barrier)
    tnames = [f"_t{i}" for i in range(len(paths))]
    step4 = step3.where(F.col("_part") >= 0).select(
        *keep_cols, "_blank", "_one", *names,
        *[_typed(F.col(n), f.dataType).alias(t) for n, t, f in zip(names, tnames, schema.fields)],
        barrier,
    )
    bad_any = F.lit(False)
    for n, t in zip(names, tnames):
        bad_any = bad_any | (F.col(n).isNotNull() & F.col(t).isNull())
    step5 = step4.where(F.col("_part") >= 0).select(
        *keep_cols, *tnames,
        F.when(F.col("_blank"), F.lit(BLANK))
        .when(~F.col("_one"), F.lit(NOT_JSON))
        .when(bad_any, F.lit(BAD_VALUE))
        .otherwise(F.lit(OK)).alias("_status"),
        barrier,
    )
    return step5.where(F.col("_part") >= 0).select(
        *[F.when(F.col("_status") == F.lit(OK), F.col(t)).cast(f.dataType).alias(f.name)
          for t, f in zip(tnames, schema.fields)],
        *keep_cols, "_status",
    )


def split_loaded(parsed: DataFrame, schema: T.StructType, source: str) -> Loaded:
    """Split a parsed frame into loaded rows and the quarantine."""
    rows = parsed.where(F.col("_status") == F.lit(OK)).select(*schema.fieldNames())
    line_no = F.col("line_no") if "line_no" in parsed.columns else F.lit(None).cast("int")
    rejects = parsed.where(F.col("_status").isin(NOT_JSON, BAD_VALUE)).select(
        F.lit(source).alias("source"),
        F.col("path"),
        line_no.cast("int").alias("line_no"),
        F.col("_status").alias("reason"),
        F.lit(None).cast("string").alias("raw"),
    )
    return Loaded(rows, rejects)


def event_paths() -> list[str]:
    """Paths of the event-log keys, in ``events_stage`` column order."""
    by_column = {c: k for k, c in schemas.EVENT_KEYS.items()}
    return [key_path(by_column[c]) for c in schemas.EVENTS_STAGE.fieldNames()]


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse event-log lines ``(path, line_no, line)`` into ``events_stage`` columns plus status."""
    return parse_json_records(
        lines, "line", schemas.EVENTS_STAGE, event_paths(),
        keep=("path", "line_no"), empty_is_null=("user_id",),
    )


def load_log_lines(lines: DataFrame) -> Loaded:
    """Load event-log lines into ``events_stage`` rows and a quarantine of rejected lines."""
    return split_loaded(parse_log_lines(lines), schemas.EVENTS_STAGE, "log_data")


def parse_song_documents(docs: DataFrame) -> DataFrame:
    """Parse song files ``(path, body)`` by key name into ``songs_stage`` columns plus status."""
    paths = [key_path(c) for c in schemas.SONGS_STAGE.fieldNames()]
    return parse_json_records(docs, "body", schemas.SONGS_STAGE, paths, keep=("path",), skip_blank=False)


def load_song_documents(docs: DataFrame) -> Loaded:
    """Load song files into ``songs_stage`` rows and a quarantine of rejected files."""
    return split_loaded(parse_song_documents(docs), schemas.SONGS_STAGE, "song_data")


def load_json_by_name(df: DataFrame, text_col: str, schema: T.StructType) -> Loaded:
    """Load JSON objects whose keys equal the column names (case-sensitive)."""
    paths = [key_path(c) for c in schema.fieldNames()]
    return split_loaded(parse_json_records(df, text_col, schema, paths, keep=_keep(df)), schema, text_col)


def load_json_by_paths(df: DataFrame, text_col: str, schema: T.StructType, paths: Sequence[str]) -> Loaded:
    """Load JSON objects with an ordered path list: the i-th path fills the i-th column."""
    return split_loaded(parse_json_records(df, text_col, schema, paths, keep=_keep(df)), schema, text_col)


def _keep(df: DataFrame) -> tuple[str, ...]:
    keep = [c for c in ("path", "line_no") if c in df.columns]
    if "path" not in keep:
        return ()
    return tuple(keep)


def _relative(path: Column, prefix: str) -> Column:
    """File path relative to the feed prefix, whatever URI scheme Spark reports."""
    root = prefix.rstrip("/").split(":", 1)[-1].lstrip("/")
    bare = F.regexp_replace(path, "^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "")
    return F.when(bare.startswith(F.lit(root + "/")), F.substring(bare, len(root) + 2, 1 << 30)).otherwise(path)


def split_lines(files: DataFrame) -> DataFrame:
    """Whole files ``(path, value, ...)`` as numbered lines ``(path, line_no, line, ...)``.

    Line numbers count from 1 within each file; a trailing newline does not
    make an extra line.  Other columns are carried to every line.
    """
    extra = [c for c in files.columns if c not in ("path", "value")]
    body = F.regexp_replace(F.col("value"), "\r?\n$", "")
    return files.select(
        "path", *extra, F.posexplode(F.split(body, "\r?\n")).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", *extra)


def read_text_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file under ``prefix`` (subfolders included) as ``(path, line_no, line, received_at)``.

    A file is read as one record to number its lines, so a single file must
    fit in a task; the event log is delivered in six-hour files, far below
    that.  ``received_at`` is the file's modification time.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true").option("wholetext", "true")
        .format("text").load(prefix).select(_relative(F.col("_metadata.file_path"), prefix).alias("path"), "value",
                             F.col("_metadata.file_modification_time").alias("received_at"))
    )
    return split_lines(files)


def read_text_documents(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file under ``prefix`` (subfolders included) as one ``(path, body)`` row."""
    return (
        spark.read.option("recursiveFileLookup", "true").option("wholetext", "true")
        .format("text").load(prefix).select(_relative(F.col("_metadata.file_path"), prefix).alias("path"),
                             F.col("value").alias("body"))
    )


def load_log_files(spark: SparkSession, prefix: str) -> Loaded:
    """Read and load every event-log file under ``prefix``."""
    return load_log_lines(read_text_lines(spark, prefix))


def load_song_files(spark: SparkSession, prefix: str) -> Loaded:
    """Read and load every song file under ``prefix``."""
    return load_song_documents(read_text_documents(spark, prefix))
