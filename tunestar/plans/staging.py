"""Loading raw files into the staging tables, and checks of the raw files.

Strict loads stage every record or none: a record that is not one JSON object,
or has a value that cannot be converted, raises inside the write job, and a
failed job publishes no files. Tolerant loads stage the good records and write
the others to a quarantine table with a reason, in one pass over the input.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.times import epoch_ms_to_time, utc_date
from tunestar.operators.constraints import ConstraintError
from tunestar.operators.warehouse import Warehouse
from tunestar.session import checkpoint_root
from tunestar.sources.raw_json import (
    BAD_VALUE, EVENT_FIELD_TYPES, NOT_JSON, OK, parse_log_lines, parse_records, parse_records_by_paths, parse_song_docs, read_lines,
)
from tunestar.sources.tables import load_history, log_deliveries, log_lines, song_deliveries, song_docs
from tunestar.specs import STAGING_EVENTS, STAGING_SONGS, TableSpec

REJECT_MARK = "record rejected by load"
MISSING_REQUIRED = "missing_required"

# Catalog fields the song and artist builds require.
SONG_REQUIRED = ["song_id", "title", "artist_id", "artist_name", "duration"]

EVENT_QUARANTINE = TableSpec(name="staging_events_quarantine",
                             ddl="file string, line_no int, reason string, line string")
SONG_QUARANTINE = TableSpec(name="staging_songs_quarantine", ddl="path string, reason string, body string")
LOAD_HISTORY = TableSpec(
    name="load_history",
    ddl=("run_id bigint, file string, status string, started_at timestamp_ntz, "
         "finished_at timestamp_ntz, error string"),
    identity="run_id")
# What the latest resume pass sets out to stage, and the staging table's rows before it.
LOAD_PLAN = TableSpec(
    name="load_plan",
    ddl="file string, status string, staged_rows bigint, error string, started_at timestamp_ntz, rows_before bigint")


class LoadError(RuntimeError):
    """A strict load met a record it cannot stage; nothing was written."""


def _reject_guard(first_col: str) -> Column:
    """The first staged column, or a task failure when the record is not ok."""
    msg = F.concat(F.lit(f"{REJECT_MARK}: "), F.col("_status"))
    return F.when(F.col("_status") != OK, F.raise_error(msg)).otherwise(F.col(first_col)).alias(first_col)


def _append_strict(wh: Warehouse, parsed: DataFrame, spec: TableSpec) -> None:
    first, *others = spec.loaded_columns
    try:
        wh.append(parsed.select(_reject_guard(first), *others), spec)
    except ConstraintError:
        raise
    except Exception as exc:
        if REJECT_MARK in str(exc):
            raise LoadError(f"load of {spec.name} failed on a bad record; nothing was staged") from None
        raise


def stage_events(wh: Warehouse, lines: DataFrame, spec: TableSpec = STAGING_EVENTS,
                 paths: list[str] | None = None) -> None:
    """Append every log line to staging_events, or raise ``LoadError`` and
    leave the table unchanged.

    ``spec`` may add columns of ``lines`` to the table. ``paths`` names the JSON path
    that fills each event field, in column order; without it, keys are matched by name.
    """
    parsed = parse_records_by_paths(lines, "line", EVENT_FIELD_TYPES, paths) if paths is not None else parse_log_lines(lines)
    _append_strict(wh, parsed, spec)


def stage_songs(wh: Warehouse, docs: DataFrame, spec: TableSpec = STAGING_SONGS) -> None:
    """Append every song document to staging_songs, or raise ``LoadError``."""
    _append_strict(wh, parse_song_docs(docs), spec)


def load_staging_events(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage the delivered log lines and return staging_events, or raise ``LoadError`` on any bad line."""
    wh = warehouse or Warehouse.fresh(spark, "load_staging_events")
    stage_events(wh, log_deliveries(spark, data_dir))
    return wh.table(STAGING_EVENTS)


def load_events_by_paths(spark: SparkSession, location: str, paths: list[str],
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Stage the lines of every log file under ``location`` and return staging_events, or raise ``LoadError``.

    ``paths`` holds one JSON path for each event field, in column order; a list of
    another length raises ``ValueError``.
    """
    wh = warehouse or Warehouse.fresh(spark, "load_events_by_paths")
    stage_events(wh, read_lines(spark, location), paths=paths)
    return wh.table(STAGING_EVENTS)


def load_staging_songs(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage the delivered song documents and return staging_songs, or raise ``LoadError`` on any bad one."""
    wh = warehouse or Warehouse.fresh(spark, "load_staging_songs")
    stage_songs(wh, song_deliveries(spark, data_dir))
    return wh.table(STAGING_SONGS)


def _split_once(parsed: DataFrame, reason: Column):
    """Checkpoint the classified records so staging and quarantine are two
    reads of one stored classification (each record lands in exactly one).

    Parsing is the costly part of a load; storing its result once and reading
    it twice is cheaper than parsing the raw records for each write.
    """
    from tunestar.session import checkpoint_root
    checkpoint_root(parsed.sparkSession)
    return parsed.withColumn("_reason", reason).checkpoint(eager=True)


def load_events_quarantine(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage good log lines and quarantine the rest with a reason; returns the quarantine."""
    wh = warehouse or Warehouse.fresh(spark, "load_events_quarantine")
    parsed = parse_log_lines(log_lines(spark, data_dir))
    classified = _split_once(parsed, F.when(F.col("_status") != OK, F.col("_status")))
    wh.append(classified.where(F.col("_reason").isNull()), STAGING_EVENTS)
    wh.append(classified.where(F.col("_reason").isNotNull())
              .select("file", "line_no", F.col("_reason").alias("reason"), "line"), EVENT_QUARANTINE)
    return wh.table(EVENT_QUARANTINE)


def load_songs_quarantine(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage usable song documents and quarantine the rest; returns the quarantine."""
    wh = warehouse or Warehouse.fresh(spark, "load_songs_quarantine")
    parsed = parse_song_docs(song_docs(spark, data_dir))
    missing = F.lit(False)
    for c in SONG_REQUIRED:
        missing = missing | F.col(c).isNull()
    reason = (F.when(F.col("_status") != OK, F.col("_status"))
              .when(missing, F.lit(MISSING_REQUIRED)))
    classified = _split_once(parsed, reason)
    wh.append(classified.where(F.col("_reason").isNull()), STAGING_SONGS)
    wh.append(classified.where(F.col("_reason").isNotNull())
              .select("path", F.col("_reason").alias("reason"), "body"), SONG_QUARANTINE)
    return wh.table(SONG_QUARANTINE)


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, and how many are not JSON, have a bad value, lack
    ts or level, or are valid."""
    parsed = parse_log_lines(log_lines(spark, data_dir))
    usable = F.col("_status") == OK

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return (parsed.groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 n(F.col("_status") == NOT_JSON).alias("not_json"),
                 n(F.col("_status") == BAD_VALUE).alias("bad_value"),
                 n(usable & F.col("ts").isNull()).alias("missing_ts"),
                 n(usable & F.col("level").isNull()).alias("missing_level"),
                 n(usable & F.col("ts").isNotNull() & F.col("level").isNotNull()).alias("valid")))


def arrival_date(file_col: str = "file") -> Column:
    """The YYYY-MM-DD date the last path element of a log file name begins with."""
    text = F.regexp_extract(F.col(file_col), r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose event day is before the day of the file they arrived in."""
    # ts must be present and an integer; other fields do not matter here.
    parsed = parse_records(log_lines(spark, data_dir), "line", [("ts", "bigint")])
    # A filter on ts would move below the parsing and repeat it for every mention of ts; explode keeps it behind.
    rows = (parsed.select("file", "line_no", F.explode(F.array("ts")).alias("ts")).where(F.col("ts").isNotNull())
            .select("file", "line_no", "ts", arrival_date().alias("arrival"), utc_date("ts").alias("event_day")))
    return (rows.where(F.col("event_day") < F.col("arrival"))
            .select("file", "line_no", "ts", F.datediff("arrival", "event_day").cast("int").alias("days_late")))


def _file_history(history: DataFrame) -> DataFrame:
    """Per file: attempts, last status, committed flag (identical rows once)."""
    h = history.distinct()
    return (h.groupBy("file")
            .agg(F.count_distinct("run_id").alias("attempts"),
                 F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
                 F.max(F.col("status") == "committed").alias("committed")))


def load_status_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load state of every log file named by the lines or the load history."""
    lines = log_lines(spark, data_dir).groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    hist = _file_history(load_history(spark, data_dir)).withColumn("in_history", F.lit(True))
    both = lines.join(hist, "file", "full")
    return both.select("file", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                       "last_status", F.coalesce("committed", F.lit(False)).alias("committed"),
                       F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                       F.coalesce("in_history", F.lit(False)).alias("in_history"))


def resume_staging_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage every log file with no committed attempt, each file all or nothing,
    and record one attempt per file in the warehouse's load history."""
    wh = warehouse or Warehouse.fresh(spark, "resume_staging_load")
    if not wh.count(LOAD_HISTORY):
        # earlier attempts keep their run ids
        wh.append(load_history(spark, data_dir), replace(LOAD_HISTORY, identity=None))
    return resume_files(wh, log_lines(spark, data_dir))


def resume_files(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """One resume pass over ``lines`` against the warehouse's load history.

    The outcome of every file is noted in ``LOAD_PLAN`` before its rows are
    staged, and recorded in the history after. A pass that follows an interrupted
    one first finishes its records, so no file is staged twice. One pass may run
    at a time.
    """
    settle_last_pass(wh)
    done = wh.table(LOAD_HISTORY).where(F.col("status") == "committed").select("file").distinct()
    pending = lines.join(done, "file", "left_anti")
    parsed = parse_log_lines(pending)
    per_file = (parsed.groupBy("file")
                .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_status") != OK, 1)).alias("bad")))
    checkpoint_root(wh.spark)
    outcome = per_file.select(
        "file", F.when(F.col("bad") == 0, "committed").otherwise("failed").alias("status"),
        F.when(F.col("bad") == 0, F.col("n")).otherwise(0).cast("bigint").alias("staged_rows"),
        F.when(F.col("bad") > 0, F.concat(F.col("bad").cast("string"), F.lit(" bad line(s)"))).alias("error"),
        epoch_ms_to_time(F.unix_millis(F.current_timestamp())).alias("started_at"),
        F.lit(wh.count(STAGING_EVENTS)).cast("bigint").alias("rows_before"),
    ).checkpoint(eager=True)
    wh.overwrite(outcome, LOAD_PLAN)
    good = parsed.join(outcome.where(F.col("status") == "committed").select("file"), "file", "left_semi")
    wh.append(good, STAGING_EVENTS)
    _record(wh, outcome)
    return outcome.select("file", "status", "staged_rows")


def settle_last_pass(wh: Warehouse) -> None:
    """Record the attempts of a pass that stopped after staging its rows.

    The staging table's row count tells whether the rows arrived; if they did not,
    the files are still to be loaded. Raises ``LoadError`` if other rows came in
    between, since it is then unknown.
    """
    if not wh.exists(LOAD_PLAN):
        return
    open_ = _unrecorded(wh, wh.table(LOAD_PLAN))
    if open_.isEmpty():
        return
    plan = wh.table(LOAD_PLAN).agg(F.max("rows_before").alias("before"), F.sum("staged_rows").alias("rows")).first()
    now = wh.count(STAGING_EVENTS)
    if now == plan["before"] + plan["rows"]:
        _record(wh, open_)
    elif now != plan["before"]:
        raise LoadError("the last load was interrupted and other rows were staged since; "
                        "check which of its files are in the staging table")


def _unrecorded(wh: Warehouse, outcome: DataFrame) -> DataFrame:
    return outcome.join(wh.table(LOAD_HISTORY).select("file", "started_at"), ["file", "started_at"], "left_anti")


def _record(wh: Warehouse, outcome: DataFrame) -> None:
    finished = epoch_ms_to_time(F.unix_millis(F.current_timestamp()))
    wh.append(outcome.select("file", "status", "started_at", finished.alias("finished_at"), "error"), LOAD_HISTORY)
