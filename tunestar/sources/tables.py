"""Parquet input tables of a data folder.

Readers return lazy DataFrames; Catalyst prunes columns and pushes filters into
the Parquet scan, so a job reads only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.session import table_path

ACTIVITY_LOG = "activity_log"
SONG_CATALOG = "song_catalog"
LOG_LINES = "log_lines"
SONG_DOCS = "song_docs"
LOAD_HISTORY = "load_history"
ACCOUNTS = "accounts"
LOG_DELIVERIES = "log_deliveries"
SONG_DELIVERIES = "song_deliveries"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client events as sent: one row per logged event."""
    return read_table(spark, data_dir, ACTIVITY_LOG)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song metadata records as delivered, flattened."""
    return read_table(spark, data_dir, SONG_CATALOG)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity log files, one row per text line."""
    return read_table(spark, data_dir, LOG_LINES)


def song_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song metadata files, one JSON document per row."""
    return read_table(spark, data_dir, SONG_DOCS)


def log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered log files, one row per text line."""
    return read_table(spark, data_dir, LOG_DELIVERIES)


def song_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered song metadata files, one JSON document per row."""
    return read_table(spark, data_dir, SONG_DELIVERIES)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader's attempts, one row per attempt to load one log file."""
    return read_table(spark, data_dir, LOAD_HISTORY)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table as it stood before the log period."""
    return read_table(spark, data_dir, ACCOUNTS)
