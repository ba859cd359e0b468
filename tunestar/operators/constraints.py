"""Column constraints checked while data is written.

Parquet tables store NULLs in columns declared NOT NULL, so required columns are
guarded in the write projection itself: a NULL raises inside the task, the write
job fails, and the job commit never publishes any of its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.numbers import int_text_is_bad

NULL_MARK = "required column is null"


class ConstraintError(RuntimeError):
    """A write was rejected because data broke a table constraint."""


def not_null_guard(c: str, table: str) -> Column:
    """The column's value, or a task failure naming the table and column."""
    msg = f"{NULL_MARK}: {table}.{c}"
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(msg))).otherwise(F.col(c)).alias(c)


def require_listener_ids(events: DataFrame) -> DataFrame:
    """The events, or ``ConstraintError`` if any userId text, of whatever page, is not an integer.

    A check inside the plan would only see the rows that later filters leave.
    """
    if not events.where(int_text_is_bad(F.col("userId"))).limit(1).isEmpty():
        raise ConstraintError("an event has a userId that is not an integer")
    return events


def enforce_not_null(df: DataFrame, columns, table: str) -> DataFrame:
    """Project ``df`` so that a NULL in any of ``columns`` fails the job."""
    required = set(columns)
    return df.select([not_null_guard(c, table) if c in required else F.col(c) for c in df.columns])


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Keys that break a primary key: NULL keys and keys held by several rows.

    One row per offending key value with its row count ``n``; empty when the key
    holds. An aggregate with map-side combining, so hot keys are cheap.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col(key).isNull() | (F.col("n") > 1))


def is_constraint_failure(exc: BaseException) -> bool:
    """True when an exception from a Spark action came from a constraint guard."""
    return NULL_MARK in str(exc)
