"""Epoch milliseconds to zone-free times and calendar fields.

All times are TIMESTAMP_NTZ computed by adding to the 1970-01-01 00:00:00 epoch,
so results read as UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_time(ms) -> Column:
    """Epoch milliseconds as a time with millisecond precision, no zone."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def epoch_ms_to_second(ms) -> Column:
    """Epoch milliseconds truncated toward zero to whole seconds (``ts div 1000``),
    as a time with no zone."""
    return F.timestamp_add("SECOND", _div(_col(ms), 1000), _epoch())


def _div(c: Column, n: int) -> Column:
    # Integer division truncating toward zero, like SQL's ``div``.
    return ((c - c % F.lit(n)) / F.lit(n)).cast("bigint")


def utc_date(ms) -> Column:
    """Calendar date (UTC clock) of epoch milliseconds."""
    return F.to_date(epoch_ms_to_time(ms))


def month_label(t) -> Column:
    """'YYYY-MM' of a zone-free time or date."""
    return F.date_format(_col(t), "yyyy-MM")


def calendar_columns(start_time, weekday: str = "day_of_month") -> list[Column]:
    """hour, day, ISO week, month, year and weekday of a time.

    ``weekday="day_of_month"`` repeats the day of month in ``weekday``, as the
    warehouse's time table does; ``"sunday_zero"`` gives the true day of week
    with Sunday 0 to Saturday 6.
    """
    t = _col(start_time)
    day = F.dayofmonth(t)
    if weekday == "day_of_month":
        wd = day
    elif weekday == "sunday_zero":
        wd = F.dayofweek(t) - 1
    else:
        raise ValueError(f"unknown weekday rule {weekday!r}")
    return [
        F.hour(t).cast("int").alias("hour"),
        day.cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        wd.cast("int").alias("weekday"),
    ]
