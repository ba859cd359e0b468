"""Column expressions shared by the jobs. All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python in the task."""

from tunestar.functions.numbers import double_text, int_text, int_text_is_bad, json_int, listener_id
from tunestar.functions.text import blank_to_null, is_blank, normal_title, platform_of
from tunestar.functions.times import (
    epoch_ms_to_time, epoch_ms_to_second, utc_date, calendar_columns, month_label,
)

__all__ = [
    "int_text", "int_text_is_bad", "json_int", "listener_id", "double_text",
    "blank_to_null", "is_blank", "normal_title", "platform_of",
    "epoch_ms_to_time", "epoch_ms_to_second", "utc_date", "calendar_columns", "month_label",
]
