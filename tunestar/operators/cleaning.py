"""Clean raw activity and catalog rows the way a staging load does.

Empty or whitespace-only text becomes NULL; ids sent as text become integers,
accepting only a zero fraction. ``strict=True`` fails the job on an id that is
not an integer, as a load does; otherwise such ids become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tunestar.functions.numbers import int_text, int_text_is_bad
from tunestar.functions.text import blank_to_null
from tunestar.operators.constraints import require_listener_ids

BAD_VALUE_MARK = "value cannot be converted"


def strict_int(c: str, type_name: str = "int") -> Column:
    """Integer value of a text column; a non-integer value fails the task."""
    bad = int_text_is_bad(F.col(c), type_name)
    return F.when(bad, F.raise_error(F.lit(f"{BAD_VALUE_MARK}: {c}"))).otherwise(int_text(F.col(c), type_name))


def blanks_to_null(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every text column with empty or whitespace-only values as NULL, except
    the columns in ``keep``."""
    return df.select([blank_to_null(F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, StringType) and f.name not in keep
                      else F.col(f.name) for f in df.schema.fields])


def clean_events(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Activity rows as typed events: blanks NULL, ``userId`` an int.

    Other columns keep their names and values; ``registration`` stays as sent.
    ``page`` is only ever compared with exact page names, where blank text and
    NULL behave alike, so it is left as sent: a page filter then stays a plain
    column predicate that reaches the Parquet scan. With ``strict``, the ids of
    all events are checked at once, before anything is written.
    """
    cleaned = blanks_to_null(require_listener_ids(raw) if strict else raw, keep=("page",))
    uid = strict_int("userId") if strict else int_text(F.col("userId"), "int")
    return cleaned.withColumn("userId", uid)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Catalog records with empty or whitespace-only text as NULL."""
    return blanks_to_null(raw)


def whole_degrees(c) -> Column:
    """A coordinate rounded to whole degrees, halves away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(18,0)")
