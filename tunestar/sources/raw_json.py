"""Raw JSON records: parse, map keys to typed columns, and classify each record.

A record is one text value (a log line or a song document). It is parsed once
with ``from_json`` into a struct of text fields (numbers keep their JSON text,
nested values their JSON); keys are matched to columns by exact,
case-sensitive name, missing keys give NULL and extra keys are ignored. Text that is empty or only
white space is NULL before conversion. Integers accept a zero fraction only,
and a value that cannot be converted marks the record ``bad_value``. A record
that is not exactly one JSON object is ``not_json``.

Every step is a built-in expression, so parsing runs in the JVM inside whole
stage code generation and scales with the number of files and tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tunestar.functions.numbers import json_int
from tunestar.functions.text import blank_to_null

NOT_JSON = "not_json"
BAD_VALUE = "bad_value"
OK = "ok"

# Field name and type of each activity record key, in the order clients send them.
EVENT_FIELD_TYPES = [
    ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
    ("itemInSession", "int"), ("lastName", "string"), ("length", "double"), ("level", "string"),
    ("location", "string"), ("method", "string"), ("page", "string"), ("registration", "bigint"),
    ("sessionId", "int"), ("song", "string"), ("status", "int"), ("ts", "bigint"),
    ("userAgent", "string"), ("userId", "int"),
]

# Field name and type of each song document key.
SONG_FIELD_TYPES = [
    ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "decimal(18,0)"),
    ("artist_longitude", "decimal(18,0)"), ("artist_location", "string"), ("artist_name", "string"),
    ("song_id", "string"), ("title", "string"), ("duration", "double"), ("year", "int"),
]


# Key of the object that is put behind each record, to see that the record ended.
_END = "__end_of_record"
_DOUBLE_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _convert(text: Column, type_name: str) -> Column:
    if type_name == "string":
        return text
    if type_name in ("int", "bigint"):
        return json_int(text, type_name)
    number = F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))
    if type_name == "double":
        return number
    if type_name.startswith("decimal"):
        # Rounds half away from zero to the declared scale.
        return number.try_cast(type_name)
    raise ValueError(f"unsupported type {type_name}")


# A path's key in the record itself, and what follows inside its value: $.user.id or $['user'].id.
_KEY_PATH = re.compile(r"\$(?:\.([A-Za-z_]\w*)|\['([^']+)'\])(.*)")


def parse_records(df: DataFrame, text_col: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Add one typed column per field, filled from the key of its name, and
    ``_status`` (ok, not_json, bad_value).

    ``_bad_fields`` names the fields that could not be converted, comma-separated. Each step is
    its own projection over the previous one's columns, so every field is
    extracted and converted once per record.
    """
    return parse_records_by_paths(df, text_col, fields, [f"$['{name}']" for name, _ in fields])


def parse_records_by_paths(df: DataFrame, text_col: str, fields: list[tuple[str, str]],
                           paths: list[str]) -> DataFrame:
    """Like ``parse_records``, but field i takes the value at JSONPath ``paths[i]``
    (for example ``$['userId']`` or ``$.user.id``), as a JSONPaths mapping file
    lists them. A path that finds nothing gives NULL.

    A path into a nested value is followed in the value's own JSON text.
    """
    if len(paths) != len(fields):
        raise ValueError(f"{len(paths)} paths for {len(fields)} fields")
    text = F.col(text_col)
    keep = [F.col(c) for c in df.columns]
    steps = {path: _KEY_PATH.fullmatch(path) for path in paths}
    if None in steps.values():
        raise ValueError(f"not a path to a key: {next(path for path, found in steps.items() if not found)}")
    keys = [*dict.fromkeys(found[1] or found[2] for found in steps.values()), _END]
    # One object gives an array of two; a second object or other text behind it does not.
    record = F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"{_END}": "1"}}]')), _texts(keys),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Keys may differ in letter case alone, which column names may not.
    numbered = record.cast(_texts([f"k{i}" for i in range(len(keys))]))
    whole = F.when((F.size("_a") == 2) & (F.col("_a")[1][f"k{len(keys) - 1}"] == "1"), F.col("_a")[0])
    parsed = df.select(*keep, numbered.alias("_a")).select(
        *keep, whole.alias("_j"),
        (text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")).alias("_braced"))

    def text_at(path: str) -> Column:
        key, inner = steps[path][1] or steps[path][2], steps[path][3]
        value = F.col("_j").getField(f"k{keys.index(key)}")
        if not inner:
            return value
        # Text that happens to hold JSON is no nested value: the whole path finds nothing in the record.
        return F.when(F.get_json_object(text, path).isNotNull(), F.get_json_object(value, f"${inner}"))

    is_object = F.col("_j").isNotNull() & F.col("_braced")
    texts = parsed.select(*keep, F.coalesce(is_object, F.lit(False)).alias("_obj"),
                          *[blank_to_null(text_at(path)).alias(f"_t_{name}") for (name, _), path in zip(fields, paths)])
    typed = texts.select(*keep, "_obj", *[F.col(f"_t_{name}") for name, t in fields if t != "string"],
                         *[_convert(F.col(f"_t_{name}"), t).alias(name) for name, t in fields])
    bad = [F.when(F.col(f"_t_{name}").isNotNull() & F.col(name).isNull(), F.lit(name))
           for name, t in fields if t != "string"]
    out = typed.select(
        *keep, *[F.when(F.col("_obj"), F.col(name)).alias(name) for name, _ in fields],
        F.when(F.col("_obj"), F.concat_ws(",", *bad)).alias("_bad_fields"), "_obj")
    status = (F.when(~F.col("_obj"), F.lit(NOT_JSON))
              .when(F.col("_bad_fields") != "", F.lit(BAD_VALUE))
              .otherwise(F.lit(OK)))
    return out.withColumn("_status", status).drop("_obj")


def _texts(names: list[str]) -> ArrayType:
    return ArrayType(StructType([StructField(name, StringType()) for name in names]))


def parse_log_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Log lines with the 18 activity fields typed as staging_events declares."""
    return parse_records(lines, text_col, EVENT_FIELD_TYPES)


def parse_song_docs(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """Song documents with the 10 catalog fields typed as staging_songs declares."""
    return parse_records(docs, text_col, SONG_FIELD_TYPES)


def read_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """The lines of every file under ``prefix``, at any depth, as ``line``; large files
    are read in pieces. Names starting with '_' or '.' are skipped by Spark."""
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(prefix)
            .select(F.col("value").alias("line")))


def read_log_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file under ``prefix``, at any depth, as (file, line_no, line) rows.

    Each file is read whole, so line numbers are exact; files are the unit of
    parallelism. Names starting with '_' or '.' are skipped by Spark.
    """
    files = (spark.read.option("recursiveFileLookup", "true")
             .text(prefix, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value"))
    parts = F.split(F.col("value"), "\r?\n")
    # A final newline leaves one empty trailing element, which is not a line.
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = files.select("file", F.posexplode(parts).alias("pos", "line"))
    return lines.select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_song_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every song document under ``prefix``, at any depth, as (path, body) rows."""
    return (spark.read.option("recursiveFileLookup", "true")
            .text(prefix, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")))
