"""Data quality checks over the activity log and the catalog."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tunestar.functions.text import is_blank
from tunestar.plans.common import catalog_titles, cleaned_catalog, cleaned_events, raw_events
from tunestar.sources.tables import log_lines

EVENT_KEY_FIELDS = ["sessionId", "itemInSession", "ts", "userId", "page"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every activity column.

    The table is unpivoted to (column, value) and counted per distinct pair, so
    one two-stage aggregation profiles all columns.
    """
    raw = raw_events(spark, data_dir)
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v"),
                 F.lit(isinstance(f.dataType, StringType)).alias("text"))
        for f in raw.schema.fields]))
    pairs = (raw.select(cells.alias("c")).select("c.*")
             .groupBy("column_name", "text", "v").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("column_name")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
                 F.coalesce(F.sum(F.when(F.col("text") & is_blank("v"), F.col("n"))), F.lit(0))
                 .cast("bigint").alias("blanks"),
                 F.count("v").alias("distinct_values")))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of activity rows equal in every field, with their size."""
    raw = raw_events(spark, data_dir)
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(*EVENT_KEY_FIELDS, "copies")


def required_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that would break each required star-table column, zero counts included."""
    events = cleaned_events(spark, data_dir, strict=False)
    catalog = cleaned_catalog(spark, data_dir)
    titles = catalog_titles(catalog)
    matched = (events.where(F.col("page") == "NextSong")
               .join(titles, events["song"] == titles["title"], "left_semi"))

    def nulls(c):
        return F.count(F.when(F.col(c).isNull(), F.lit(1)))

    fact = matched.agg(nulls("ts").alias("start_time"), nulls("userId").alias("user_id"),
                       nulls("level").alias("level"), nulls("sessionId").alias("session_id"))
    ev = events.agg(nulls("level").alias("level"), nulls("ts").alias("start_time"))
    cat = catalog.agg(nulls("song_id").alias("song_id"), nulls("title").alias("title"),
                      nulls("artist_id").alias("artist_id"), nulls("duration").alias("duration"),
                      nulls("artist_name").alias("name"))

    def rows(counts, columns):
        return counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.col(column).cast("bigint").alias("violations")) for table, column in columns])).alias("r")).select("r.*")

    return (rows(fact, [("songplay", "start_time"), ("songplay", "user_id"), ("songplay", "level"), ("songplay", "session_id")])
            .unionByName(rows(ev, [("users", "level"), ("time", "start_time")]))
            .unionByName(rows(cat, [("song", "song_id"), ("song", "title"), ("song", "artist_id"), ("song", "duration"),
                                    ("artist", "artist_id"), ("artist", "name")])))


def _kind(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, _Members):
        return "object"
    kinds = {bool: "boolean", str: "text", list: "array"}
    return kinds.get(type(value), "number")


class _Members(list):
    """Keys and values of a JSON object, repeated keys included."""


def _no_number(text: str) -> None:
    raise ValueError(f"not JSON: {text}")


def record_fields(line: str | None) -> list[tuple[str, str]]:
    """Every field of a record, named by its path with dots, with the kind of its value; none if it is no JSON object."""
    try:
        record = json.loads(line or "", object_pairs_hook=_Members, parse_constant=_no_number, parse_int=float)
    except (ValueError, RecursionError):
        return []
    found, open_ = set(), [("", record)] if isinstance(record, _Members) else []
    while open_:
        path, members = open_.pop()
        for key, value in members:
            found.add((path + key, _kind(value)))
            if isinstance(value, _Members):
                open_.append((f"{path}{key}.", value))
    return sorted(found)


def log_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that raw log lines carry, known to the load or not, with its kinds of value and where they occur."""

    @F.arrow_udf("array<struct<field: string, kind: string>>")
    def fields(lines: pa.Array) -> pa.Array:
        return pa.array([[{"field": f, "kind": k} for f, k in record_fields(line.as_py())] for line in lines],
                        pa.list_(pa.struct([("field", pa.string()), ("kind", pa.string())])))

    return (log_lines(spark, data_dir).select("file", F.explode(fields("line")).alias("f")).groupBy("f.field", "f.kind")
            .agg(F.count(F.lit(1)).alias("line_count"), F.min("file").alias("first_file"), F.max("file").alias("last_file")))
