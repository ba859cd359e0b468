"""Inputs shared by the jobs: cleaned events, plays, listener ids, catalog titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import listener_id
from tunestar.functions.times import epoch_ms_to_time, utc_date
from tunestar.operators.cleaning import clean_catalog, clean_events
from tunestar.sources.tables import activity_log, song_catalog

PLAY_PAGE = "NextSong"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows exactly as sent."""
    return activity_log(spark, data_dir)


def with_listener(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``uid``, the listener id (integer value of userId, else NULL)."""
    return raw.withColumn("uid", listener_id(F.col("userId")))


def is_play(page_col: str = "page"):
    return F.col(page_col) == PLAY_PAGE


def listener_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a listener id and a non-null ts, plus ``uid``, ``t`` (the
    event time, millisecond precision, no zone) and ``day`` (its UTC date)."""
    rows = with_listener(raw_events(spark, data_dir))
    rows = rows.where(F.col("uid").isNotNull() & F.col("ts").isNotNull())
    return rows.withColumn("t", epoch_ms_to_time("ts")).withColumn("day", utc_date("ts"))


def cleaned_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Events cleaned as on load (blank text NULL, userId an int)."""
    return clean_events(raw_events(spark, data_dir), strict=strict)


def cleaned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records with blank text NULL."""
    return clean_catalog(song_catalog(spark, data_dir))


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """Distinct non-null titles of the catalog, as ``title``."""
    return catalog.select("title").where(F.col("title").isNotNull()).distinct()


def title_songs(catalog: DataFrame) -> DataFrame:
    """Distinct (title, song_id) pairs of the catalog, both non-null."""
    return (catalog.select("title", "song_id")
            .where(F.col("title").isNotNull() & F.col("song_id").isNotNull()).distinct())
