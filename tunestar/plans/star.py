"""The star schema: the song-play fact and the users, song, artist and time
dimensions, built from staged events and catalog records.

Transforms take cleaned DataFrames (see ``operators.cleaning``) and return the
rows to append; job functions read the input tables, append to a warehouse and
return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.times import calendar_columns, epoch_ms_to_second
from tunestar.operators.cleaning import clean_catalog, clean_events, whole_degrees
from tunestar.operators.warehouse import Warehouse
from tunestar.sources.tables import activity_log, song_catalog
from tunestar.specs import ARTIST, SONG, SONGPLAY, TIME, USERS

PLAY_PAGE = "NextSong"

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]


def plays(events: DataFrame) -> DataFrame:
    """Events that are song plays: page exactly 'NextSong' (NULL pages dropped)."""
    return events.where(F.col("page") == PLAY_PAGE)


def join_on_title(play_rows: DataFrame, songs: DataFrame) -> DataFrame:
    """Many-to-many inner equi-join of plays (``song``) with catalog records
    (``title``); NULL titles never match."""
    return play_rows.join(songs.withColumnRenamed("title", "song"), "song")


def songplay_rows(events: DataFrame, songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per pair of a play and a catalog record with an equal title.

    The join is a many-to-many equi-join on the title alone, compared in binary:
    repeated rows on either side multiply and NULL titles never match. Catalyst
    pushes the page filter into the scan and adds IS NOT NULL on both keys;
    adaptive execution picks broadcast or sort-merge from runtime sizes and
    splits skewed (hit) titles. ``keep`` names further
    columns of either side to carry along.
    """
    p = plays(events).select(
        epoch_ms_to_second("ts").alias("start_time"),
        F.col("userId").alias("user_id"), "level", "sessionId", "location", "userAgent",
        F.col("song"), *[c for c in keep if c in events.columns and c != "song"])
    s = songs.select("title", "song_id", "artist_id", *[c for c in keep if c in songs.columns])
    return join_on_title(p, s).select(
        "start_time", "user_id", "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), *keep)


def songplay_count(events: DataFrame, songs: DataFrame) -> int:
    """How many rows ``songplay_rows`` gives, from the plays and the records of each title."""
    played = plays(events).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))
    records = songs.groupBy(F.col("title").alias("song")).agg(F.count(F.lit(1)).alias("records"))
    return played.join(records, "song").agg(F.sum(F.col("plays") * F.col("records"))).first()[0] or 0


def append_songplays(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Append the fact rows of the events' plays."""
    wh.append(songplay_rows(events, songs), SONGPLAY, songplay_count(events, songs))


def users_rows(events: DataFrame) -> DataFrame:
    """One users row per event of any page, with no deduplication."""
    return events.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level")


def song_rows(songs: DataFrame) -> DataFrame:
    """One song row per catalog record."""
    return songs.select("song_id", "title", "artist_id", "year", "duration")


def artist_rows(songs: DataFrame) -> DataFrame:
    """One artist row per catalog record; coordinates in whole degrees."""
    return songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        whole_degrees("artist_latitude").cast("double").alias("latitude"),
        whole_degrees("artist_longitude").cast("double").alias("longitude"))


def time_rows(events: DataFrame, weekday: str = "day_of_month", with_week_year: bool = False) -> DataFrame:
    """One row per distinct event second with its calendar fields.

    The second is computed once and deduplicated before the calendar fields
    are derived, so the shuffle key is one timestamp column. Partial
    aggregation on the map side keeps the shuffle to distinct seconds.
    """
    seconds = distinct_start_times(events)
    cols = [F.col("start_time"), *calendar_columns("start_time", weekday)]
    if with_week_year:
        cols.append(_iso_week_year(F.col("start_time")).alias("week_year"))
    return seconds.select(cols)


def distinct_start_times(events: DataFrame) -> DataFrame:
    """Distinct event seconds (``ts div 1000`` after the epoch) as ``start_time``."""
    return events.select(epoch_ms_to_second("ts").alias("start_time")).distinct()


def _iso_week_year(t):
    # The ISO week-numbering year is the calendar year of the week's Thursday.
    thursday = F.date_add(F.to_date(t), 4 - ((F.dayofweek(t) + 5) % 7 + 1))
    return F.year(thursday).cast("int")


# -- jobs ------------------------------------------------------------------------------

def _events(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    return clean_events(activity_log(spark, data_dir), strict=strict)


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_catalog(song_catalog(spark, data_dir))


def build_songplay(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the song-play fact built from the activity log and the catalog."""
    wh = warehouse or Warehouse.fresh(spark, "build_songplay")
    append_songplays(wh, _events(spark, data_dir), _songs(spark, data_dir))
    return wh.table(SONGPLAY)


def build_users(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append one users row per logged event."""
    wh = warehouse or Warehouse.fresh(spark, "build_users")
    wh.append(users_rows(_events(spark, data_dir)), USERS)
    return wh.table(USERS)


def build_song(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append one song row per catalog record."""
    wh = warehouse or Warehouse.fresh(spark, "build_song")
    wh.append(song_rows(_songs(spark, data_dir)), SONG)
    return wh.table(SONG)


def build_artist(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append one artist row per catalog record."""
    wh = warehouse or Warehouse.fresh(spark, "build_artist")
    wh.append(artist_rows(_songs(spark, data_dir)), ARTIST)
    return wh.table(ARTIST)


def build_time(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append one time row per distinct event second."""
    wh = warehouse or Warehouse.fresh(spark, "build_time")
    wh.append(time_rows(_events(spark, data_dir, strict=False)), TIME)
    return wh.table(TIME)


def time_dim_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension with the true day of week (Sunday 0) and the ISO week year.

    Rows with a NULL ts are skipped instead of failing.
    """
    events = _events(spark, data_dir, strict=False).where(F.col("ts").isNotNull())
    return time_rows(events, weekday="sunday_zero", with_week_year=True)


def time_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension over plays only, so every row is used by some fact row."""
    events = plays(_events(spark, data_dir, strict=False)).where(F.col("ts").isNotNull())
    return time_rows(events)
