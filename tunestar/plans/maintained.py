"""Results that are stored and kept current while deliveries come in and listeners are erased."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.warehouse import Warehouse
from tunestar.plans.common import is_play
from tunestar.plans.deliveries import EVENTS, SONGS, current_catalog
from tunestar.plans.staging import stage_events, stage_songs
from tunestar.session import checkpoint_root
from tunestar.sources.tables import log_deliveries, song_deliveries
from tunestar.specs import TableSpec

ERASED_LISTENER = 77

# Plays that each change, a delivery or an erasure, added per title. A row without
# a song, written together with the others, says that the change is complete.
PLAY_CHANGES = TableSpec(name="title_play_changes", ddl="change string, song string, plays bigint")
SONG_PLAYS = TableSpec(name="song_plays", ddl="song_id string, title string, artist_id string, plays bigint")

VERSION = ["title", "artist_id", "year", "duration"]
SONG_VERSIONS = TableSpec(name="song_versions", ddl=(
    "song_id string, valid_from date, valid_to date, title string, artist_id string, year int, duration double"))
SONG_LOADS = TableSpec(name="song_version_loads", ddl="delivered_on date")


def _days(*tables: DataFrame) -> list[dt.date]:
    """Every day of delivery, in order."""
    days = {r["delivered_on"] for t in tables for r in t.select("delivered_on").distinct().collect()}
    return sorted(days)


def _stage(wh: Warehouse, rows: DataFrame, day: dt.date, spec: TableSpec, load) -> DataFrame:
    """One day's staged rows, loaded if they are not there yet."""
    wh.create_table(spec)
    of_day = F.col("delivered_on") == F.lit(day)
    if wh.table(spec).where(of_day).isEmpty():
        load(wh, rows.where(of_day), spec)
    return wh.table(spec).where(of_day)


def _known(wh: Warehouse, change: str) -> bool:
    return not wh.table(PLAY_CHANGES).where((F.col("change") == change) & F.col("song").isNull()).isEmpty()


def _record(wh: Warehouse, change: str, plays: DataFrame, sign: int) -> None:
    """Note how many plays of each title the change adds or takes away, in one write."""
    counted = (plays.where(is_play() & F.col("song").isNotNull()).groupBy("song")
               .agg((F.count(F.lit(1)) * sign).alias("plays")))
    done = wh.spark.range(1).select(F.lit(None).cast("string").alias("song"), F.lit(0).alias("plays"))
    wh.append(counted.union(done).withColumn("change", F.lit(change)), PLAY_CHANGES)


def refresh_song_plays(wh: Warehouse) -> None:
    """Bring the stored counts in line with the changes so far and the current catalog."""
    plays = wh.table(PLAY_CHANGES).where("song is not null").groupBy("song").agg(F.sum("plays").alias("plays")).where("plays > 0")
    songs = current_catalog(wh.table(SONGS)).where("song_id is not null")
    wh.overwrite(songs.join(plays, songs["title"] == plays["song"]), SONG_PLAYS)


def add_delivery(wh: Warehouse, lines: DataFrame, docs: DataFrame, day: dt.date) -> None:
    """Stage one day's delivery and bring the stored play counts up to date.

    Only the day's own lines are counted. A repeated delivery changes nothing, and
    one that stopped midway goes on. Plays of erased listeners are not counted.
    """
    for spec in (PLAY_CHANGES, SONG_PLAYS):
        wh.create_table(spec)
    change = f"delivery {day}"
    if _known(wh, change):
        return
    events = _stage(wh, lines, day, EVENTS, stage_events)
    _stage(wh, docs, day, SONGS, stage_songs)
    erased = (wh.table(PLAY_CHANGES).where("song is null and change like 'erasure %'")
              .select(F.substring_index("change", " ", -1).cast("int").alias("userId")))
    _record(wh, change, events.join(erased, "userId", "left_anti"), 1)
    refresh_song_plays(wh)


def erase_listener(wh: Warehouse, user_id: int) -> None:
    """Take a listener's plays out of the stored counts, then the listener's rows out of the staged events.

    A repeated erasure changes nothing.
    """
    own = F.col("userId").eqNullSafe(F.lit(user_id))
    if not _known(wh, f"erasure {user_id}"):
        _record(wh, f"erasure {user_id}", wh.table(EVENTS).where(own), -1)
    if not wh.table(EVENTS).where(own).isEmpty():
        checkpoint_root(wh.spark)
        # the rows keep their ids
        wh.overwrite(wh.table(EVENTS).where(~own).checkpoint(), replace(EVENTS, identity=None))
    refresh_song_plays(wh)


def top_songs_maintained(spark: SparkSession, data_dir: str, erased: int = ERASED_LISTENER,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Plays per song of the current catalog, kept in a table through every delivery and one erasure."""
    wh = warehouse or Warehouse.fresh(spark, "top_songs_maintained")
    lines, docs = log_deliveries(spark, data_dir), song_deliveries(spark, data_dir)
    for day in _days(lines, docs):
        add_delivery(wh, lines, docs, day)
    for spec in (EVENTS, SONGS, PLAY_CHANGES, SONG_PLAYS):
        wh.create_table(spec)
    erase_listener(wh, erased)
    return wh.table(SONG_PLAYS)


def add_song_versions(wh: Warehouse, docs: DataFrame, day: dt.date) -> None:
    """Compare one day's song records with those that held before, and store what began and what ended.

    Of several documents of a song, the one with the greatest path counts. Days must
    come in order; a repeated one changes nothing.
    """
    for spec in (SONG_VERSIONS, SONG_LOADS):
        wh.create_table(spec)
    if not wh.table(SONG_LOADS).where(F.col("delivered_on") >= F.lit(day)).isEmpty():
        return
    staged = _stage(wh, docs, day, SONGS, stage_songs).where("song_id is not null")
    new = staged.groupBy("song_id").agg(F.max_by(F.struct(*VERSION), "path").alias("new"))
    stored = wh.table(SONG_VERSIONS)
    held = stored.where("valid_to is null").select("song_id", "valid_from", F.struct(*VERSION).alias("old"))
    both = held.join(new, "song_id", "full").withColumn("same", F.col("old").eqNullSafe(F.col("new")))
    version = lambda record, since, until: F.struct(F.col("song_id"), since.alias("valid_from"), until.alias("valid_to"), f"{record}.*")
    today, open_ = F.lit(day), F.lit(None).cast("date")
    kept = F.when(F.col("old").isNotNull(), version("old", F.col("valid_from"), F.when(~F.col("same"), today)))
    begun = F.when(F.col("new").isNotNull() & ~F.col("same"), version("new", today, open_))
    now = both.select(F.explode(F.array_compact(F.array(kept, begun))).alias("v")).select("v.*")
    checkpoint_root(wh.spark)
    wh.overwrite(stored.where("valid_to is not null").unionByName(now).checkpoint(), SONG_VERSIONS)
    wh.append(wh.spark.range(1).select(today.alias("delivered_on")), SONG_LOADS)


def song_history(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every version of every song's record, with the deliveries between which it held."""
    wh = warehouse or Warehouse.fresh(spark, "song_history")
    docs = song_deliveries(spark, data_dir)
    wh.create_table(SONG_VERSIONS)
    for day in _days(docs):
        add_song_versions(wh, docs, day)
    return wh.table(SONG_VERSIONS).select("song_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *VERSION)
