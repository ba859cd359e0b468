"""Song catalog reports and deduplicated catalog dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.text import is_blank
from tunestar.plans.common import cleaned_catalog
from tunestar.sources.raw_json import OK, SONG_FIELD_TYPES, parse_records
from tunestar.sources.tables import song_catalog, song_deliveries

CATALOG_COLUMNS = ["song_id", "num_songs", "artist_id", "artist_latitude", "artist_longitude",
                   "artist_location", "artist_name", "title", "duration", "year"]


def catalog_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songs, artists and mean song length per release year."""
    records = song_catalog(spark, data_dir).distinct()
    counts = records.groupBy("year").agg(F.count_distinct("song_id").alias("songs"),
                                         F.count_distinct("artist_id").alias("artists"))
    pairs = (records.select("year", "song_id", "duration").where(F.col("duration").isNotNull()).distinct()
             .groupBy(F.col("year").alias("y")).agg(F.avg("duration").alias("avg_duration")))
    return (counts.join(pairs, counts["year"].eqNullSafe(pairs["y"]), "left")
            .select("year", "songs", "artists", "avg_duration"))


def catalog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song records added, changed or removed between the first and the last delivery.

    Of several documents for a song in one delivery, that with the greatest path
    counts. One document that cannot be read fails the job.
    """
    # Coordinates stay exact, unlike in the staging table.
    fields = [(name, "double" if kind.startswith("decimal") else kind) for name, kind in SONG_FIELD_TYPES]
    deliveries = song_deliveries(spark, data_dir)
    parsed = parse_records(deliveries, "body", fields)
    readable = F.when(F.col("_status") != OK, F.raise_error(F.lit("a song document cannot be read"))).otherwise(F.col("song_id"))
    others = sorted(name for name, _ in fields if name != "song_id")
    records = (parsed.withColumn("song_id", readable).where(F.col("song_id").isNotNull())
               .groupBy("delivered_on", "song_id").agg(F.max_by(F.struct(*others), "path").alias("r")))
    span = deliveries.agg(F.min("delivered_on").alias("first"), F.max("delivered_on").alias("last")).first()
    old = records.where(F.col("delivered_on") == F.lit(span["first"])).select("song_id", F.col("r").alias("old"))
    new = records.where(F.col("delivered_on") == F.lit(span["last"])).select("song_id", F.col("r").alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    fed = (old.join(new, "song_id", "full")
           .select("song_id", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                   .otherwise("changed").alias("change"),
                   F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
                   F.coalesce("new", "old").alias("r")))
    return (fed.where((F.col("change") != "changed") | (F.size("changed_fields") > 0))
            .select("song_id", "change", "changed_fields", *[F.col(f"r.{c}") for c, _ in fields if c != "song_id"]))


def catalog_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by two or more distinct songs, with the song ids sorted."""
    rows = song_catalog(spark, data_dir).where(F.col("title").isNotNull() & ~is_blank("title"))
    agg = rows.groupBy("title").agg(F.count_distinct("song_id").alias("songs"),
                                    F.count(F.lit(1)).alias("records"),
                                    F.sort_array(F.collect_set("song_id")).alias("song_ids"))
    return agg.where(F.col("songs") >= 2)


def check_catalog_song_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids that break the key: NULL, or held by two or more records."""
    rows = song_catalog(spark, data_dir)
    agg = rows.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct(*CATALOG_COLUMNS)).alias("distinct_versions"))
    return agg.where(F.col("song_id").isNull() | (F.col("records") >= 2))


def _most_common(records: DataFrame, key: str, cols: list[str], name: str) -> DataFrame:
    """Per key, the value of ``cols`` found on the most records; ties to the
    smallest value. Records with a NULL in ``cols`` are not counted."""
    present = records.where(F.col(key).isNotNull())
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    counted = present.groupBy(key, *cols).agg(F.count(F.lit(1)).alias("_n"))
    best = counted.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), *cols)).alias(name))
    return best


def artist_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One artist row per artist id: most common name and place, most common
    exact coordinates, and the number of distinct songs."""
    records = cleaned_catalog(spark, data_dir).distinct()
    artists = (records.where(F.col("artist_id").isNotNull())
               .groupBy("artist_id").agg(F.count_distinct("song_id").alias("songs")))
    names = _most_common(records, "artist_id", ["artist_name"], "_name")
    places = _most_common(records, "artist_id", ["artist_location"], "_place")
    coords = _most_common(records, "artist_id", ["artist_latitude", "artist_longitude"], "_xy")
    return (artists.join(names, "artist_id", "left").join(places, "artist_id", "left")
            .join(coords, "artist_id", "left")
            .select("artist_id", F.col("_name.artist_name").alias("name"),
                    F.col("_place.artist_location").alias("location"),
                    F.col("_xy.artist_latitude").cast("double").alias("latitude"),
                    F.col("_xy.artist_longitude").cast("double").alias("longitude"),
                    "songs"))


def artist_names(records: DataFrame) -> DataFrame:
    """artist_id and its most common name over distinct records."""
    best = _most_common(records.distinct(), "artist_id", ["artist_name"], "_name")
    return best.select("artist_id", F.col("_name.artist_name").alias("artist_name"))


def song_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One song row per distinct catalog record."""
    return (cleaned_catalog(spark, data_dir)
            .select("song_id", "title", "artist_id", "year", "duration").distinct())
