"""What plays are worth and who listens together: payouts, skipped songs, shared accounts, listeners who meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.numbers import listener_id
from tunestar.functions.times import epoch_ms_to_time
from tunestar.operators.cleaning import blanks_to_null
from tunestar.operators.intervals import overlapping_pairs
from tunestar.operators.keys import with_dense_ids
from tunestar.plans.common import is_play, listener_rows, raw_events


def _distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with a time, blank text as NULL, events that were sent twice once."""
    plays = raw_events(spark, data_dir).where(is_play() & F.col("ts").isNotNull())
    return blanks_to_null(plays).distinct()


def artist_payouts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paying listener's monthly fee of 1, split among the artists of that listener's plays."""
    plays = (_distinct_plays(spark, data_dir).where(F.col("level") == "paid")
             .withColumn("uid", listener_id(F.col("userId"))).where(F.col("uid").isNotNull())
             .withColumn("month", F.date_format(epoch_ms_to_time("ts"), "yyyy-MM")))
    counted = plays.groupBy("month", "uid", "artist").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("month", "uid"))
    return (counted.withColumn("part", F.col("n") / total).groupBy("month", "artist")
            .agg(F.sum("part").alias("payout"), F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners")))


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the next play of a session starts before a song is over."""
    later = Window.partitionBy("sessionId").orderBy("ts").rangeBetween(1, Window.unboundedFollowing)
    plays = _distinct_plays(spark, data_dir).select("sessionId", "ts", "song", "artist", "length")
    judged = (plays.withColumn("next", F.min("ts").over(later))
              .where("next is not null and song is not null and length is not null"))
    skipped = F.count(F.when((F.col("next") - F.col("ts")) / 1000.0 < F.col("length"), 1))
    return (judged.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("judged_plays"), skipped.alias("skipped_plays"))
            .withColumn("skip_rate", F.col("skipped_plays") / F.col("judged_plays")))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with sessions that run at the same time: how many at most, when first, and for how long.

    Sessions become their first and last moments, and running sums over these
    count the sessions that are open.
    """
    sessions = (listener_rows(spark, data_dir).groupBy("uid", "sessionId")
                .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    edge = lambda at, opens: F.struct(F.col(at).alias("at"), F.lit(opens).alias("opens"), F.lit(1 - opens).alias("closes"))
    edges = (sessions.select("uid", F.explode(F.array(edge("first", 1), edge("last", 0))).alias("e"))
             .groupBy("uid", F.col("e.at").alias("at"))
             .agg(F.sum("e.opens").alias("opens"), F.sum("e.closes").alias("closes")))
    order = Window.partitionBy("uid").orderBy("at")
    running = (edges.withColumn("after", F.sum(F.col("opens") - F.col("closes")).over(order))
               .withColumn("during", F.col("after") + F.col("closes"))
               .withColumn("shared", F.when(F.col("after") >= 2, F.lead("at").over(order) - F.col("at")).otherwise(0)))
    return (running.groupBy("uid")
            .agg(F.sum("opens").alias("sessions"), F.max("during").alias("peak_sessions"),
                 F.min(F.struct((-F.col("during")).alias("n"), "at")).alias("peak"), F.sum("shared").alias("shared_ms"))
            .where("peak_sessions >= 2")
            .select(F.col("uid").alias("user_id"), "sessions", "peak_sessions",
                    epoch_ms_to_time("peak.at").alias("peak_at"), "shared_ms"))


def listening_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listeners who hear the same song at the same time: how often, how many songs, and when first.

    Songs are numbered, so that their plays are compared by number and not by text.
    """
    heard = (listener_rows(spark, data_dir).where(is_play() & (F.col("length") > 0) & ~F.isnan("length")
                                                  & F.col("song").isNotNull() & F.col("artist").isNotNull())
             .select("uid", "ts", "song", "artist", (F.col("length") * 1000).alias("ms")))
    songs = with_dense_ids(heard.select("song", "artist").distinct(), "song_no")
    # Distributed by song, plays are made distinct and numbered without moving again.
    plays = (heard.repartition("song", "artist").distinct().join(songs, ["song", "artist"])
             .select("song_no", "uid", "ts", "ms").checkpoint(eager=True))
    met = overlapping_pairs(plays, ["song_no"], "uid", "ts", "ms")
    by_song = (met.groupBy("uid_a", "uid_b", "song_no")
               .agg(F.count(F.lit(1)).alias("meetings"), F.min("from_ms").alias("first")))
    return (by_song.groupBy("uid_a", "uid_b")
            .agg(F.sum("meetings").alias("meetings"), F.count(F.lit(1)).alias("songs"), F.min("first").alias("first"))
            .select(F.col("uid_a").alias("user_a"), F.col("uid_b").alias("user_b"), "meetings", "songs",
                    epoch_ms_to_time("first").alias("first_at")))
