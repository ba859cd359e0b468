"""Releasing the activity log without names or listener ids, and counts that give no listener away."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import int_digits
from tunestar.functions.text import blank_to_null, is_blank
from tunestar.plans.common import listener_rows, raw_events

# Session setting with the secret of the noise in published counts.
NOISE_SECRET = "spark.tunestar.noiseSecret"
# Noisy counts below this are not published.
LEAST_PUBLISHED = 15


def keyed_hash(secret: str, text: Column) -> Column:
    """HMAC-SHA-256 of the text under ``secret``, in hex. Null text gives null."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymize_activity(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Every activity row, with keys in place of the listener and session ids.

    Equal keys mean the same listener or session. The keys of two releases agree
    when both were given the same ``secret``; it should be long and random, since
    whoever guesses it can try all ids. Query plans and event logs show what is
    derived from it, so keep them private as well. Without a secret, a new random one is used
    and forgotten. Names and the registration time are left out.
    """
    if secret is None:
        secret = secrets.token_hex(32)
    elif not secret:
        raise ValueError("the secret is empty")
    number = int_digits("userId")
    listener = F.coalesce(F.concat(F.lit("listener number "), number),
                          F.concat(F.lit("listener text "), blank_to_null(F.col("userId"))))
    session = F.concat(F.lit("session "), F.col("sessionId").cast("string"))
    return (raw_events(spark, data_dir)
            .withColumn("listener_key", keyed_hash(secret, listener)).withColumn("session_key", keyed_hash(secret, session))
            .drop("firstName", "lastName", "registration", "userId", "sessionId"))


def _digest(rows: DataFrame, secret: str) -> DataFrame:
    """One row with a keyed digest of all rows, whatever their order."""
    row = keyed_hash(secret, F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}))
    part = lambda at: F.sum(F.conv(F.substring(row, at, 15), 16, 10).cast("decimal(38,0)")).cast("string")
    return rows.agg(F.concat_ws(",", part(1), part(16), part(31)).alias("digest"))


def laplace(key: Column) -> Column:
    """Noise of the Laplace distribution with mean 0 and scale 1, made from a hash in hex."""
    share = (F.conv(F.substring(key, 1, 13), 16, 10).cast("double") + 0.5) / 2.0 ** 52 - 0.5
    return -F.signum(share) * F.ln(1 - 2 * F.abs(share))


def private_location_counts(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Listeners per location and in all (null), with noise that hides whether any one of them is counted.

    A listener counts at one location, that of the latest event. The noise follows
    from the secret and the whole activity log, so running the job again shows
    nothing new, and any change to the log draws fresh noise. Without ``secret``,
    that of the session setting ``spark.tunestar.noiseSecret`` is used, which is
    set to a random one if it is missing.
    """
    if secret is None:
        secret = spark.conf.get(NOISE_SECRET, None) or secrets.token_hex(32)
        spark.conf.set(NOISE_SECRET, secret)
    elif not secret:
        raise ValueError("the secret is empty")
    placed = listener_rows(spark, data_dir).where(~is_blank("location")).select("uid", "ts", "location")
    moments = placed.groupBy("uid", "ts").agg(F.min("location").alias("location"))
    homes = moments.groupBy("uid").agg(F.max(F.struct("ts", "location"))["location"].alias("location"))
    counts = homes.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    every = counts.unionByName(counts.agg(F.lit(None).cast("string").alias("location"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
    # one digest for the whole log
    noisy = every.crossJoin(_digest(raw_events(spark, data_dir), secret))
    name = F.coalesce(F.concat(F.lit("place "), "location"), F.lit("all places"))
    noise = laplace(keyed_hash(secret, F.concat_ws(" ", "digest", name)))
    return (noisy.select("location", F.greatest(F.round(F.col("n") + noise), F.lit(0)).cast("bigint").alias("listeners"))
            .where(F.col("location").isNull() | (F.col("listeners") >= LEAST_PUBLISHED)))
