"""Ordered per-key scans that stay balanced when one key holds a large share of
the rows.

A window partitioned by the key alone sends every row of a hot key (a shared
account, say) to one task. These operators first aggregate or window by
(key, time bucket), where the bucket bounds the rows per task, and then run
the per-key window over one summary row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(rows: DataFrame, key: str, ts: str, gap_ms: int, inclusive_gap: bool,
                 sums: dict[str, str] | None = None) -> DataFrame:
    """Sessions of each key's events in ``ts`` order, split at inactivity gaps.

    A new session starts at the key's first event and at each event whose ``ts``
    is more than ``gap_ms`` after the previous one (``inclusive_gap``: at least
    ``gap_ms``). Events with equal ``ts`` share a session.

    Events are first summarised per (key, bucket) for buckets ``gap_ms`` wide.
    Two events of one bucket are less than ``gap_ms`` apart, so a session never
    splits inside a bucket; only consecutive buckets need comparing, which is a
    window over at most one row per bucket. Returns key, ``start_ms``,
    ``end_ms``, ``events`` and one summed column per ``sums`` entry.
    """
    sums = sums or {}
    bucketed = rows.withColumn("_bucket", F.floor(F.col(ts) / F.lit(gap_ms)))
    per_bucket = (bucketed.groupBy(key, "_bucket")
                  .agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n"),
                       *[F.sum(src).alias(f"_s_{dst}") for src, dst in sums.items()]))
    w = Window.partitionBy(key).orderBy("_bucket")
    gap = F.col("_lo") - F.lag("_hi").over(w)
    starts = gap >= gap_ms if inclusive_gap else gap > gap_ms
    flagged = per_bucket.withColumn("_new", F.when(F.lag("_hi").over(w).isNull() | starts, 1).otherwise(0))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(key, "_sid")
            .agg(F.min("_lo").alias("start_ms"), F.max("_hi").alias("end_ms"),
                 F.sum("_n").alias("events"),
                 *[F.sum(f"_s_{dst}").alias(dst) for dst in sums.values()])
            .drop("_sid"))


def with_previous(rows: DataFrame, key: str, order: list[str], value: str, bucket: Column) -> DataFrame:
    """Add ``previous``, the ``value`` of the key's row before in ``order``; NULL for its first row.

    ``order[0]`` must be the time the ``bucket`` expression is computed from, so
    that bucket order agrees with row order. The previous row's value comes from a
    window per (key, bucket); the first row of a bucket takes the last value of
    the key's previous non-empty bucket from a per-key window over bucket summaries.
    """
    b = rows.withColumn("_b", bucket)
    inner = Window.partitionBy(key, "_b").orderBy(*order)
    b = b.withColumn("_prev", F.lag(value).over(inner)).withColumn("_rn", F.row_number().over(inner))
    summary = (b.groupBy(key, "_b").agg(F.max(F.struct(*order, F.col(value).alias("_v"))).alias("_last")))
    outer = Window.partitionBy(key).orderBy("_b")
    summary = summary.select(key, "_b", F.lag("_last._v").over(outer).alias("_prev_bucket"))
    return (b.join(summary, [key, "_b"])
            .withColumn("previous", F.when(F.col("_rn") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev")))
            .drop("_b", "_prev", "_rn", "_prev_bucket"))


def value_runs(rows: DataFrame, key: str, order: list[str], value: str, bucket: Column) -> DataFrame:
    """Maximal runs of equal ``value`` in each key's rows ordered by ``order``.

    ``order`` and ``bucket`` are those of ``with_previous``. Returns key, ``value``,
    ``from_ts`` (the run's first ``order[0]``) and ``to_ts`` (the next run's
    ``from_ts``, NULL for the last run).
    """
    t = order[0]
    changes = (with_previous(rows, key, order, value, bucket)
               .where(F.col("previous").isNull() | (F.col("previous") != F.col(value)))
               .select(key, value, *[c for c in order if c != value]))
    w = Window.partitionBy(key).orderBy(*order)
    return changes.select(key, value, F.col(t).alias("from_ts"), F.lead(t).over(w).alias("to_ts"))


def earlier_values(rows: DataFrame, key: str, ts: str, values: list[str], bucket_ms: int = 3_600_000) -> DataFrame:
    """What each of ``values`` was before every moment at which a key has a row.

    Returns one row per key and ``ts``, each value being that of the key's latest
    row with a smaller ``ts`` and a value there; of several such rows of one
    moment, the smallest. Each value is found on its own; it is null if there was none.

    Moments first look back within a bucket of time, then at the last values of
    the key's earlier buckets.
    """
    moments = (rows.groupBy(key, ts).agg(*[F.min(v).alias(v) for v in values])
               .withColumn("_b", F.floor(F.col(ts) / F.lit(bucket_ms))))
    before = Window.partitionBy(key, "_b").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    last = [F.max(F.when(F.col(v).isNotNull(), F.struct(ts, v)))[v].alias(f"_last_{v}") for v in values]
    buckets = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ended = (moments.groupBy(key, "_b").agg(*last)
             .select(key, "_b", *[F.last(f"_last_{v}", ignorenulls=True).over(buckets).alias(f"_old_{v}") for v in values]))
    return (moments.select(key, ts, "_b", *[F.last(v, ignorenulls=True).over(before).alias(v) for v in values])
            .join(ended, [key, "_b"])
            .select(key, ts, *[F.coalesce(v, f"_old_{v}").alias(v) for v in values]))
