"""Mixing sources to target weights by weighted sampling without replacement.

Each document gets an exponential key divided by its quality, so that good
documents tend to come first within their source. A source whose target is
above its size is taken whole as often as it fits, then in part: documents in
order of their keys until the rest of the budget is used. No source is sorted
as a whole. Sums over fixed ranges of the key find the range in which the
budget ends, and only that range is put in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.columns import col, free_name, saved, small

WORD = r"[^\x20\x09-\x0D]+"

# A range of the key holds about one in so many of a source's documents at most,
# and no more than that are sorted.
RANGES = 4096
# Sources up to which their targets are broadcast; more are joined by shuffling.
BROADCAST_ROWS = 100_000
ADDED = ("size", "source_size", "target", "copies", "taken")


def word_count(text: Column) -> Column:
    """Words of a text separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_text_quality(text: Column) -> Column:
    """Quality of a text from 0 to 1: near 1 for prose, lower the more symbols it has per word."""
    words = word_count(text)
    return words / F.greatest(words + F.regexp_count(text, F.lit(r"[#$%&*<>\[\]{}|~^\\]")), F.lit(1))


def targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Split the total size of all sources by weight.

    ``sources`` has ``source``, ``source_size`` and ``weight``. No target exceeds
    ``most`` times its source; what is above is shared again by weight until none
    is. Sources fill up in order of size per weight, so running sums settle it in
    one pass over the (few) sources.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cap = F.col("source_size") * most
    filled = (sources.withColumn("total", F.sum("source_size").over(everything))
              .withColumn("left", F.col("total") - F.coalesce(F.sum(cap).over(before), F.lit(0)))
              .withColumn("full", F.col("left") * F.col("weight") >= cap * F.sum("weight").over(after)))
    open_size = F.first("total").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), cap)).over(everything), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return filled.select("source", "source_size", F.when(F.col("full"), cap.cast("double"))
                         .otherwise(open_size * F.col("weight") / open_weight).alias("target"))


def _range(key: Column) -> Column:
    """The range that a key is in.

    Ranges have equal widths in the key's logarithm. There, the density of
    exponential keys is at most 1/e, and dividing by a quality only shifts it. So
    the share of a range is bounded for any mix of qualities.
    """
    return F.floor(F.ln(key) * (RANGES / math.e))


def mix_sources(docs: DataFrame, weight: Column, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", quality: Column | None = None, most: int = 3,
                seed: int = 0) -> DataFrame:
    """Choose how often each document is taken, so that sources meet their weights.

    ``weight`` is an expression over ``source`` and ``place``, the source's place
    by name from 0, null last; it must be above 0. ``quality`` (default 1) is an
    expression over ``docs``; null or 0 comes last. Adds ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (words taken, repeats
    counted) in place of columns of those names. Each source's taken words end at
    the document at which its target is reached. The choice depends on ids and
    ``seed`` only, so reruns agree; rows of equal id are taken or left together.
    """
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    own, cut = free_name(docs, "_own"), free_name(docs, "_cut")
    chance = (F.pmod(F.xxhash64(F.lit(seed), col(id_col)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    good = F.greatest(F.coalesce(quality if quality is not None else F.lit(1.0), F.lit(0.0)), F.lit(1e-6))
    keyed = docs.select(*[col(c) for c in kept], F.struct(
        word_count(col(text_col)).alias("size"), (-F.ln(chance) / good).alias("key"), col(source_col).alias("source")).alias(own))
    rows = saved(keyed.select(f"{own}.source", f"{own}.size", f"{own}.key").withColumn("part", _range(F.col("key"))))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("size"))
    sources = (parts.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", weight.cast("double")))
    aims = saved(targets(sources, most)
                 .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                             .otherwise(0).cast("int"))
                 .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size")))
    along = Window.partitionBy("source").orderBy("part")
    same = lambda other: F.col("source").eqNullSafe(F.col(other))
    ends = saved(parts.withColumn("upto", F.sum("size").over(along))
            .join(small(aims.select(F.col("source").alias("s"), "rest"), BROADCAST_ROWS), same("s"))
            .where("upto > rest").groupBy("source")
            .agg(F.min_by(F.struct("part", (F.col("upto") - F.col("size")).alias("before"), "rest"), "part").alias("end"))
            .select(F.col("source").alias("s"), "end.*"))
    inner = (rows.join(small(ends, BROADCAST_ROWS).withColumnRenamed("part", "p"), same("s") & (F.col("part") == F.col("p")))
             .groupBy("source", "before", "rest", "key").agg(F.sum("size").alias("size"))
             .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key")))
             .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
             .groupBy("source").agg(F.max("key").alias("last_key")))
    cuts = (aims.join(ends, same("s"), "left").drop("s").drop(ends["rest"])
            .join(inner.withColumnRenamed("source", "s"), same("s"), "left")
            .select(F.struct("source", "source_size", "target", "rounds", "part", "last_key").alias(cut)))
    mine, its = (lambda name: F.col(f"{own}.{name}")), (lambda name: F.col(f"{cut}.{name}"))
    within = _range(mine("key"))
    chosen = F.coalesce((within < its("part")) | ((within == its("part")) & (mine("key") <= its("last_key"))), F.lit(False))
    copies = its("rounds") + chosen.cast("int")
    return (keyed.join(small(saved(cuts), BROADCAST_ROWS), mine("source").eqNullSafe(its("source")))
            .select(*[col(c) for c in kept], mine("size").alias("size"), its("source_size").alias("source_size"),
                    its("target").alias("target"), copies.alias("copies"), (copies * mine("size")).alias("taken")))
