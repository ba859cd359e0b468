"""Joins of spans of time that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Width in ms of the narrowest slots.
SLOT = 60_000
# Spans as long as 2**LEVELS slots or longer share the widest slots.
LEVELS = 40


def overlapping_pairs(spans: DataFrame, keys: list[str], owner: str, start: str, length: str) -> DataFrame:
    """Pairs of spans of different owners that are equal in ``keys`` and share more than a moment.

    A span lasts ``length`` ms, above 0, from ``start``, whole ms. Returns ``keys``,
    ``owner_a`` and ``owner_b`` (the smaller first) and ``from_ms``, where both run;
    each pair of spans appears once.

    Two spans overlap where the later one starts. A span lies in one or two slots
    at least as wide as itself, and every start looks for spans in its slot of each
    width that spans of equal ``keys`` have. So the work grows with the pairs near
    each other in time, and a long span takes no more slots than a short one.
    """
    ratio = F.greatest(F.col(length) / SLOT, F.lit(1.0))
    levelled = spans.withColumn("_level", F.least(F.ceil(F.log2(ratio)), F.lit(LEVELS)).cast("int"))
    levels = levelled.select(*keys, "_level").distinct()
    width = F.pow(F.lit(2.0), F.col("_level")) * SLOT
    slot = F.floor(F.col(start) / width)
    slots = F.when(F.col(start) + F.col(length) > (slot + 1) * width, F.array(slot, slot + 1)).otherwise(F.array(slot))
    running = (levelled.withColumn("_slot", F.explode(slots))
               .select(*keys, "_level", "_slot", F.col(owner).alias("_a"), F.col(start).alias("_from"), F.col(length).alias("_length")))
    starting = (spans.select(*keys, owner, start).join(levels, keys).withColumn("_slot", slot)
                .select(*keys, "_level", "_slot", F.col(owner).alias("_b"), F.col(start).alias("_at")))
    wait = F.col("_at") - F.col("_from")
    met = (running.join(starting, [*keys, "_level", "_slot"])
           .where((F.col("_a") != F.col("_b")) & (wait < F.col("_length"))
                  & ((wait > 0) | ((wait == 0) & (F.col("_a") < F.col("_b"))))))
    return met.select(*keys, F.least("_a", "_b").alias(f"{owner}_a"), F.greatest("_a", "_b").alias(f"{owner}_b"),
                      F.col("_at").alias("from_ms"))
