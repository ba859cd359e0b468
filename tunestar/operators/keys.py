"""Surrogate keys that are unique across a table's appends.

Ids come from the position of a row in its task plus the partition index, so no
row passes through a single task and no extra pass over the data is needed.
Ids are unique and increase from one append to the next; gaps are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_surrogate_key(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Add a unique non-negative bigint id column ``name``, all ids >= ``start``.

    Place it after the last shuffle before a write: a retried task then assigns
    ids from the same range, so one job never produces a duplicate.
    """
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(int(start)))


def next_key(table: DataFrame, name: str) -> int:
    """Smallest id above every id already in ``table`` (0 for an empty table)."""
    row = table.agg(F.max(name).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def with_dense_ids(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: ids 0..n-1 without gaps, assigned without a single task.

    Rows are checkpointed with their partition and position, per-partition
    counts give each partition's first id (a table with one row per
    partition), and every row adds its position within the partition.
    """
    from tunestar.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    placed = (df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    from pyspark.sql import Window
    # One row per partition: the running total gives each partition's offset.
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_first", "_offset"))
