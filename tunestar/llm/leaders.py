"""Groups of similar items that are compared in bounded blocks.

Items that share a hash bucket may be similar. Comparing every pair of a bucket
in every bucket would repeat work and explode on large groups of copies. Here
the smallest item of each bucket leads it, items gather once under each of
their leaders, and each gathering is compared in memory, block by block.

Items whose codes are far from their leader's leave it. Those of one bucket are
then grouped among themselves by their codes, together with items that stayed
but may be near to one that left. So any two items that share a bucket meet
under some leader, unless their own codes are too far apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.columns import saved, small

# Members of one gathering that are compared in one block. Larger gatherings
# are cut into blocks, and every pair of blocks is compared in a task of its own.
BLOCK = 2048
# Gatherings above one block up to which their sizes are broadcast; more are joined by shuffling.
BROADCAST_ROWS = 500_000


def cells(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """Assign the members of each leader to cells that bound what is compared at once.

    ``members`` has ``leader`` and ``id`` (distinct pairs). Adds ``low`` and
    ``high``, the pair of blocks of a cell, and ``part``, the member's own block.
    """
    sizes = (members.groupBy("leader").agg(F.count("*").alias("n")).where(F.col("n") > block)
             .select("leader", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    # members of a large gathering stay spread over all tasks
    placed = (members.join(small(saved(sizes), BROADCAST_ROWS), "leader", "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    return (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("blocks", "other"))


def in_cells(rows: DataFrame) -> DataFrame:
    """Rows with all of a cell's rows next to each other in one partition."""
    keys = ["leader", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "id")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold one complete cell each, from batches sorted by cell."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = np.stack([table[k].to_numpy() for k in ("leader", "low", "high")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
        for start, stop in zip(edges[:-1], edges[1:]):
            key = tuple(keys[:, start])
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, stop - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def _matrix(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Codes of equal length as rows of bytes."""
    return np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(len(codes), -1)


def _near_groups(codes: np.ndarray, apart: Callable[[np.ndarray, np.ndarray], np.ndarray], near: float) -> np.ndarray:
    """First row of the group of each code; groups are joined by steps of at most ``near``."""
    group = np.full(len(codes), -1)
    for k in range(len(codes)):
        if group[k] < 0:
            group[k], front = k, [k]
            while front:
                free = np.flatnonzero(group < 0)
                met = free[apart(codes[free], codes[front.pop()]) <= near]
                group[met] = k
                front += met.tolist()
    return group


def gatherings(coded: DataFrame, key: Callable[[Column], Column], count: int,
               apart: Callable[[np.ndarray, np.ndarray], np.ndarray], near: float, far: float) -> DataFrame:
    """Items under the leaders they are compared with: distinct (leader, id), leaders left out.

    ``coded`` has ``id``, ``code`` and what ``key`` needs to make the item's k-th
    of ``count`` keys, a long. ``apart`` gives the distances of rows of codes, a
    metric. Items whose codes are at most ``near`` apart and that share a key meet
    under a leader. Codes up to ``far``, at least ``near``, from their leader's stay with it.
    """

    @F.arrow_udf("double")
    def distance(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(apart(_matrix(a), _matrix(b)) if len(a) else [], pa.float64())

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            ids, first = cell["id"].to_numpy(), _near_groups(_matrix(cell["code"]), apart, near)
            joined = np.flatnonzero(first != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[first[joined]]), pa.array(ids[joined])], ["leader", "id"])

    keys = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), key)
    keyed = coded.select("id", F.explode(keys).alias("key"))
    led = (keyed.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n"))
           .where("n > 1").drop("n"))
    met = keyed.join(led, "key").where("id <> leader").groupBy("leader", "id").agg(F.collect_set("key").alias("keys"))
    codes = coded.select("id", "code")
    judged = (met.join(codes, "id")
              .join(codes.select(F.col("id").alias("leader"), F.col("code").alias("code2")), "leader")
              .select("leader", "id", "keys", distance("code", "code2").alias("distance")))
    # what is near to an item beyond ``far`` is itself beyond ``far - near``
    judged = saved(judged.withColumn("keys", F.when(F.col("distance") > far - near - 1e-9, F.col("keys"))))
    left = judged.select("id", F.explode("keys").alias("leader"), (F.col("distance") > far).alias("away"))
    still = (left.groupBy("leader").agg(F.count("*").alias("n"), F.max("away").alias("away"))
             .where("n > 1 and away").select("leader"))
    again = saved(left.join(still, "leader").select("leader", "id"))
    regrouped = in_cells(cells(again).join(codes, "id")).mapInArrow(regroup, "leader long, id long")
    return judged.where(F.col("distance") <= far).select("leader", "id").union(regrouped).distinct()
