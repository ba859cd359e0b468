"""Nearest neighbours by randomly rotated one-bit codes with error bounds.

Each vector is turned by one random rotation and keeps the sign of every
coordinate, its length, and how well the signs point its way. From these the
inner product with a query is estimated, with a bound on the error. Only
vectors whose upper bound reaches the k-th best lower bound are compared by
their original values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.columns import col, saved
from tunestar.llm.near_vectors import matrix, usable

# Rows whose codes and vectors a task holds at once, and queries compared with them at once.
BLOCK = 8192
QUERIES = 256
# Standard errors of the estimate that its bound allows for.
BOUND = 3.0


@cache
def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random rotation."""
    turn, upper = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return turn * np.sign(np.diag(upper))


class Codes:
    """One-bit codes of some vectors, with their correction scalars."""

    def __init__(self, rows: np.ndarray, turn: np.ndarray):
        size = rows.shape[1]
        turned = rows @ turn
        self.length = np.linalg.norm(turned, axis=1)
        self.bits = np.packbits(turned > 0, axis=1)
        self.size = size
        # cosine between a vector and its signs
        self.aim = np.abs(turned).sum(axis=1) / (self.length * math.sqrt(size))

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of turned queries with all vectors, and the bound on each error."""
        signs = np.unpackbits(self.bits, axis=1, count=self.size).astype(np.float32) * 2 - 1
        scale = self.length / (self.aim * math.sqrt(self.size))
        spread = self.length * np.sqrt(np.maximum(1 - self.aim ** 2, 0)) / self.aim / math.sqrt(max(self.size - 1, 1))
        lengths = np.linalg.norm(queries, axis=1)
        return (queries.astype(np.float32) @ signs.T) * scale, BOUND * lengths[:, None] * spread + 1e-5 * lengths[:, None] * self.length


def _nearest(ids: np.ndarray, rows: np.ndarray, codes: Codes, turn: np.ndarray,
             query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's nearest rows: query id, row ids and exact inner products, nearest first."""
    guess, bound = codes.estimate(queries @ turn)
    own = query_ids[:, None] == ids
    low = np.where(own, -np.inf, guess - bound)
    reach = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    for q, near in enumerate((guess + bound >= reach[:, None]) & ~own):
        at = np.flatnonzero(near)
        exact = (rows[at] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[at], -exact))[:k]
        yield int(query_ids[q]), ids[at][best], exact[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", block: int = BLOCK) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both tables have ``id_col`` and ``vector_col``; a query never finds rows of its
    own id. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the exact
    inner product in double precision; ties go to the smaller id. Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do rows
    without an id. A query is compared with vectors of its own length only.
    """
    pick = lambda frame: (frame.select(col(id_col).cast("long").alias("id"), col(vector_col).cast("array<double>").alias("vector"))
                          .where(usable(F.col("vector")) & F.col("id").isNotNull()))
    rows, asked = pick(vectors), pick(queries)
    blocks = max(1, math.ceil(rows.count() / block))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at, codes = [], None, None
        for batch in batches:
            places = np.stack([batch[c].to_numpy() for c in ("block", "length", "asks")])
            cuts = np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1
            for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
                if first == last:
                    continue
                part = batch.slice(first, last - first)
                where, asks = (part["block"][0].as_py(), part["length"][0].as_py()), part["asks"][0].as_py()
                turn = rotation(where[1])
                if where != at:
                    held, at, codes = [], where, None
                if not asks:
                    held.append((part["id"].to_numpy(), matrix(part["vector"])))
                    continue
                if not held:
                    continue
                if codes is None:
                    ids, values = (np.concatenate(x) for x in zip(*held))
                    codes = Codes(values, turn)
                for k0 in range(0, part.num_rows, QUERIES):
                    some = part.slice(k0, QUERIES)
                    found = list(_nearest(ids, values, codes, turn, some["id"].to_numpy(), matrix(some["vector"]), k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                         pa.array(np.concatenate([i for _, i, _ in found])),
                         pa.array(np.concatenate([s for _, _, s in found]))], ["query_id", "id", "score"])

    stored = rows.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(0))
    sent = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(1))
    found = (stored.unionByName(sent).withColumn("length", F.size("vector"))
             .repartition(blocks, "block").sortWithinPartitions("block", "length", "asks")
             .mapInArrow(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (saved(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
