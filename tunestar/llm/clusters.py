"""Clusters around centroids of whole numbers, with distances bounded by simplex projection.

Some starting centroids serve as pivots. They span a simplex, and the distances
of a vector to them place it as the apex of one more simplex on that base: some
coordinates within the base and a height above it. Two vectors are at least as
far apart as their apexes, and at most as far as if their heights pointed in
opposite directions. Only centroids whose lower bound does not exceed the least
upper bound are compared by the vector's own numbers, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.columns import col, saved
from tunestar.llm.grid import on_grid

# Whole numbers must be smaller than this, so that squared distances stay exact.
LIMIT = 1 << 20
# Share of rounding errors that bounds allow for.
SLACK = 1e-7


class Simplex:
    """A simplex of pivots, and where vectors stand above it."""

    def __init__(self, candidates: np.ndarray, most: int):
        """Take up to ``most`` pivots that clearly stand out from the span of those before."""
        self.pivots = candidates[:1].astype(np.float64)
        self.base = np.zeros((0, 0))
        for row in candidates[1:].astype(np.float64):
            if len(self.pivots) == most:
                break
            apex = self.apexes(self.distances(row[None]))[0]
            if apex[-1] > 0.01 * np.linalg.norm(apex):
                size = len(self.base)
                self.base = np.block([[self.base, np.zeros((size, 1))], [apex[None]]])
                self.pivots = np.vstack([self.pivots, row])

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Squared distances to the pivots."""
        return np.stack([((rows - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates that follow from squared distances to the pivots; the last is the height."""
        first = distances[:, :1]
        inner = np.zeros((len(distances), 0))
        if len(self.base):
            sides = (first + (self.base ** 2).sum(axis=1) - distances[:, 1:]) / 2
            inner = np.linalg.solve(self.base, sides.T).T
        height = np.sqrt(np.maximum(first - (inner ** 2).sum(axis=1, keepdims=True), 0))
        return np.hstack([inner, height])


def _whole(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _nearest(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row and its squared distance; ties go to the smaller number."""
    flat = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(axis=2)
    height, top = apexes[:, None, -1], tops[None, :, -1]
    slack = SLACK * ((apexes ** 2).sum(axis=1)[:, None] + (tops ** 2).sum(axis=1) + 1)
    low, high = flat + (height - top) ** 2 - slack, flat + (height + top) ** 2 + slack
    row, centroid = np.nonzero(low <= high.min(axis=1, keepdims=True))
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = ((rows[row] - centroids[centroid]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(rows)), best]


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
            clusters: int = 16, rounds: int = 3, steps: int = 64, pivots: int = 8, seed: str = "1") -> DataFrame:
    """Assign vectors of ``size`` components to the nearest of ``clusters`` centroids.

    Components count in whole steps, rounded down. The starting centroids are the
    vectors whose SHA-256 of ``<seed>:<id>`` is smallest, in that order. Each round
    assigns all vectors, then moves every centroid that has any to their mean,
    rounded down; a last assignment follows. All sums and comparisons are exact.

    Returns ``id``, ``cluster``, ``distance`` (squared, in steps), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all, null beyond a
    long) and ``centroid``. Vectors that are null, of another length, or hold a
    component that is null, not finite or 2**20 steps or more from 0 are left out.
    Repeated rows count each time; a row without an id never starts a centroid.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(col(id_col).alias("id"), col(vector_col).alias("v")).where(F.size("v") == size)
            .select("id", on_grid(F.col("v"), steps, LIMIT).cast("array<int>").alias("x")).where("x is not null"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").orderBy(order, "id", "x").limit(clusters).collect()
    schema = f"id {dict(rows.dtypes)['id']}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([r["x"] for r in first], dtype=np.int64)
    simplex = Simplex(centroids, pivots)

    @F.arrow_udf("array<double>")
    def apex(x: pa.Array) -> pa.Array:
        found = simplex.apexes(simplex.distances(_whole(x).astype(np.float64))) if len(x) else np.zeros((0, 1))
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel()))

    points = saved(rows.withColumn("apex", apex("x")))

    def assigned(batch: pa.RecordBatch, at: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _whole(batch["x"])
        return x, *_nearest(x, batch["apex"].flatten().to_numpy().reshape(len(x), -1), at, tops)

    for _ in range(rounds):
        tops = simplex.apexes(simplex.distances(centroids.astype(np.float64)))

        def sums(batches: Iterator[pa.RecordBatch], at: np.ndarray = centroids, tops: np.ndarray = tops) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(at.shape, np.int64), np.zeros(len(at), np.int64)
            for batch in batches:
                if batch.num_rows:
                    x, best, _ = assigned(batch, at, tops)
                    np.add.at(total, best, x)
                    count += np.bincount(best, minlength=len(at))
            place = np.arange(at.size)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()), pa.array(count[place // at.shape[1]])],
                                             ["place", "total", "n"])

        moved = (points.mapInArrow(sums, "place long, total long, n long").groupBy("place")
                 .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
        centroids = centroids.copy()
        for r in moved:
            centroids.flat[r["place"]] = r["total"] // r["n"]

    tops = simplex.apexes(simplex.distances(centroids.astype(np.float64)))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, best, distance = assigned(batch, centroids, tops)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(best.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    labelled = saved(points.mapInArrow(label, f"id {dict(rows.dtypes)['id']}, cluster int, distance long"))
    # one row for each cluster
    inertia = labelled.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(labelled.agg(F.try_sum("distance").alias("inertia")))
    places = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<int>")
    return (labelled.join(F.broadcast(inertia.join(places, "cluster")), "cluster")
            .select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
