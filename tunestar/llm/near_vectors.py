"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned from a bounded sample turns vectors into balanced binary
codes: principal axes first, then alternating between the codes and the
rotation that brings the vectors closest to them. Several learned rotations
give enough bits to cut into many short keys, one per Hamming table. Similar
vectors agree on all bits of some key almost surely; those that meet under a
key and whose whole codes are close are compared by their original values, in
double precision and in bounded blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.columns import col, saved
from tunestar.llm.graph import components
from tunestar.llm.leaders import cells, gatherings, in_cells, whole_cells

# Vectors that the rotations are learned from, at most about this many.
SAMPLE = 10_000
# Chance at most that two vectors exactly at the threshold meet in no table.
MISS = 1e-6
# Pairs, and bits of their codes at least, that this chance is measured on.
PROBES = 10_000
PROBE_BITS = 512
# Tables beyond which keys of a width are never the cheapest.
MOST_TABLES = 1 << 16
# Share of code bits in which a vector and the leader of its bucket may differ, unless near pairs differ in more.
FAR = 0.25


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, every component finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of an array column of equally long vectors, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation that give ``sample`` balanced binary codes close to it."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    projected = centred @ axes.T
    size = sample.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    for _ in range(rounds):
        codes = np.where(projected @ turn > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(projected.T @ codes)
        turn = left @ right
    return mean, axes.T @ turn


def _partners(rows: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """For each unit row a unit vector at exactly this cosine, to a random side."""
    aside = np.random.default_rng(seed).normal(size=rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return cosine * rows + math.sqrt(max(0.0, 1 - cosine ** 2)) * aside


def _tables_needed(missed: np.ndarray) -> float:
    """Tables after which a pair shares no key with a chance below MISS.

    ``missed`` says per pair and table whether the keys differ. Some pairs miss
    more often than others, so the chance follows from a beta-binomial
    distribution of the mean and spread measured.
    """
    count = missed.shape[1]
    shares = 1 - missed.mean(axis=1)
    mean = shares.mean()
    if mean in (0, 1):
        return 1 if mean else math.inf
    spread = (shares.var() / (mean * (1 - mean)) - 1 / count) / (1 - 1 / count)
    weight = 1 / min(max(spread, 1e-6), 1 - 1e-6) - 1
    steps = np.arange(MOST_TABLES)
    chance = np.cumsum(np.log1p(-mean * weight / (weight + steps)))
    enough = np.flatnonzero(chance < math.log(MISS))
    return int(enough[0]) + 1 if len(enough) else math.inf


class Coding:
    """Binary codes of vectors, and how many keys of which width they are cut into.

    Codes are cut at the sample's mean, which turns near pairs further apart the
    closer they are to it. So the number of tables is measured on the codes: of
    sampled vectors and partners at exactly the threshold, both for all and for
    those nearest the mean. Where wide keys would take too many tables, narrower
    ones with fuller buckets do; with no bits at all, a label is one bucket.
    """

    def __init__(self, sample: np.ndarray, rows: int, cosine: float):
        self.sample, self.turn, self.shift = sample, np.zeros((sample.shape[1], 0)), np.zeros(0)
        self._extend(PROBE_BITS)
        from_mean = np.linalg.norm(sample - sample.mean(axis=0), axis=1)
        nearest = np.argsort(from_mean)[:max(1, len(sample) // 100)]
        differing = []
        for seed, chosen in enumerate((np.arange(len(sample)), nearest)):
            vectors = sample[np.resize(chosen, PROBES)]
            differing.append(self.bits(vectors) != self.bits(_partners(vectors, cosine, seed)))
        # share of bits in which a pair at the threshold differs at most
        shares = [d.mean(axis=1) for d in differing]
        self.near = min(1.0, max(max(x.max(), x.mean() + 6 * x.std()) for x in shares))
        best = 1 + rows / 8
        self.width, self.tables = 0, 1
        for width in range(1, math.ceil((math.log2(max(rows, 2)) + 3) / 8) + 1):
            cut = [d[:, :d.shape[1] // (8 * width) * 8 * width].reshape(len(d), -1, 8 * width).any(axis=2) for d in differing]
            tables = max(map(_tables_needed, cut))
            # a row for each table costs about as much as comparing eight codes
            cost = tables * (1 + rows / 256 ** width / 8)
            if cost < best:
                best, self.width, self.tables = cost, width, tables
        self._extend(8 * self.width * self.tables)

    def _extend(self, bits: int) -> None:
        """Learn further rotations until codes have ``bits`` bits at least."""
        size = self.sample.shape[1]
        learned = [learn_rotation(self.sample, seed) for seed in range(len(self.shift) // size, math.ceil(bits / size))]
        self.turn = np.hstack([self.turn, *(r for _, r in learned)])
        self.shift = np.concatenate([self.shift, *(m @ r for m, r in learned)])

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.turn > self.shift

    def encoder(self):
        """Column function that packs each vector's code."""
        turn, shift = self.turn, self.shift

        @F.arrow_udf("binary")
        def encode(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.binary())
            packed = np.packbits(unit(matrix(vectors)) @ turn > shift, axis=1)
            return pa.array([row.tobytes() for row in packed], pa.binary())

        return encode


def _differing(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of differing bits of codes."""
    return np.bitwise_count(codes ^ others).sum(axis=1) / (8.0 * codes.shape[1])


def _gatherings(coded: DataFrame, width: int, tables: int, near: float = FAR) -> DataFrame:
    """Vectors under the leaders that they are compared with, leaders included: (leader, id)."""
    key = lambda k: F.xxhash64("label", k, F.substring("code", k * width + 1, F.lit(width)))
    found = saved(gatherings(coded, key, tables, _differing, near, max(FAR, near)))
    return found.union(found.select("leader", F.col("leader").alias("id")).distinct())


def _local_components(linked: np.ndarray) -> np.ndarray:
    """First index of each row's component in a symmetric link matrix."""
    root = np.full(len(linked), -1)
    for k in range(len(linked)):
        if root[k] < 0:
            reached = linked[k].copy()
            reached[k] = True
            front = reached.copy()
            while front.any():
                front = linked[front].any(axis=0) & ~reached
                reached |= front
            root[reached] = k
    return root


def _compare(members: DataFrame, classes: DataFrame, cosine: float) -> DataFrame:
    """Links found in each cell: ``a``, its local component's first member ``b``, and
    the number of vectors ``links`` that ``a`` links with there.

    A pair that meets under several leaders counts under the smallest only.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            if cell.num_rows < 2:
                continue
            ids, parts = cell["id"].to_numpy(), cell["part"].to_numpy()
            rows = unit(matrix(cell["vector"].combine_chunks()))
            linked = rows @ rows.T >= cosine
            np.fill_diagonal(linked, False)
            if parts.min() != parts.max():
                linked &= parts[:, None] != parts
            leaders = cell["leaders"].combine_chunks()
            owner = np.repeat(np.arange(len(ids)), leaders.value_lengths().to_numpy())
            known = leaders.flatten().to_numpy()
            earlier = known < cell["leader"][0].as_py()
            if earlier.any():
                which, at = np.unique(known[earlier], return_inverse=True)
                under = np.zeros((len(ids), len(which)), dtype=np.float32)
                under[owner[earlier], at] = 1
                linked &= under @ under.T == 0
            links = linked @ cell["n"].to_numpy()
            some = np.flatnonzero(links)
            if len(some):
                root = _local_components(linked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(ids[root[some]]), pa.array(links[some])], ["a", "b", "links"])

    leaders = members.groupBy("id").agg(F.collect_set("leader").alias("leaders"))
    placed = (cells(members).join(leaders, "id")
              .join(classes.select("id", "vector", "n"), "id"))
    return in_cells(placed).mapInArrow(link, "a long, b long, links long")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """Groups of vectors of one label whose cosine similarity is at least ``cosine``.

    Returns per row ``id``, ``n_links`` (other vectors linked directly),
    ``component`` (smallest id reachable by links, itself included) and ``kept``
    (whether it is that one). Vectors that are null, zero or hold a null or
    non-finite component, rows without a label or an id, and vectors shorter or
    longer than most link with nothing. Repeated rows count as separate vectors.
    """
    rows = vectors.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"),
                          col(label_col).alias("label"))
    able = rows.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    sizes = able.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    none = F.lit(0).cast("long").alias("n_links")
    if sizes is None:
        return rows.select("id", none, F.col("id").alias("component"), F.lit(True).alias("kept"))
    able = able.where(F.size("vector") == sizes["d"])
    largest = able.groupBy("label").count().agg(F.max("count")).first()[0]
    share = min(1.0, SAMPLE / sizes["count"])
    sample = able.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toArrow()
    if sample.num_rows < 2:
        sample = able.select("vector").limit(2).toArrow()
    coding = Coding(unit(matrix(sample["vector"].combine_chunks())), largest, cosine)
    encode = coding.encoder()
    classes = saved(able.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    coded = saved(classes.select("id", "label", encode("vector").alias("code")))
    found = saved(_compare(saved(_gatherings(coded, coding.width, coding.tables, coding.near)), classes, cosine))
    facts = (classes.join(found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
             .join(components(found).withColumnRenamed("node", "id"), "id", "left")
             .select("label", "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    return (rows.join(facts, ["label", "vector"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))
