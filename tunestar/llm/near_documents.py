"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

Each document becomes the set of its word shingles. Its sketch holds one
register per hash function: the exponent, on a scale of fine powers, of the
smallest exponential hash value over the set, cut off at both ends. The
registers of a union are the larger of both, so sketches can be merged, and two
registers agree about as often as the sets overlap, so bands of registers find
similar documents. Those that meet in a band gather under a leader, unless too
many of all their registers differ. Within a gathering, the most likely overlap
of each pair follows from all registers and both set sizes together. Pairs for
which it is too low go no further, and the others are compared on their full sets.

Documents with equal sets are one class and are compared once. Only links that
hold a group together leave a comparison, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm import textscan
from tunestar.llm.columns import col, saved
from tunestar.llm.graph import components
from tunestar.llm.leaders import cells, gatherings, in_cells, whole_cells

REGISTERS = 96
# Registers per band. Two documents at similarity 0.8 miss all 24 bands of four
# with a chance of (1 - 0.8**4) ** 24, about three in a million.
BAND = 4
# Ratio between neighbouring register values.
STEP = 1.001
# A document whose sketch puts it below this similarity to the leader of a band
# met it by chance; it meets its own near copies in that band without the leader.
FAR = 0.3
# Chance at most that sketches rule out a pair exactly at the threshold.
MISS = 1e-6

_SHIFT = 40_000
_TOP = 65_535


def registers(hashes: np.ndarray, count: int = REGISTERS) -> np.ndarray:
    """SetSketch registers (16 bits each) of a set of 64-bit hashes."""
    if not len(hashes):
        return np.zeros(count, dtype=np.uint16)
    items = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = (textscan.mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(items), 1024):
        np.minimum(least, (items[at:at + 1024, None] * factors).min(axis=0), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(_SHIFT - np.floor(np.log(smallest) / np.log(STEP)), 0, _TOP).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from registers and set sizes."""
    return _most_likely((a > b).sum(axis=1), (a < b).sum(axis=1), a.shape[1], size_a / (size_a + size_b))


def _most_likely(more: np.ndarray, less: np.ndarray, count: int, u: np.ndarray | float) -> np.ndarray:
    """Similarity at which ``more`` and ``less`` of ``count`` registers are most likely larger and smaller.

    ``u`` is the first set's part of both sizes, ``v`` the other's. At similarity
    j, a register is larger with chance u - vj, smaller with v - uj and equal with
    j, as STEP is close to 1. The likelihood's derivative is zero at a root of a
    quadratic equation.
    """
    v, same = 1 - u, count - more - less
    half = (u * u * (same + less) + v * v * (same + more)) / (2 * count * u * v)
    return np.minimum(half - np.sqrt(np.maximum(half * half - same / count, 0)), np.minimum(u / v, v / u))


@cache
def _least_likely(percent: int, count: int = REGISTERS) -> float:
    """Estimate below which sets at a similarity fall with a chance of MISS at most, whatever their sizes."""
    more, less = (x.ravel() for x in np.meshgrid(np.arange(count + 1), np.arange(count + 1)))
    more, less = more[more + less <= count], less[more + less <= count]
    same, j, lowest = count - more - less, percent / 100, 1.0
    log_factorial = np.array([math.lgamma(n + 1) for n in range(count + 1)])
    ways = log_factorial[count] - log_factorial[more] - log_factorial[less] - log_factorial[same]
    for ratio in np.linspace(j, 1, 21):
        u = ratio / (1 + ratio)
        chances = [max(p, 1e-300) for p in (u - (1 - u) * j, 1 - u - u * j, j)]
        likelihood = np.exp(ways + sum(n * math.log(p) for n, p in zip((more, less, same), chances)))
        estimate = _most_likely(more, less, count, u)
        order = np.argsort(estimate)
        lowest = min(lowest, estimate[order][np.searchsorted(np.cumsum(likelihood[order]), MISS)])
    return float(lowest) - 1e-9


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, as sorted 64-bit hashes."""
    inside = textscan.space_separated()
    for data, offsets in textscan.slices(*textscan.flat_bytes(texts)):
        words = textscan.words(textscan.lower_ascii(data), offsets, inside)
        for first, last in zip(words.offsets[:-1], words.offsets[1:]):
            yield textscan.shingles(words.hashes[first:last], size)


def sketch(text: Column, shingle_words: int = 5) -> Column:
    """Set size, set fingerprint and registers of a text."""

    @F.arrow_udf("n long, print binary, registers binary")
    def sketched(texts: pa.Array) -> pa.Array:
        sizes, prints, found = [], [], []
        for hashes in _shingle_sets(texts, shingle_words):
            sizes.append(len(hashes))
            # two sums of scrambled items: equal sets, equal print
            with np.errstate(over="ignore"):
                halves = [np.sum(textscan.mix(hashes * np.uint64(k)), dtype=np.uint64) for k in (3, 5)]
            prints.append(np.array(halves, dtype=np.uint64).tobytes())
            found.append(registers(hashes).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(found, pa.binary())],
            ["n", "print", "registers"])

    return sketched(text)


def shingle_set(text: Column, shingle_words: int = 5) -> Column:
    """The shingle set of a text as packed sorted 64-bit hashes."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in _shingle_sets(texts, shingle_words)], pa.binary())

    return packed(text)


def _differing(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of differing registers, a metric that estimates one minus the similarity."""
    return (codes.view(np.uint16) != others.view(np.uint16)).mean(axis=1)


def _most_differing(percent: int) -> float:
    """Share of registers in which sets at a similarity differ at most, but for a chance of MISS."""
    chance, tail = 1 - percent / 100, 1.0
    for n in range(REGISTERS):
        tail -= math.comb(REGISTERS, n) * chance ** n * (1 - chance) ** (REGISTERS - n)
        if tail < MISS:
            return n / REGISTERS
    return 1.0


def _gatherings(classes: DataFrame, percent: int = 80) -> DataFrame:
    """Classes under the leaders that they are compared with: distinct (leader, id)."""
    key = lambda k: F.xxhash64(k, F.substring("registers", k * 2 * BAND + 1, F.lit(2 * BAND)))
    near = _most_differing(percent)
    return gatherings(classes.withColumn("code", F.col("registers")), key, REGISTERS // BAND, _differing, near, max(1 - FAR, near))


def _links_of_cell(ids: np.ndarray, parts: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray,
                   percent: int) -> tuple[list[int], list[int]]:
    """Links that join the similar sets of one cell into its components.

    A set is counted against all others at once, and only while sets outside
    its component are left that it is likely to link with.
    """
    least = _least_likely(percent)
    sizes = np.array([len(s) for s in sets])
    items = np.concatenate(sets)
    _, items = np.unique(items, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    mark = np.zeros(items.max() + 1, dtype=bool)
    group = np.arange(len(sets))
    crossing = parts.min() != parts.max()
    out_a, out_b = [], []
    for k in range(len(sets)):
        open_ = (group != group[k]) & (np.minimum(sizes, sizes[k]) * 100 >= percent * np.maximum(sizes, sizes[k]))
        if crossing:
            open_ &= parts != parts[k]
        likely = np.flatnonzero(open_)
        open_[likely] = likely_similarity(sketches[likely], sketches[k], sizes[likely], sizes[k]) >= least
        if not open_.any():
            continue
        own = items[starts[k]:starts[k] + sizes[k]]
        mark[own] = True
        if 8 * open_.sum() < len(sets):
            others = np.flatnonzero(open_)
            shared = np.array([np.count_nonzero(mark[items[starts[o]:starts[o] + sizes[o]]]) for o in others])
        else:
            others = np.arange(len(sets))
            shared = np.add.reduceat(mark[items].astype(np.int64), starts)
        mark[own] = False
        linked = others[open_[others] & (100 * shared >= percent * (sizes[others] + sizes[k] - shared))]
        for o in linked:
            if group[o] != group[k]:
                out_a.append(int(ids[k]))
                out_b.append(int(ids[o]))
                group[group == group[o]] = group[k]
    return out_a, out_b


def _confirmed(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes of one gathering that hold on full sets: ``a``, ``b``."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_cells(batches):
            if cell.num_rows > 1:
                found = _links_of_cell(cell["id"].to_numpy(), cell["part"].to_numpy(),
                                       [np.frombuffer(s.as_buffer(), np.uint64) for s in cell["items"]],
                                       np.frombuffer(b"".join(cell["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS),
                                       percent)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], schema=schema)

    placed = cells(members.union(members.select("leader", F.col("leader").alias("id")).distinct()))
    return in_cells(placed.join(sets, "id")).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    Two documents link if 100 times the size of their shingle sets' intersection
    is at least ``percent`` times that of their union. A-Z count as a-z, and
    words are separated by ASCII white space; a document of fewer words than a
    shingle has is one shingle. Returns per row ``id``, ``n_shingles``,
    ``component`` (smallest id reachable by links, itself included) and ``kept``
    (whether it is that one). A document without words, or whose text is null,
    links with nothing. Rows of equal id and text give equal rows, and a row
    whose id is null links with nothing and is kept.
    """
    named = docs.select(col(id_col).cast("long").alias("id"), col(text_col).alias("text"))
    sketched = saved(named.withColumn("s", sketch(F.col("text"), shingle_words))
                     .select("id", F.col("s.n"), F.col("s.print"), F.col("s.registers")))
    filled = sketched.where("n > 0 and id is not null")
    classes = saved(filled.groupBy("print", "n").agg(F.min("id").alias("id"), F.first("registers").alias("registers")))
    members = saved(_gatherings(classes, percent))
    asked = members.select("id").union(members.select("leader")).distinct().join(classes.select("id", "registers"), "id")
    sets = (named.join(asked, "id").dropDuplicates(["id"])
            .select("id", "registers", shingle_set(F.col("text"), shingle_words).alias("items")))
    joined = components(_confirmed(members, sets, percent))
    owners = (classes.select("print", "n", F.col("id").alias("node")).join(joined, "node", "left")
              .select("print", "n", F.coalesce("component", "node").alias("component")))
    return (sketched.join(owners, ["print", "n"], "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))
