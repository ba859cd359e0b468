"""Removal of lines that repeat across documents, with levelled sorted runs.

The lines seen so far live in sorted runs: tables of line hashes, bucketed and
sorted by hash, each with the document that keeps the line. Documents come in
batches of ascending ids. A batch merge-anti-joins its lines against the runs
and adds the new ones as a run of its own; when a level holds enough runs, they
are merged into one run of the next level. Every line is thus in one run, owned
by the smallest document that holds it.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import textscan
from tunestar.llm.columns import col, saved


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line of a batch begins, and where each document's lines begin."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    # one line for each document before, and one for each of their line breaks
    return starts, np.arange(len(offsets)) + np.searchsorted(breaks, offsets, side="right")


def _keys(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every line's key, whether it counts as a repeat, and line offsets per document."""
    starts, first = _lines(data, offsets)
    words_from, words_to = textscan._runs(data, offsets, textscan.space_separated())
    ends = np.concatenate([starts[1:], [len(data)]])
    begin = np.searchsorted(words_from, starts)
    stop = np.searchsorted(words_from, ends)
    filled = stop > begin
    keys, long_ = np.zeros(len(starts), dtype=np.uint64), np.zeros(len(starts), dtype=bool)
    if filled.any():
        s, e = words_from[begin[filled]], words_to[stop[filled] - 1]
        letters = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
        keys[filled] = textscan.span_hashes(data, s, e)
        long_[filled] = letters[e] - letters[s] >= shortest
    return keys, long_, first


def line_keys(text: Column, shortest: int = 10) -> Column:
    """Distinct hashes of a text's lines of at least ``shortest`` characters.

    A line's key is the line without ASCII white space at both ends and with A-Z
    as a-z. Hashes have 64 bits.
    """

    @F.arrow_udf("array<long>")
    def keyed(texts: pa.Array) -> pa.Array:
        found, counts = [], [0]
        for data, offsets in textscan.slices(*textscan.flat_bytes(texts)):
            keys, long_, first = _keys(textscan.lower_ascii(data), offsets, shortest)
            for a, b in zip(first[:-1], first[1:]):
                found.append(np.unique(keys[a:b][long_[a:b]]).view(np.int64))
                counts.append(len(found[-1]))
        values = np.concatenate(found) if found else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(values))

    return keyed(text)


def without_lines(text: Column, dropped: Column, shortest: int = 10) -> Column:
    """The text without the lines whose key is in ``dropped``, and how many lines it had and lost."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out, total, lost, row = [], [], [], 0
        for data, offsets in textscan.slices(*textscan.flat_bytes(texts)):
            _, first = _lines(data, offsets)
            for k in range(len(offsets) - 1):
                raw, gone = data[offsets[k]:offsets[k + 1]], drops[row].values
                total.append(int(first[k + 1] - first[k]))
                row += 1
                if gone is None or not len(gone):
                    out.append(raw.tobytes())
                    lost.append(0)
                    continue
                keys, long_, _ = _keys(textscan.lower_ascii(raw), np.array([0, len(raw)]), shortest)
                drop = np.isin(keys, gone.to_numpy().view(np.uint64)) & long_
                lost.append(int(drop.sum()))
                out.append(b"\n".join(x for x, d in zip(raw.tobytes().split(b"\n"), drop.tolist()) if not d))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(lost, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    return cut(text, F.coalesce(dropped, F.array().cast("array<long>")))


class LineRuns:
    """Sorted runs of line hashes by level; each run is a table of ``key`` and ``owner``."""

    def __init__(self, spark: SparkSession, fan_in: int = 3):
        self.spark, self.fan_in = spark, fan_in
        self.levels: list[list[str]] = []
        self.prefix = f"line_run_{uuid.uuid4().hex[:12]}"
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (``key``, ``id``) rows; its ids are above those of earlier batches."""
        fresh = lines.groupBy("key").agg(F.min("id").alias("owner"))
        for run in self.runs():
            fresh = fresh.join(run, "key", "left_anti")
        self._store(fresh, 0)

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def owners(self) -> DataFrame:
        """Every line hash seen, with the document that keeps it."""
        return reduce(DataFrame.union, self.runs())

    def drop(self) -> None:
        """Remove the tables that this object wrote."""
        for level in self.levels:
            for name in level:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.levels = []

    def _store(self, rows: DataFrame, level: int) -> None:
        name = f"{self.prefix}_{self.written}"
        self.written += 1
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (rows.repartition(buckets, "key").write.format("parquet")
         .bucketBy(buckets, "key").sortBy("key").saveAsTable(name))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fan_in:
            merged, self.levels[level] = self.levels[level], []
            self._store(reduce(DataFrame.union, [self.spark.table(n) for n in merged]), level + 1)
            for n in merged:
                self.spark.sql(f"DROP TABLE {n}")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shortest: int = 10, batches: int = 4) -> DataFrame:
    """Documents without the lines that a document of a smaller id also holds.

    Lines of fewer than ``shortest`` characters stay, as do repeats within one
    document. Every column of ``docs`` is kept; the text is replaced (null as an
    empty text), and ``n_lines`` and ``n_dropped`` are added in place of columns
    of those names. Rows whose id is null stay whole and take no line from others.
    """
    spark = docs.sparkSession
    keyed = saved(docs.where(col(id_col).isNotNull())
                  .select(col(id_col).alias("id"), line_keys(col(text_col), shortest).alias("keys")))
    cuts = [(k + 1) / batches for k in range(batches - 1)]
    edges = keyed.agg(F.percentile_approx("id", cuts).alias("e")).first()["e"] if cuts else []
    edges = sorted(set(edges or []))
    runs = LineRuns(spark)
    for low, high in zip([None, *edges], [*edges, None]):
        batch = keyed if low is None else keyed.where(F.col("id") > low)
        batch = batch if high is None else batch.where(F.col("id") <= high)
        runs.add(batch.select("id", F.explode("keys").alias("key")))
    lines = keyed.select("id", F.explode("keys").alias("key"))
    drops = saved(lines.join(runs.owners(), "key").where("owner < id")
                  .groupBy("id").agg(F.collect_set("key").alias("dropped")))
    runs.drop()
    old = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    mark = f"cut_{uuid.uuid4().hex[:8]}"
    joined = (docs.join(drops.select(F.col("id").alias(f"{mark}_id"), F.col("dropped").alias(f"{mark}_keys")),
                        col(id_col) == F.col(f"{mark}_id"), "left")
              .withColumn(mark, without_lines(col(text_col), F.col(f"{mark}_keys"), shortest)))
    return joined.select(*[F.col(f"{mark}.text").alias(c) if c == text_col else col(c) for c in old],
                         F.col(f"{mark}.n_lines").alias("n_lines"), F.col(f"{mark}.n_dropped").alias("n_dropped"))
