"""Removal of passages that repeat within or across texts, with levelled suffix arrays.

A passage repeats if a string of ``size`` bytes, a window, also starts earlier.
Of the short strings in a window, the one with the smallest hash is its head; it
depends on the window's own bytes only. Successive windows mostly share their
head, and each such stretch is kept as one suffix, cut off where its last window
ends. So a text has one suffix for about every 35 bytes instead of one a byte,
and equal windows always lie under the same head.

Texts come in batches of ascending ids. The suffixes of a batch are sorted by
the hashes of their head and bytes, and merge-scanned against the levels of
earlier batches: a suffix found there repeats as a whole. New suffixes form a
level of their own, and two levels of equal size merge into one of twice the
size. Suffixes that share only their head with others are compared window by
window in the end.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm import textscan
from tunestar.llm.columns import col, saved

# Bytes of a head. Windows may be up to 126 bytes longer.
HEAD = 24
# Windows that are hashed at once.
BLOCK = 1 << 16
# Suffixes under one head beyond which their windows are dealt out one by one.
CROWD = 4096

_ONE = np.uint64(0x9FB21C651E98DF25)


@dataclass
class Suffixes:
    """Suffixes of some texts: first and last window start, and hashes of head and bytes."""

    first: np.ndarray
    last: np.ndarray
    head: np.ndarray
    body: np.ndarray


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any span follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = textscan._byte_codes()[data]
    codes *= textscan._powers()[0][:len(data)]
    np.cumsum(codes, out=sums[1:])
    return sums


def _span(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return textscan.mix((sums[end] - sums[start]) * textscan._powers()[1][start] + (end - start).astype(np.uint64))


def _heads(sums: np.ndarray, size: int) -> np.ndarray:
    """Where the head of each window stands, the first of equal ones."""
    span = size - HEAD + 1
    hashes = sums[HEAD:] - sums[:-HEAD]
    hashes *= textscan._powers()[1][:len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _ONE
    # hashes in rows of ``span``; the low bits say where in its row a hash stands
    rows = np.full((-(-len(hashes) // span), span), ~np.uint64(0))
    rows.reshape(-1)[:len(hashes)] = hashes
    rows &= ~np.uint64(127)
    rows |= np.arange(span, dtype=np.uint64)
    count = len(hashes) - span + 1
    # a window spans the end of one row and the start of the next
    old = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)[:count]
    new = np.minimum.accumulate(rows, axis=1).reshape(-1)[span - 1:span - 1 + count]
    at = np.arange(count)
    earlier = old >> np.uint64(7) <= new >> np.uint64(7)
    return np.where(earlier, at, at + span - 1) // span * span + (np.where(earlier, old, new) & np.uint64(127)).astype(np.int64)


def suffixes(data: np.ndarray, offsets: np.ndarray, size: int) -> Suffixes:
    """The suffixes of texts that lie end to end; together they hold every window once."""
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    long_ = np.diff(offsets) >= size
    np.add.at(inside, offsets[:-1][long_], 1)
    np.add.at(inside, offsets[1:][long_] - size + 1, -1)
    inside = np.cumsum(inside) > 0
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
    base = 0
    while base <= len(data) - size:
        part = data[base:base + BLOCK + size - 1]
        count = len(part) - size + 1
        following = base + count
        starts = np.flatnonzero(inside[base:following])
        if len(starts):
            sums = _sums(part)
            head = _heads(sums, size)[starts]
            cuts = np.flatnonzero(np.diff(head, prepend=-1, append=-1))
            first, last, at = starts[cuts[:-1]], starts[cuts[1:] - 1], head[cuts[:-1]]
            if last[-1] == count - 1 and following <= len(data) - size:
                # this suffix may go on, so the next part starts with it
                following = base + first[-1]
                first, last, at = first[:-1], last[:-1], at[:-1]
            found.append((first + base, last + base, _span(sums, at, at + HEAD), _span(sums, first, last + size)))
        base = following
    return Suffixes(*(np.concatenate(x) for x in zip(*found)))


def _window_hashes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the window at each of the ascending ``starts``."""
    out = [np.zeros(0, np.uint64)]
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = int(np.searchsorted(starts, base + BLOCK))
        own = starts[at:stop] - base
        out.append(_span(_sums(data[base:base + own[-1] + size]), own, own + size))
        at = stop
    return np.concatenate(out)


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``first`` to ``last``, and the range of each."""
    counts = last - first + 1
    owner = np.repeat(np.arange(len(first)), counts)
    return first[owner] + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts), owner


def _of_text(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One hash for a value within one text."""
    return textscan.mix(value + text.astype(np.uint64) * _ONE)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every entry of a column of lists of longs; null counts as empty."""
    rows = np.repeat(np.arange(len(column)), np.asarray(column.value_lengths().fill_null(0)))
    return rows, column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a batch of texts of bounded size: first and last row, bytes and offsets."""
    data, offsets = textscan.flat_bytes(batch["text"])
    for first, last in textscan.parts(np.diff(offsets)):
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def _sorted_suffixes(size: int):
    """Distinct suffixes of each text; those that a smaller id of the same batch holds name it as owner."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, heads, bodies = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            all_ids = batch["id"].to_numpy()
            for first, _, data, offsets in _slices(batch):
                found = suffixes(data, offsets, size)
                ids.append(all_ids[first + np.searchsorted(offsets, found.first, side="right") - 1])
                heads.append(found.head)
                bodies.append(found.body)
            ids, heads, bodies = (np.concatenate(x) for x in (ids, heads, bodies))
            order = np.lexsort((ids, bodies, heads))
            ids, heads, bodies = ids[order], heads[order], bodies[order]
            fresh = np.ones(len(ids), dtype=bool)
            fresh[1:] = (heads[1:] != heads[:-1]) | (bodies[1:] != bodies[:-1])
            owner = ids[np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), 0))]
            distinct = fresh.copy()
            distinct[1:] |= ids[1:] != ids[:-1]
            # what already has an owner needs no meeting under its head, so it goes anywhere
            heads = np.where(fresh, heads, _of_text(ids, bodies))
            columns = [pa.array(heads.view(np.int64)), pa.array(bodies.view(np.int64)), pa.array(ids), pa.array(owner, mask=fresh)]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(distinct)) for c in columns], ["head", "body", "id", "owner"])

    return scan


class SuffixLevels:
    """Sorted suffixes of all batches so far; level k holds those of 2**k batches, or nothing.

    A row without ``owner`` is the first of its suffix; others name an earlier text that has it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.prefix = f"suffixes_{uuid.uuid4().hex[:12]}"
        self.levels: list[str | None] = []
        self.written: list[str] = []

    def add(self, found: DataFrame) -> DataFrame:
        """Take in a batch whose ids are above those of earlier ones; return by ``id`` what it repeats."""
        alike = Window.partitionBy("head", "body").orderBy("id")
        later = F.when(F.row_number().over(alike) > 1, F.first("id").over(alike))
        judged = found.repartition(self.buckets, "head", "body").withColumn("owner", F.coalesce("owner", later))
        for older in self.firsts():
            judged = (judged.join(older.withColumnRenamed("id", "older"), ["head", "body"], "left")
                      .select("head", "body", "id", F.coalesce("older", "owner").alias("owner")))
        name = self._store(judged)
        repeated = self.spark.table(name).where("owner < id").groupBy("id").agg(F.collect_set("body").alias("whole"))
        repeated = saved(repeated)
        self._place(name)
        return repeated

    def firsts(self) -> list[DataFrame]:
        """The first text of every suffix, level by level."""
        return [self._firsts(name) for name in self.levels if name]

    def close(self) -> None:
        """Remove the tables that this object wrote."""
        for name in list(self.written):
            self._drop(name)
        self.levels = []

    def _firsts(self, name: str) -> DataFrame:
        return self.spark.table(name).where("owner is null").select("head", "body", "id")

    def _place(self, name: str) -> None:
        level = 0
        while level < len(self.levels) and self.levels[level]:
            other, self.levels[level] = self.levels[level], None
            # no suffix is in both, so this interleaves two sorted tables
            both = self._firsts(name).join(self._firsts(other).withColumnRenamed("id", "older"), ["head", "body"], "full")
            merged = self._store(both.select("head", "body", F.coalesce("older", "id").alias("id"),
                                             F.lit(None).cast("long").alias("owner")))
            self._drop(name)
            self._drop(other)
            name, level = merged, level + 1
        self.levels += [None] * (level + 1 - len(self.levels))
        self.levels[level] = name

    def _store(self, rows: DataFrame) -> str:
        name = f"{self.prefix}_{len(self.written)}_{uuid.uuid4().hex[:6]}"
        self.written.append(name)
        rows.write.format("parquet").bucketBy(self.buckets, "head", "body").sortBy("head", "body").saveAsTable(name)
        return name

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.written.remove(name)


def _contexts(size: int):
    """The bytes of suffixes that share their head with others, by ``cell``; a crowded head's windows apart."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in _slices(batch):
                part = batch.slice(first, last - first)
                found = suffixes(data, offsets, size)
                text = np.searchsorted(offsets, found.first, side="right") - 1
                own = _of_text(text, found.body)
                asked, crowded = (_of_text(*_lists(part[name])) for name in ("bodies", "crowded"))
                _, once = np.unique(own, return_index=True)
                alone = once[np.isin(own[once], crowded)]
                whole = once[np.isin(own[once], asked) & ~np.isin(own[once], crowded)]
                starts, owner = _spread(found.first[alone], found.last[alone])
                order = np.argsort(starts, kind="stable")
                hashes = np.empty(len(starts), np.uint64)
                hashes[order] = _window_hashes(data, starts[order], size)
                at = np.concatenate([whole, alone[owner]])
                begin = np.concatenate([found.first[whole], starts])
                end = np.concatenate([found.last[whole], starts]) + size
                cell = np.concatenate([found.head[whole], textscan.mix(found.head[alone[owner]] + hashes)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.view(np.int64)), part["id"].take(pa.array(text[at])), pa.array(found.body[at].view(np.int64)),
                     pa.array((begin - found.first[at]).astype(np.int32)),
                     pa.array([data[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                    ["cell", "id", "body", "shift", "bytes"])

    return cut


def _repeated_windows(size: int):
    """Ranges of windows, counted from the start of their suffix, that a smaller id of the cell holds as well."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # windows of the last cell so far, as its rows may go on in the next batch
        open_cell, seen, seen_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, ids = batch["cell"].to_numpy(), batch["id"].to_numpy()
            lengths = np.array([len(b) for b in batch["bytes"].to_pylist()])
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            data = np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8)
            starts, row = _spread(offsets[:-1], offsets[1:] - size)
            keys = _of_text(cells[row], _window_hashes(data, starts, size))
            if cells[0] != open_cell:
                seen, seen_ids = seen[:0], seen_ids[:0]
            _, once, which = np.unique(np.concatenate([seen, keys]), return_index=True, return_inverse=True)
            holders = np.concatenate([seen_ids, ids[row]])
            again = (holders[once][which] < holders)[len(seen):]
            shift = starts - offsets[row] + batch["shift"].to_numpy()[row]
            hits = np.flatnonzero(again)
            joined = (np.diff(row[hits], prepend=-1) == 0) & (np.diff(shift[hits], prepend=-2) == 1)
            begin = np.flatnonzero(~joined)
            end = np.append(begin[1:], len(hits)) - 1
            at = row[hits[begin]] if len(hits) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at]), batch["body"].take(pa.array(at)),
                 *(pa.array(shift[hits[x[:len(at)]]].astype(np.int32)) for x in (begin, end))], ["id", "body", "start", "stop"])
            last = once[np.concatenate([np.full(len(seen), cells[0]), cells[row]])[once] == cells[-1]]
            open_cell, seen, seen_ids = cells[-1], np.concatenate([seen, keys])[last], holders[last]

    return compare


def _without(size: int):
    """Texts without their repeated bytes, given the suffixes and windows that repeat earlier texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in _slices(batch):
                part = batch.slice(first, last - first)
                found = suffixes(data, offsets, size)
                text = np.searchsorted(offsets, found.first, side="right") - 1
                own = _of_text(text, found.body)
                gone = np.isin(own, _of_text(*_lists(part["whole"])))
                change = np.zeros(len(data) + size + 1, dtype=np.int32)

                def remove(begin: np.ndarray, end: np.ndarray) -> None:
                    np.add.at(change, begin, 1)
                    np.add.at(change, end + size, -1)

                remove(found.first[gone], found.last[gone])
                # windows that a smaller id holds
                rows, body = _lists(part["body"])
                order = np.argsort(own, kind="stable")
                asked = _of_text(rows, body)
                low, high = (np.searchsorted(own, asked, side=s, sorter=order) for s in ("left", "right"))
                at, which = _spread(low, high - 1)
                start, stop = (_lists(part[name])[1].view(np.int64)[which] for name in ("start", "stop"))
                remove(found.first[order[at]] + start, found.first[order[at]] + stop)
                # windows that the text itself holds before: only suffixes of one head can share them
                heads = _of_text(text, found.head)
                _, which, count = np.unique(heads, return_inverse=True, return_counts=True)
                twice = np.flatnonzero(count[which] > 1) if len(heads) else np.zeros(0, np.int64)
                starts, owner = _spread(found.first[twice], found.last[twice])
                keys = _of_text(text[twice][owner], _window_hashes(data, starts, size))
                later = np.ones(len(keys), dtype=bool)
                later[np.unique(keys, return_index=True)[1]] = False
                remove(starts[later], starts[later])

                covered = np.cumsum(change[:len(data)]) > 0
                kept = data[~covered]
                edges = np.concatenate([[0], np.cumsum(~covered)])[offsets]
                opened = covered.copy()
                opened[1:] &= ~covered[:-1]
                inner = offsets[:-1][np.diff(offsets) > 0]
                opened[inner] = covered[inner]
                spans = np.concatenate([[0], np.cumsum(opened)])[offsets]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [
                        None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(kept)]).cast(pa.binary()),
                     pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(edges)), pa.array(np.diff(spans).astype(np.int64))],
                    ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             size: int = 100, batches: int = 4) -> DataFrame:
    """Texts without every byte of a passage of ``size`` bytes that also starts earlier.

    Earlier means in a text of a smaller id, or before in the same text; passages
    may overlap, and are judged on the texts as given, in UTF-8. Returns per row
    ``id``, ``kept`` (the remaining bytes, which may cut a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of removed runs. A null text counts as
    empty. Rows of one id take nothing from each other; a row whose id is null is
    compared with itself only. ``size`` may be from 24 to 150.
    """
    if not HEAD <= size <= HEAD + 126:
        raise ValueError(f"size must be from {HEAD} to {HEAD + 126}")
    spark = docs.sparkSession
    named = docs.select(col(id_col).cast("long").alias("id"), col(text_col).alias("text"))
    able = named.where("id is not null")
    cuts = [(k + 1) / batches for k in range(batches - 1)]
    edges = sorted(set(able.agg(F.percentile_approx("id", cuts).alias("e")).first()["e"] or [])) if cuts else []
    levels = SuffixLevels(spark)
    try:
        whole = []
        for low, high in zip([None, *edges], [*edges, None]):
            batch = able if low is None else able.where(F.col("id") > low)
            batch = batch if high is None else batch.where(F.col("id") <= high)
            whole.append(levels.add(batch.mapInArrow(_sorted_suffixes(size), "head long, body long, id long, owner long")))
        firsts = reduce(DataFrame.union, levels.firsts())
        heads = firsts.groupBy("head").agg(F.count("*").alias("n")).where("n > 1")
        under = firsts.join(heads, "head")
        shared = saved(under.groupBy("id").agg(
            F.collect_set("body").alias("bodies"),
            F.collect_set(F.when(F.col("n") > CROWD, F.col("body"))).alias("crowded")))
    finally:
        levels.close()
    contexts = (able.join(shared, "id").select("id", "text", "bodies", "crowded")
                .mapInArrow(_contexts(size), "cell long, id long, body long, shift int, bytes binary"))
    windows = (contexts.repartition("cell").sortWithinPartitions("cell", "id")
               .mapInArrow(_repeated_windows(size), "id long, body long, start int, stop int"))
    parts = (windows.groupBy("id").agg(F.collect_list(F.struct("body", "start", "stop")).alias("w"))
             .select("id", *(F.col(f"w.{name}").cast("array<long>").alias(name) for name in ("body", "start", "stop"))))
    return (named.join(reduce(DataFrame.union, whole), "id", "left").join(saved(parts), "id", "left")
            .mapInArrow(_without(size), "id long, kept binary, n_bytes long, n_removed long, n_spans long"))
