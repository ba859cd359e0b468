"""Byte-level BPE encoding and decoding over columns.

Words that occur again are merged once per worker. The merge of a short word
works on one contiguous row: the boundaries of its parts and the rank of each
neighbouring pair. It scans the row for the smallest rank, deletes that
boundary and refreshes the ranks beside it, until no pair can merge. New words
of a batch are merged together, as rows of one matrix. Very long words, where
repeated scans would take quadratic time, keep their pairs in a heap instead.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tunestar.llm import textscan
from tunestar.llm.columns import col

# Words of at most this many bytes are merged as rows of a matrix.
SHORT = 512
# How byte-level BPE cuts text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 300_000
_NONE = np.int32(2 ** 31 - 1)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(256 + k): b for k, b in enumerate(hidden)}}


class _Known(dict):
    """Numbers words as they are first asked for, and lists those new ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


@dataclass
class Vocabulary:
    """Token bytes by id, and merge rules sorted by their pair of ids."""

    tokens: list[bytes]
    first_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = _byte_letters()
    ids = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, k in ids.items():
        tokens[k] = bytes(letters[c] for c in token)
    for content, k in special.items():
        tokens[k] = content.encode()
    first = np.full(256, -1, dtype=np.int32)
    for letter, b in letters.items():
        first[b] = ids.get(letter, -1)
    rules = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    pairs = np.array([(ids[a] << 32) | ids[b] for a, b in rules], dtype=np.int64)
    merged = np.array([ids[a + b] for a, b in rules], dtype=np.int32)
    order = np.argsort(pairs, kind="stable")
    return Vocabulary(tokens, first, pairs[order], np.arange(len(rules), dtype=np.int32)[order], merged[order], special)


class Encoder:
    """Encodes and decodes texts; remembers the words it has merged."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocab = vocabulary
        self.split = regex.compile(WORD)
        self.special = (regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
                        if vocabulary.special else None)
        lengths = np.array([len(t) for t in vocabulary.tokens], dtype=np.int64)
        self.token_bytes = np.frombuffer(b"".join(vocabulary.tokens), dtype=np.uint8)
        self.token_ends = np.cumsum(lengths)
        self.token_lengths = lengths
        self._forget()

    def _forget(self) -> None:
        self.known = _Known()
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def words(self, text: str) -> list[str]:
        """The words of a text; special tokens stand alone."""
        if self.special is None or not self.special.search(text):
            return self.split.findall(text)
        out = []
        for k, part in enumerate(self.special.split(text)):
            out += [part] if k % 2 else self.split.findall(part)
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the offset of each text."""
        words, counts = [], [0]
        for text in texts:
            words += self.words(text)
            counts.append(len(words))
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.array(list(map(self.known.__getitem__, words)), dtype=np.int64)
        if self.known.fresh:
            self._learn(self.known.fresh)
            self.known.fresh = []
        ids, ends = _gather(self.ids, self.ends[at], self.ends[at + 1])
        return ids, np.concatenate([[0], ends])[counts]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of runs of ids; ids outside the vocabulary give nothing, broken UTF-8 gives U+FFFD."""
        inside = (ids >= 0) & (ids < len(self.token_lengths))
        if not inside.all():
            offsets = np.concatenate([[0], np.cumsum(inside)])[offsets]
            ids = ids[inside]
        stops = self.token_ends[ids]
        data, ends = _gather(self.token_bytes, stops - self.token_lengths[ids], stops)
        cuts = np.concatenate([[0], ends])[offsets].tolist()
        raw = data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        """Merge new words and remember their ids."""
        special = self.vocab.special
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        found: list[np.ndarray | None] = [None] * len(words)
        order = np.argsort(sizes, kind="stable")
        short = order[:np.searchsorted(sizes[order], SHORT, side="right")]
        first = 0
        while first < len(short):
            # rows of similar length, about 2**18 cells at a time
            last = min(len(short), first + max(1, (1 << 18) // int(sizes[short[min(len(short) - 1, first + 4096)]] + 1)), first + 4096)
            rows = short[first:last]
            for k, ids in zip(rows.tolist(), self._merge_short([raw[k] for k in rows.tolist()])):
                found[k] = ids
            first = last
        for k in order[len(short):].tolist():
            found[k] = self._merge_long(raw[k])
        for k, word in enumerate(words):
            if word in special:
                found[k] = np.array([special[word]], dtype=np.int32)
        ends = self.ends[-1] + np.cumsum([len(f) for f in found])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(ends[-1])), dtype=np.int32)])
        self.ids[self.ends[-1]:ends[-1]] = np.concatenate(found)
        self.ends = np.concatenate([self.ends, ends])

    def _rules(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of pairs of neighbouring ids; the rank is _NONE where no rule fits."""
        pairs = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.vocab.pairs, pairs), len(self.vocab.pairs) - 1)
        fits = (self.vocab.pairs[at] == pairs) & (left >= 0) & (right >= 0)
        return np.where(fits, self.vocab.ranks[at], _NONE), self.vocab.merged[at]

    def _merge_short(self, words: list[bytes]) -> list[np.ndarray]:
        """Merge words together, each a row of part ids and a row of neighbouring ranks."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        parts = np.full((len(words), width + 1), -1, dtype=np.int32)
        parts[np.arange(width + 1) < sizes[:, None]] = self.vocab.first_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks, into = self._rules(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(words))
        done: list[np.ndarray] = [None] * len(words)
        columns = np.arange(width + 1)
        while len(rows):
            at = ranks.argmin(axis=1)
            here = np.arange(len(rows))
            over = ranks[here, at] == _NONE
            if over.any():
                for k in np.flatnonzero(over).tolist():
                    done[rows[k]] = parts[k][parts[k] >= 0]
                go = ~over
                rows, parts, ranks, into, at = rows[go], parts[go], ranks[go], into[go], at[go]
                if not len(rows):
                    break
                here = np.arange(len(rows))
            parts[here, at] = into[here, at]
            # close the gap that the deleted boundary leaves
            source = np.minimum(columns + (columns > at[:, None]), width)
            parts = np.take_along_axis(parts, source, axis=1)
            parts[:, -1] = -1
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], width - 1), axis=1)
            into = np.take_along_axis(into, np.minimum(source[:, :-1], width - 1), axis=1)
            ranks[:, -1] = _NONE
            for side in (at, np.maximum(at - 1, 0)):
                ranks[here, side], into[here, side] = self._rules(parts[here, side], parts[here, side + 1])
        return done

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge one long word with a heap of pairs over linked parts."""
        parts = self.vocab.first_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rules: dict[tuple[int, int], tuple[int, int]] = {}

        def rule(a: int, b: int) -> tuple[int, int]:
            if (a, b) not in rules:
                rank, into = self._rules(np.array([a]), np.array([b]))
                rules[a, b] = int(rank[0]), int(into[0])
            return rules[a, b]

        heap = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < len(parts):
                rank, _ = rule(parts[k], parts[after[k]])
                if rank != _NONE:
                    heapq.heappush(heap, (rank, k, parts[k], parts[after[k]]))

        for k in range(len(parts) - 1):
            offer(k)
        while heap:
            _, k, a, b = heapq.heappop(heap)
            n = after[k]
            if parts[k] != a or n >= len(parts) or parts[n] != b:
                continue
            parts[k], parts[n] = rule(a, b)[1], -1
            after[k] = after[n]
            if after[n] < len(parts):
                before[after[n]] = k
            offer(k)
            offer(before[k])
        return np.array([p for p in parts if p >= 0], dtype=np.int32)


def _gather(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans of ``values`` end to end, and where each ends."""
    lengths = stops - starts
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)], ends


_ENCODERS: dict[str, Encoder] = {}


def _encoder(key: str, shared) -> Encoder:
    """This worker's encoder for a vocabulary, kept between tasks."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(shared.value)
    return _ENCODERS[key]


class Tokenizer:
    """Encodes and decodes columns with one tokenizer file, which only the Spark driver reads.

    ``path`` may be left out if TOKENIZER_DIR names the folder of the files.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        self.shared = spark.sparkContext.broadcast(load_vocabulary(self.path))

    def tokenize(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``ids``, the token ids of a text, and ``decoded``, the text that they stand for.

        They replace columns of those names. Null counts as an empty text. The
        string of a special token in a text gets that token's id.
        """
        kept = [c for c in docs.columns if c not in ("ids", "decoded")]
        key, shared = self.path, self.shared
        place = kept.index(text_col)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = _encoder(key, shared)
            for batch in batches:
                sizes = pc.binary_length(batch.column(place)).fill_null(0).to_numpy(zero_copy_only=False)
                for first, last in textscan.parts(sizes):
                    part = batch.slice(first, last - first)
                    ids, offsets = encoder.encode([t or "" for t in part.column(place).to_pylist()])
                    added = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                             pa.array(encoder.decode(ids, offsets), pa.string())]
                    yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "ids", "decoded"])

        fields = [docs.schema[c] for c in kept]
        schema = StructType([*fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
        return docs.select(*[col(c) for c in kept]).mapInArrow(run, schema)

    def decode(self, ids: Column) -> Column:
        """Text of token ids; null counts as no ids."""
        key, shared = self.path, self.shared

        @F.arrow_udf("string")
        def decoded(tokens: pa.Array) -> pa.Array:
            encoder, out = _encoder(key, shared), []
            sizes = pc.list_value_length(tokens).fill_null(0).to_numpy(zero_copy_only=False)
            for first, last in textscan.parts(sizes):
                flat = tokens[first:last].flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                out += encoder.decode(flat, np.concatenate([[0], np.cumsum(sizes[first:last])]))
            return pa.array(out, pa.string())

        return decoded(ids)
