"""Vectorised scans over the UTF-8 bytes of a batch of texts.

The word splits used here separate words at ASCII characters only, so they can
run on bytes: every byte of a non-ASCII character is 0x80 or above. A batch is
one flat byte array with document offsets; words come back as flat arrays with
word offsets per document, and each word as a 64-bit hash. Working memory
besides the batch itself is bounded, however long a text is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE_BYTES = (0x20, *range(0x09, 0x0E))

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


@dataclass
class Words:
    """Words of a batch: byte spans, hashes, and where each document's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the offsets of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased; every other byte as it is."""
    return _lower_table()[data]


@lru_cache(maxsize=1)
def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def space_separated() -> np.ndarray:
    """Which bytes belong to words that white space separates."""
    table = np.ones(256, dtype=bool)
    table[list(SPACE_BYTES)] = False
    return table


def alphanumeric() -> np.ndarray:
    """Which bytes belong to words of 0-9, a-z (after lower-casing) and non-ASCII text."""
    table = np.zeros(256, dtype=bool)
    table[48:58] = table[97:123] = table[128:] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for one slice."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(_SLICE + 1, b, dtype=np.uint64) for b in (_BASE, inverse))
    up[0] = down[0] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of ``inside`` bytes within each document, with their hashes."""
    starts, ends = _runs(data, offsets, inside)
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def _runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    member = inside[data]
    before = np.empty_like(member)
    before[0], before[1:] = False, member[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    starts = np.flatnonzero(member & ~before)
    after = before
    after[-1], after[:-1] = False, member[1:]
    after[edges - 1] = False
    return starts, np.flatnonzero(member & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; spans are ascending and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    up, down = _powers()
    first = 0
    with np.errstate(over="ignore"):
        while first < len(starts):
            base = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, base + _SLICE, side="right")))
            if ends[first] - base > _SLICE:
                out[first] = _long_hash(data[base:ends[first]])
            else:
                codes = _byte_codes()[data[base:ends[last - 1]]]
                codes *= up[:len(codes)]
                sums = np.zeros(len(codes) + 1, dtype=np.uint64)
                np.cumsum(codes, out=sums[1:])
                s, e = starts[first:last] - base, ends[first:last] - base
                out[first:last] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
            first = last
    return out


def _long_hash(data: np.ndarray) -> np.uint64:
    """Hash of a span longer than one slice, slice by slice."""
    up, _ = _powers()
    total, scale = np.uint64(0), np.uint64(1)
    for at in range(0, len(data), _SLICE):
        codes = _byte_codes()[data[at:at + _SLICE]]
        total = total + scale * np.sum(codes * up[:len(codes)], dtype=np.uint64)
        scale = scale * up[_SLICE]
    return mix(np.array([total + np.uint64(len(data))]))[0]


def hash_of(text: str) -> np.uint64:
    """The hash that ``words`` gives to this word."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    return span_hashes(raw, np.array([0]), np.array([len(raw)]))[0]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words of one document.

    A document of fewer words is one shingle; one without words has none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    with np.errstate(over="ignore"):
        run = hashes[:len(hashes) - size + 1].copy()
        for k in range(1, size):
            run = mix(run * np.uint64(0xD6E8FEB86659FD93) + hashes[k:len(hashes) - size + 1 + k])
    return np.unique(run)


def parts(sizes: np.ndarray, limit: int = 1 << 20):
    """Ranges of rows of at most ``limit`` in total size, or one row if that is larger."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def slices(data: np.ndarray, offsets: np.ndarray, limit: int = 1 << 20):
    """Parts of a batch of at most ``limit`` bytes each, or one document if that is longer."""
    for first, last in parts(np.diff(offsets), limit):
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
