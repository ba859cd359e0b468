"""License notices in documents: fixed phrases, and an exact set-similarity join with notices.

The join finds every block of text that holds at least a given share of the
words of a notice. Words are ordered by how often they occur in all documents,
rarest first. To reach the share, a block must hold one of a notice's few
rarest words, so only blocks around such words are compared. The place of the
first shared word in the order and the number of words in the block bound the
overlap further, before it is counted. Of notices that differ in few words, a
block quotes the one that is closest to its passage.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm import textscan
from tunestar.llm.columns import col

# Phrases that name a license, by label.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Ways to write what a Creative Commons license asks for beyond attribution, by the label's part.
TERMS = {
    "nc": ("noncommercial", "non commercial"),
    "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "no derivatives", "noderivs"),
}


def creative_commons() -> tuple[tuple[str, str], ...]:
    """Notices of the six Creative Commons licenses, one for each way to write their terms."""
    return tuple(
        ("-".join(["cc-by", *terms]), " ".join(["this work is licensed under a creative commons attribution", *spelled,
                                                "4 0 international license"]))
        for terms in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd"))
        for spelled in itertools.product(*(TERMS[t] for t in terms)))


# Words of the standard notices of common licenses, by label.
NOTICES = (
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero "
             "general public license as published by the free software foundation"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public "
              "license 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
             "general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    *creative_commons(),
)

SHARE = 0.8


def _words(texts: pa.Array) -> Iterator[textscan.Words]:
    for data, offsets in textscan.slices(*textscan.flat_bytes(texts)):
        yield textscan.words(textscan.lower_ascii(data), offsets, textscan.alphanumeric())


def _hashes(text: str) -> np.ndarray:
    return np.array([textscan.hash_of(w) for w in text.split()], dtype=np.uint64)


def _member(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``values`` that are in sorted ``wanted``, and where they are there."""
    at = np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)
    found = np.flatnonzero(wanted[at] == values)
    return found, at[found]


def word_frequencies(docs: DataFrame, text_col: str, words: np.ndarray) -> np.ndarray:
    """How often each of some sorted word hashes occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), dtype=np.int64)
        for batch in batches:
            for part in _words(batch.column(0)):
                total += np.bincount(_member(part.hashes, words)[1], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    counted = docs.select(col(text_col)).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(words), dtype=np.int64)
    for row in counted.collect():  # one row per word of the notices
        out[row["word"]] = row["n"]
    return out


class Notices:
    """Notices as word sets in the global order, rarest words first."""

    def __init__(self, notices, words: np.ndarray, frequencies: np.ndarray, share: float):
        rank = np.empty(len(words), dtype=np.int64)
        rank[np.lexsort((words, frequencies))] = np.arange(len(words))
        self.words, self.rank = words, rank
        self.labels = [label for label, _ in notices]
        self.sets = [np.sort(rank[np.searchsorted(words, np.unique(_hashes(text)))]) for _, text in notices]
        self.needed = [math.ceil(share * len(s) - 1e-9) for s in self.sets]
        # a block that misses all of these words cannot hold enough of the others
        self.prefixes = [s[:len(s) - n + 1] for s, n in zip(self.sets, self.needed)]
        self.lengths = [len(text.split()) for _, text in notices]
        self.step = max(self.lengths)
        self.leading = np.zeros((len(notices), len(words)), dtype=bool)
        for leads, prefix in zip(self.leading, self.prefixes):
            leads[prefix] = True
        self.leads_any = self.leading.any(axis=0)

    def _held(self, notice: int, held: np.ndarray) -> float:
        """Share of a notice's words among a block's different words, or 0 if it is below the threshold."""
        own, needed = self.sets[notice], self.needed[notice]
        if len(held) < needed:
            return 0.0
        place = np.flatnonzero(np.isin(own, held[:len(held) - needed + 1]))
        if not len(place) or len(own) - place[0] < needed:
            return 0.0
        overlap = len(np.intersect1d(own, held, assume_unique=True))
        return overlap / len(own) if overlap >= needed else 0.0

    def _closest_passage(self, notice: int, block: np.ndarray) -> tuple[float, int]:
        """Largest Jaccard similarity of a notice with a passage of its length, and where that begins."""
        passages = np.sort(np.lib.stride_tricks.sliding_window_view(block, self.lengths[notice]), axis=1)
        fresh = np.ones(passages.shape, dtype=bool)
        fresh[:, 1:] = (passages[:, 1:] != passages[:, :-1]) | (passages[:, 1:] < 0)
        shared = (fresh & np.isin(passages, self.sets[notice])).sum(axis=1)
        alike = shared / (fresh.sum(axis=1) + len(self.sets[notice]) - shared)
        return float(alike.max()), int(alike.argmax())

    def _quoted(self, found: dict[int, float], block: np.ndarray) -> Iterator[tuple[int, float]]:
        """Which of the notices whose words a block holds it quotes.

        Notices that differ in a word or two are often held together. The one
        closest to a passage is quoted there, the earliest first, as the end of one
        notice and the beginning of the next may look like a third. Without that
        passage, the block may still hold others.
        """
        while found:
            closest = {k: self._closest_passage(k, block) for k in found}
            best = max(found, key=lambda k: (closest[k][0], -closest[k][1], len(self.sets[k])))
            yield best, found[best]
            block = block.copy()
            block[closest[best][1]:closest[best][1] + self.lengths[best]] = -1
            held = np.unique(block[block >= 0])
            found = {k: share for k in found if (share := self._held(k, held))}

    def holding_blocks(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, dict[int, float]]]:
        """Blocks of a document that hold enough words of a notice, with the share of each such notice.

        Blocks are twice as long as the longest notice and begin every half
        block, so every passage as long as a notice lies within one. A block is
        given as the place of each word in the global order, or -1 for other words.
        """
        at, which = _member(hashes, self.words)
        ranks = self.rank[which]
        rare = np.flatnonzero(self.leads_any[ranks])
        sought: dict[int, set[int]] = {}
        for notice in np.flatnonzero(self.leading[:, ranks[rare]].any(axis=1)).tolist():
            places = at[rare[self.leading[notice, ranks[rare]]]] // self.step
            for block in np.unique(np.concatenate([places, places - 1])).tolist():
                sought.setdefault(block, set()).add(notice)
        for block, notices in sorted(sought.items()):
            first, last = np.searchsorted(at, (block * self.step, (block + 2) * self.step))
            held = np.unique(ranks[first:last])
            found = {k: share for k in sorted(notices) if (share := self._held(k, held))}
            if found:
                words = np.full(2 * self.step, -1)
                words[at[first:last] - block * self.step] = ranks[first:last]
                yield words, found

    def search(self, hashes: np.ndarray) -> dict[str, float]:
        """Largest share of each notice held by a block of one document's words that quotes it."""
        quoted: dict[str, float] = {}
        for block, found in self.holding_blocks(hashes):
            for notice, share in self._quoted(found, block):
                label = self.labels[notice]
                quoted[label] = max(quoted.get(label, 0.0), share)
        return quoted


def _phrase_places(part: textscan.Words, phrase: np.ndarray) -> np.ndarray:
    """Positions in a batch's words where a phrase begins within one document."""
    if len(part.hashes) < len(phrase):
        return np.zeros(0, np.int64)
    at = np.flatnonzero(part.hashes[:len(part.hashes) - len(phrase) + 1] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[part.hashes[at + k] == phrase[k]]
    ends = part.offsets[np.searchsorted(part.offsets, at, side="right")]
    return at[at + len(phrase) <= ends]


def license_notices(docs: DataFrame, text_col: str = "text", phrases=PHRASES, notices=NOTICES,
                    share: float = SHARE) -> Column:
    """Column of the licenses that a text of ``docs`` names or quotes.

    A struct of ``n_words``, ``n_phrases`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (where the first and last of them begin, in
    words from 0; else null), ``phrase_labels``, ``labels`` (with those of
    notices of which a block holds at least ``share`` of the words and quotes no
    similar notice more closely) and ``score``
    (1 for a phrase, else the largest share found, else 0). Words are runs of
    digits, letters and non-ASCII characters, A-Z as a-z. Null counts as empty.
    """
    words = np.unique(np.concatenate([_hashes(text) for _, text in notices]))
    known = Notices(notices, words, word_frequencies(docs, text_col, words), share)
    shared = SparkContext.getOrCreate().broadcast((known, [(label, _hashes(text)) for label, text in phrases]))

    @F.arrow_udf("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
                 "labels array<string>, score double")
    def scanned(texts: pa.Array) -> pa.Array:
        known, sought = shared.value
        rows = []
        for part in _words(texts):
            first = len(rows)
            rows += [{"n_words": n, "n_phrases": 0, "phrase_labels": set(), "score": 0.0}
                     for n in np.diff(part.offsets).tolist()]
            for label, phrase in sought:
                places = _phrase_places(part, phrase)
                owners = np.searchsorted(part.offsets, places, side="right") - 1
                for k, place in zip(owners.tolist(), (places - part.offsets[owners]).tolist()):
                    row = rows[first + k]
                    row["n_phrases"] += 1
                    row["phrase_labels"].add(label)
                    row["first_word"] = min(place, row.get("first_word", place))
                    row["last_word"] = max(place, row.get("last_word", place))
                    row["score"] = 1.0
            for k in range(len(part.offsets) - 1):
                row = rows[first + k]
                quoted = known.search(part.hashes[part.offsets[k]:part.offsets[k + 1]])
                row["labels"] = sorted(row["phrase_labels"] | quoted.keys())
                row["phrase_labels"] = sorted(row["phrase_labels"])
                row["score"] = max([row["score"], *quoted.values()])
        kind = pa.struct([("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()),
                          ("last_word", pa.int64()), ("phrase_labels", pa.list_(pa.string())),
                          ("labels", pa.list_(pa.string())), ("score", pa.float64())])
        return pa.array(rows, kind)

    return scanned(col(text_col))
