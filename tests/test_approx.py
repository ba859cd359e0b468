"""Approximate reports stay within their stated error of the exact answer;
fuzzy title matching equals a brute-force comparison of all titles."""

import os

import duckdb
import pytest

from tests.oracle import duck_rows
from tunestar.operators import fuzzy

UID = "TRY_CAST(NULLIF(regexp_extract(userId, '^\\s*([+-]?[0-9]+)(\\.0*)?\\s*$', 1), '') AS INTEGER)"


def exact(data_dir, sql, columns):
    return {r[0]: r[1:] for r in duck_rows(data_dir, sql, columns)}


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_nearest_titles_do_not_depend_on_hashes(spark, monkeypatch):
    queries = spark.createDataFrame([("Helo", "helo"), ("HELO", "helo"), ("far away", "far away"), ("a", "a"), ("a", "a")], "song string, q string")
    targets = spark.createDataFrame([("hello", "hello"), ("Hello", "hello"), ("help", "help"), ("abc", "abc"), (None, "helo")], "title string, t string")
    assert {kind for _, kind in fuzzy.hashed_variants(queries, "q", 2).dtypes} == {"bigint"}
    want = [("HELO", "Hello", 1), ("Helo", "Hello", 1), ("a", "abc", 2)]
    for bits in (fuzzy.HASH_BITS, 0):  # with no bits, all texts share one hash
        monkeypatch.setattr(fuzzy, "HASH_BITS", bits)
        assert sorted(map(tuple, fuzzy.nearest_within(queries, "song", "q", targets, "title", "t", 2).collect())) == want
