"""Listener models: held-out quality, recommendation rules, dense ids."""

import os

from pyspark.sql import functions as F
from tunestar.operators.keys import with_dense_ids


def auc(pairs):
    pos = [s for label, s in pairs if label == 1]
    neg = [s for label, s in pairs if label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_dense_ids_have_no_gaps(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 3).alias("v"))
    ids = sorted(r["i"] for r in with_dense_ids(df, "i").collect())
    assert ids == list(range(1000))
