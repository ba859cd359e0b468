"""Passage removal, clustering and whitening against brute force, on small tables made for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import passages, queries
from tunestar.llm.clusters import cluster
from tunestar.llm.grid import on_grid
from tunestar.llm.passages import remove_repeated_passages
from tunestar.llm.whitening import whiten

ODD = [None, [], [1.0, None] + [0.5] * 6, [math.nan] * 8, [math.inf] + [1.0] * 7, [1.0, 2.0]]


def brute_passages(rows, size):
    seen, out = set(), {}
    for key, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - size + 1):
            window = raw[at:at + size]
            if window in seen:
                gone[at:at + size] = [True] * size
            seen.add(window)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[key] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), spans)
    return out


def prose(rnd, words):
    return " ".join("".join(rnd.choice("aeioutnrslé") for _ in range(rnd.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up prose that shares passages, whole copies and texts that repeat themselves."""
    rnd = random.Random(3)
    shared = [prose(rnd, rnd.randint(15, 80)) for _ in range(12)]
    made = [None, "", "x" * 99, "x" * 100, "x" * 5000, "abcdefghij " * 700, prose(rnd, 20_000), "x" * 150]
    while len(made) < 300:
        text = prose(rnd, rnd.randint(1, 120))
        kind = rnd.random()
        if kind < 0.5:
            text += rnd.choice(["", " ", "\n"]) + rnd.choice(shared)[rnd.randint(0, 40):] + prose(rnd, rnd.randint(1, 60))
        elif kind < 0.6:
            text = made[-1]
        elif kind < 0.7:
            text = rnd.choice(shared) + " " + rnd.choice(shared) + text
        made.append(text)
    return list(enumerate(made))


@pytest.mark.parametrize("size, crowd, batches", [(100, 4096, 4), (100, 2, 3), (40, 4096, 1)])
def test_passages_equal_brute_force(spark, texts, monkeypatch, size, crowd, batches):
    monkeypatch.setattr(passages, "CROWD", crowd)
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, kept string").repartition(3)
    got = {r["id"]: (bytes(r["kept"]), *r[2:]) for r in remove_repeated_passages(docs, size=size, batches=batches).collect()}
    assert got == brute_passages(texts, size)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("suffixes_")]


def test_passages_of_rows_that_share_or_lack_an_id(spark):
    text = prose(random.Random(1), 40)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r["id"] or 0, r["n_removed"]) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, len(text.encode()))]
    assert remove_repeated_passages(docs.where("false")).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rnd = np.random.default_rng(4)
    made = [[float(np.float32(x)) for x in v] for v in rnd.normal(size=(400, 8)) * rnd.choice([0.1, 1, 30], size=(400, 1))]
    made += [made[5]] * 40
    return made, spark.createDataFrame([*enumerate(made), *((1000 + k, v) for k, v in enumerate(ODD))],
                                       "vec_id long, embedding array<float>").repartition(3).cache()


def test_clusters_equal_brute_force(spark, vectors):
    made, frame = vectors
    points = np.floor(64 * np.array(made)).astype(np.int64)
    order = sorted(range(len(made)), key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = points[order[:12]].copy()
    for step in range(4):
        far = ((points[:, None] - centroids) ** 2).sum(axis=2)
        best, least = far.argmin(axis=1), far.min(axis=1)
        for k in set(best.tolist()) if step < 3 else ():
            centroids[k] = points[best == k].sum(axis=0) // (best == k).sum()
    got = {r["id"]: tuple(r)[1:] for r in cluster(frame, size=8, clusters=12).collect()}
    assert got == {k: (b, least[k], least[best == b].sum(), least.sum(), centroids[b].tolist()) for k, b in enumerate(best.tolist())}
    assert cluster(frame.where("false"), size=8).count() == 0
    alike = cluster(frame.where("vec_id >= 400"), size=8, clusters=3).select("cluster", "distance").distinct().collect()
    assert [tuple(r) for r in alike] == [(0, 0)]


def test_whitening_equals_a_local_one(spark, vectors):
    made, frame = vectors
    rows = frame.select("vec_id", on_grid(F.col("embedding"), 64, shift=1_000_000).alias("x"))
    points = np.floor(64 * np.array(made)).astype(np.int64) + 1_000_000
    fit = np.unique(points, axis=0)
    off = points * len(fit) - fit.sum(axis=0)
    centred = (fit * len(fit) - fit.sum(axis=0)) / len(fit)
    values, turns = np.linalg.eigh(centred.T @ centred / len(fit))
    want = off / len(fit) @ turns[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = whiten(rows, components=5).orderBy("id", "component").collect()
    got = np.array([r["whitened"] for r in found]).reshape(len(made), 5)
    assert np.allclose(got * np.sign(got[0]) * np.sign(want[0]), want)
    assert [r["deviation"] for r in found[::5]] == (off ** 2).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in found[:5]], values[::-1][:5] / values.sum())
    assert {r["n"] for r in found} == {len(fit)} and found[0]["identity_error"] < 1e-6
    assert whiten(rows.where("false")).count() == 0
    assert whiten(rows.where("vec_id >= 400 and vec_id < 440")).count() == 0  # equal vectors have no variance


def test_queries_count_bytes_and_digest_what_is_left(spark, tmp_path):
    text = "é" * 80
    spark.createDataFrame([(3, text), (4, text), (5, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.documents_without_repeated_passages(spark, str(tmp_path)).collect()}
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    # the second window of a text of one repeated character starts earlier in the same text
    assert got == {3: (160, 158, 1, digest(text.encode()[:2])), 4: (160, 160, 1, digest(b"")), 5: (0, 0, 0, digest(b""))}
