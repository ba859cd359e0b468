"""Vector and archive operators against brute force, on small tables made for the tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm.near_vectors import _gatherings, near_duplicate_vectors
from tunestar.llm.vector_search import nearest_neighbours
from tunestar.llm.warc import read_archive, write_archive
from tunestar.session import new_run_dir

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rnd = np.random.default_rng(5)
    base = rnd.normal(size=(60, 24))
    made = [*rnd.normal(size=(200, 24))]
    made += [base[k % 60] + rnd.normal(size=24) * rnd.choice([0.02, 0.1, 0.2]) for k in range(300)]
    made += [made[0]] * 30
    out = [(k, [float(np.float32(x)) for x in v], k % 2 if k < 500 else 0) for k, v in enumerate(made)]
    odd = [None, [0.0] * 24, [1.0, None] + [0.5] * 22, [math.nan] * 24, [math.inf] + [1.0] * 23, [1.0, 2.0]]
    return out + [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(2000, out[0][1], None)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_near_duplicate_vectors_equal_brute_force(vectors, rows):
    able = [r for r in rows if r[0] < 1000]
    values = np.array([v for _, v, _ in able])
    values /= np.linalg.norm(values, axis=1)[:, None]
    labels = np.array([label for *_, label in able])
    linked = (values @ values.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    root = np.arange(len(able))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(able)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    got = {r["id"]: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(rows)
    assert all((got[k]["n_links"], got[k]["component"]) == (linked[k].sum(), root[k]) for k in range(len(able)))
    assert all((r["n_links"], r["component"], r["kept"]) == (0, k, True) for k, r in got.items() if k >= 1000)
    assert linked.any(axis=1).sum() > 50
    assert near_duplicate_vectors(vectors.where("false")).count() == 0


def test_near_pairs_are_found_among_vectors_with_a_common_direction(spark):
    rnd = np.random.default_rng(11)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    common = unit(rnd.normal(size=64))
    first = unit(2 * common + unit(rnd.normal(size=(2000, 64))))
    aside = rnd.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    second = 0.982 * first + math.sqrt(1 - 0.982 ** 2) * aside
    made = [(k, [float(x) for x in v], 0) for k, v in enumerate(np.vstack([first, second]))]
    got = {r["id"]: r["n_links"] for r in near_duplicate_vectors(spark.createDataFrame(made, SCHEMA)).collect()}
    assert [k for k in range(4000) if not got[k]] == []


def test_near_vectors_meet_in_a_bucket_that_an_unlike_vector_leads(spark):
    rnd = np.random.default_rng(2)
    leader, near = rnd.integers(0, 256, (2, 64)).astype(np.uint8)
    near[:2] = leader[:2]
    other = near.copy()
    other[2::2] ^= 1  # the near vectors share the first key only
    made = [(k, 0, bytearray(r.tobytes())) for k, r in enumerate((leader, near, other))]
    got = _gatherings(spark.createDataFrame(made, "id long, label int, code binary"), 2, 32).collect()
    assert {tuple(r) for r in got} == {(1, 1), (1, 2)}


def test_neighbours_equal_brute_force(vectors, rows):
    able = [r for r in rows if r[0] < 1000 or r[0] == 2000]
    ids, values = np.array([r[0] for r in able]), np.array([r[1] for r in able])
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=7, block=100)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    asked = [k for k in ids.tolist() if k % 20 == 0]
    assert sorted(got) == asked
    shared = 0
    for query in asked:
        exact = (values * values[ids == query][0]).sum(axis=1)
        best = [k for k in np.lexsort((ids, -exact)) if ids[k] != query][:7]
        shared += len({int(ids[k]) for k in best} & {k for k, _ in got[query]})
        assert all(score == pytest.approx(exact[ids == k][0]) for k, score in got[query])
    assert shared >= 0.98 * 7 * len(asked)
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_neighbours_among_vectors_of_several_lengths(spark):
    made = [(k, [float(k + 1)] * (2 + k % 3)) for k in range(30)]
    frame = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.where("vec_id < 6"), k=2, block=8).collect()
    best = lambda q: sorted((k for k, v in made if k != q and k % 3 == q % 3), reverse=True)[:2]
    assert {(r["query_id"], r["rank"], r["id"]) for r in found} == {(q, n + 1, k) for q in range(6) for n, k in enumerate(best(q))}


def test_archive_round_trip(spark):
    long_page, other = "<p>" + "é" * 700, "<b>" + "x" * 2000
    made = [(1, "http://a/ b\r\nX: y", long_page), (2, "http://a", long_page), (3, None, None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n"),
            (6, "u", other), (7, "u", "short"), (8, "u", "short"), (9, "u", long_page), (None, "u", other)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    folder = new_run_dir(spark, "test") + "/archive"
    manifest = write_archive(pages, folder, shard_bytes=3000, file_bytes=600)
    assert manifest.agg(F.sum("records")).first()[0] == len(made) and manifest.count() > 2
    got = {r["page_id"]: r for r in read_archive(spark, folder).collect()}
    assert len(got) == len(made)
    for page_id, _, html in made:
        raw, row = (html or "").encode(), got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 9) if page_id in (1, 2) else ("response", None))
        assert row["payload"] is None if page_id in (1, 2) else bytes(row["payload"]) == raw
    names = {r["file"] for r in manifest.collect()}
    again = new_run_dir(spark, "test") + "/archive"
    assert names == {r["file"] for r in write_archive(pages.repartition(4), again, shard_bytes=3000, file_bytes=600).collect()}
    empty = new_run_dir(spark, "test") + "/archive"
    write_archive(pages.where("false"), empty)
    assert read_archive(spark, empty).count() == 0


def test_far_off_and_missing_ids_do_not_crowd_a_shard(spark):
    made = [(k, "u", f"{k}" * 400) for k in range(60)] + [(10 ** 15, "u", "")] + [(None, f"u{k}", "x" * 900) for k in range(60)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    files = write_archive(pages, new_run_dir(spark, "test") + "/archive", shard_bytes=5000).collect()
    assert sum(r["records"] for r in files) == len(made)
    assert max(r["records"] for r in files) < 20
