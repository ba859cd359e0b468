"""Transitions, co-listening, artist similarity and PageRank."""

import numpy as np
import pytest
from tunestar.operators.graph import pagerank


def brute_pagerank(edges, damping=0.85, iterations=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(iterations):
        r = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_reports_unsettled_and_empty_graphs(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "c", 3)],
                                  "src string, dst string, weight long")
    with pytest.raises(ArithmeticError):
        pagerank(edges, tolerance=1e-12, max_iterations=5)
    assert pagerank(edges.limit(0)).count() == 0
