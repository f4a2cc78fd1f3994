"""PageRank agrees with a dense power iteration on the same transition graph."""

from __future__ import annotations

import os

import numpy as np
import pytest

from playlog.operators.graph import pagerank
from playlog.plans import graph


def _dense_pagerank(edges, damping=0.85, rounds=500):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges}, key=repr)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[index[d], index[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        r = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
    return {node: r[i] for node, i in index.items()}


def test_made_up_graph_with_a_dangling_node(spark):
    rows = [("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0), ("c", "a", 1.0), ("a", "d", 3.0)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(rows, "src string, dst string, weight double")).collect()}
    want = _dense_pagerank(rows)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-8


def test_a_node_without_name_keeps_its_rank(spark):
    rows = [("a", None, 1.0), (None, "b", 1.0), ("b", "a", 1.0)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(rows, "src string, dst string, weight double")).collect()}
    assert got == {node: pytest.approx(1 / 3) for node in ("a", "b", None)}
