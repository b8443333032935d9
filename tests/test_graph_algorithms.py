"""Iterative graph algorithms against brute-force solutions on small graphs.

The graphs include a self-loop, parallel edges, a vertex without out-edges
(dangling) and an isolated pair, so every special case of the update rules
is exercised.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import graph_algorithms as GA

EDGES = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "a"),
         ("a", "e"), ("f", "g"), ("g", "f"), ("b", "e")]
VERTS = sorted({x for e in EDGES for x in e})


def frames(spark, edges=EDGES, verts=VERTS):
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in verts], "id string")
    return v, e


def brute_pagerank(edges, verts, reset=0.15):
    n = len(verts)
    ix = {v: i for i, v in enumerate(verts)}
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, d in edges:
        m[ix[d], ix[s]] += 1
        out[ix[s]] += 1
    p = np.full(n, 1 / n)
    for _ in range(5000):
        dangling = p[out == 0].sum()
        contrib = m @ np.where(out > 0, p / np.where(out > 0, out, 1), 0)
        p = reset / n + (1 - reset) * (contrib + dangling / n)
    return dict(zip(verts, p))


@pytest.mark.parametrize("per_part", [GA.EDGES_PER_PART, 1])
def test_pagerank_matches_fixed_point(spark, per_part):
    v, e = frames(spark)
    got = {r["id"]: r["pagerank"] for r in GA.pagerank(v, e, per_part=per_part).collect()}
    want = brute_pagerank(EDGES, VERTS)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-7)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_edges_of_a_hub_are_split_over_tasks(spark):
    rows = spark.range(2_000).selectExpr("'hub' AS src", "string(id) AS dst").union(
        spark.range(50).selectExpr("string(id) AS src", "'hub' AS dst"))
    stored = GA._StoredEdges(rows, "src", "hub_test", per_part=100)
    state = spark.createDataFrame([("hub", 1.0)], "src string, a double")
    joined = stored.join(state)
    assert joined.count() == 2_000
    tasks = stored.rows.where("src = 'hub'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 1_000


def test_pagerank_empty_graph(spark):
    v = spark.createDataFrame([], "id string")
    e = spark.createDataFrame([], "src string, dst string")
    assert GA.pagerank(v, e).collect() == []


def brute_eigenvector(edges, verts, steps=20, tol=1e-7):
    n = len(verts)
    ix = {v: i for i, v in enumerate(verts)}
    a = np.zeros((n, n))
    for s, d in edges:
        a[ix[s], ix[d]] += 1
    x = np.full(n, 1 / n)
    for _ in range(steps):
        y = x + a.T @ x
        nxt = y / np.linalg.norm(y)
        done = np.max(np.abs(nxt - x)) <= tol
        x = nxt
        if done:
            break
    return dict(zip(verts, x))


@pytest.mark.parametrize("per_part", [GA.EDGES_PER_PART, 1])
def test_eigenvector_matches_brute_force(spark, per_part):
    v, e = frames(spark)
    got = {r["id"]: r["score"] for r in GA.eigenvector_centrality(v, e, per_part=per_part).collect()}
    want = brute_eigenvector(EDGES, VERTS)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12)


def brute_lpa(edges, verts, rounds=5):
    labels = {v: v for v in verts}
    nbrs = {v: {} for v in verts}
    for s, d in edges:
        if s == d:
            continue
        nbrs[s][d] = nbrs[s].get(d, 0) + 1
        nbrs[d][s] = nbrs[d].get(s, 0) + 1
    for _ in range(rounds):
        new = {}
        for v in verts:
            if not nbrs[v]:
                new[v] = labels[v]
                continue
            w = {}
            for u, k in nbrs[v].items():
                w[labels[u]] = w.get(labels[u], 0) + k
            best = max(w.values())
            new[v] = min(lbl for lbl, c in w.items() if c == best)
        labels = new
    return labels


@pytest.mark.parametrize("per_part", [GA.EDGES_PER_PART, 1])
def test_label_propagation_matches_brute_force(spark, per_part):
    edges = EDGES + [("h", "h")]
    verts = sorted({x for e in edges for x in e})
    v, e = frames(spark, edges, verts)
    got = {r["id"]: r["label"] for r in GA.label_propagation(v, e, per_part=per_part).collect()}
    assert got == brute_lpa(edges, verts)


def test_community_outputs(spark):
    labels = spark.createDataFrame([("x", "L1"), ("y", "L1"), ("z", "L2")], "id string, label string")
    sizes = {r["label"]: r["size"] for r in GA.community_sizes(labels).collect()}
    assert sizes == {"L1": 2, "L2": 1}
    members = {r["label"]: r["members"] for r in GA.community_members(labels).collect()}
    assert members == {"L1": ["x", "y"], "L2": ["z"]}
