"""Modularity communities against joining the best two communities one at a time."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from ledgerloom.operators import communities as C
from ledgerloom.operators.communities import communities
from ledgerloom.plans import graph


def quality(edges, of):
    """Modularity, and the most that joining any two communities adds to it."""
    m = len(edges)
    out, into = Counter(of[s] for s, _ in edges), Counter(of[d] for _, d in edges)
    links = Counter((of[s], of[d]) for s, d in edges)
    groups = set(of.values())
    gains = [(links[a, b] + links[b, a]) / m - (out[a] * into[b] + out[b] * into[a]) / m ** 2
             for a, b in itertools.combinations(groups, 2)]
    return (sum(links[c, c] / m - out[c] * into[c] / m ** 2 for c in groups), max(gains, default=0))


def greedy(edges):
    m, of = len(edges), {v: v for e in edges for v in e}
    links, out, into = Counter(edges), Counter(s for s, _ in edges), Counter(d for _, d in edges)
    while True:
        gain = lambda p: ((links[p] + links[p[::-1]]) / m
                          - (out[p[0]] * into[p[1]] + out[p[1]] * into[p[0]]) / m ** 2)
        pairs = {tuple(sorted(p)) for p in links if p[0] != p[1]}
        if not pairs or gain(best := max(pairs, key=gain)) <= 0:
            return of
        name = lambda v: best[0] if v == best[1] else v
        of = {v: name(c) for v, c in of.items()}
        for counts in (out, into):
            counts[best[0]] += counts.pop(best[1], 0)
        joined = Counter()
        for (a, b), n in links.items():
            joined[name(a), name(b)] += n
        links = joined


def check(edges, rows):
    of = {r["id"]: r["community"] for r in rows}
    assert len(rows) == len(of) and of.keys() == {v for e in edges for v in e}
    for c in set(of.values()):
        assert c == min(v for v in of if of[v] == c)
    reached, gain = quality(edges, of)
    assert gain <= 1e-9
    assert reached >= 0.9 * quality(edges, greedy(edges))[0]


def test_payment_network(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    edges = {tuple(r) for r in graph.payments(spark, base).select("src", "dst").collect()}
    check(edges, graph.modularity_communities(spark, base).collect())


def test_star_chain_and_groups(spark):
    choose = random.Random(5)
    edges = ([(0, i) for i in range(60)] + [(3, 3)] + [(100 + i, 101 + i) for i in range(60)]
             + [(200 + g * 10 + choose.randrange(10), 200 + choose.randrange(10)
                 + 10 * (g if choose.random() < 0.8 else choose.randrange(6)))
                for g in range(6) for _ in range(50)])
    edges = {(f"{a:03}", f"{b:03}") for a, b in edges}
    table = spark.createDataFrame([*edges, *list(edges)[:5]], "src string, dst string")
    vertices = spark.createDataFrame(sorted({(v,) for e in edges for v in e}), "id string")
    check(edges, communities(vertices, table).collect())


def test_no_edges(spark):
    none = spark.createDataFrame([], "src string, dst string")
    alone = spark.createDataFrame([("b",), ("a",)], "id string")
    assert {tuple(r) for r in communities(alone, none).collect()} == {("a", "a"), ("b", "b")}
    assert communities(alone.limit(0), none).count() == 0


def test_links_are_counted_once_per_division(spark, monkeypatch):
    """Every edge travels for a count of the links, so there is one per sweep only."""
    rng = random.Random(1)
    made = {(f"v{rng.randrange(20)}", f"v{rng.randrange(20)}") for _ in range(60)}
    edges = spark.createDataFrame(sorted(made), "src string, dst string")
    count, counted = C._links, []
    monkeypatch.setattr(C, "_links", lambda *args: counted.append(1) or count(*args))
    ends = edges.selectExpr("inline(array(struct(src as id), struct(dst as id)))").distinct()
    assert communities(ends, edges, sweeps=2).count() == ends.count()
    assert len(counted) == 2
