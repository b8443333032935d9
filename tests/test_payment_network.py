"""Circles, cores, reach and mutual reach in the payment graph against plain searches."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from ledgerloom.operators.graph import endpoints
from ledgerloom.operators.money_circles import money_circles
from ledgerloom.operators.mutual_reach import mutual_reach
from ledgerloom.operators.payment_network import payment_cores, payment_reach
from ledgerloom.plans import graph


def frame(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def random_pairs(seed, accounts, payments):
    """Payments with a hub, repeats and payments to oneself."""
    rng = random.Random(seed)
    name = lambda: "hub" if rng.random() < 0.2 else f"a{rng.randrange(accounts):03d}"
    return [(name(), name()) for _ in range(payments)]


def reached_from(start, payees, hops=None):
    seen, edge = {start}, {start}
    while edge and hops != 0:
        edge = {d for s in edge for d in payees[s]} - seen
        seen |= edge
        hops = None if hops is None else hops - 1
    return seen


def payees_of(pairs):
    payees = defaultdict(set)
    for s, d in pairs:
        payees[s].add(d)
    return payees


def plain_groups(pairs):
    """Mutual reach by walking forth and back from one account of each group."""
    forth, back = payees_of(pairs), payees_of([(d, s) for s, d in pairs])
    left, groups = sorted({v for e in pairs for v in e}), {}
    for v in left:
        if v not in groups:
            group = reached_from(v, forth) & reached_from(v, back)
            groups |= {w: (min(group), len(group)) for w in group}
    return groups


def plain_cores(pairs):
    """Core numbers by taking away the account with the fewest partners, one at a time."""
    partners = {v: set() for e in pairs for v in e}
    for s, d in pairs:
        if s != d:
            partners[s].add(d)
            partners[d].add(s)
    core, k = {}, 0
    while partners:
        v = min(partners, key=lambda x: len(partners[x]))
        k = max(k, len(partners[v]))
        core[v] = k
        for w in partners.pop(v):
            partners[w].discard(v)
    return core


def plain_circles(payments):
    paid = Counter()
    for s, d, amount in payments:
        if s != d and amount and amount > 0:
            paid[s, d] += amount
    payees = payees_of(paid)
    return {(a, b, c): min(paid[a, b], paid[b, c], paid[c, a])
            for a in list(payees) for b in payees[a] if b > a
            for c in payees.get(b, ()) if c > a and c != b and (c, a) in paid}


@pytest.fixture(scope="module")
def ledger_pairs(spark, data_dir):
    return [tuple(r) for r in graph.payment_pairs(spark, f"{data_dir}/sf0.001").collect()]


def chain(n):
    return [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(n)]


@pytest.mark.parametrize("pairs", [
    random_pairs(1, 60, 90), random_pairs(2, 200, 260), chain(1000),
    chain(1000) + [("c1000", "c0000")], [("x", "x"), ("y", "z"), ("z", "y")]],
    ids=["dense", "sparse", "chain", "ring", "small"])
def test_mutual_reach(spark, pairs):
    edges = frame(spark, pairs)
    got = {r[0]: (r[1], r[2]) for r in mutual_reach(endpoints(edges), edges).collect()}
    assert got == plain_groups(pairs)


def test_mutual_reach_of_a_ledger(spark, data_dir, ledger_pairs):
    got = graph.mutual_reach(spark, f"{data_dir}/sf0.001").collect()
    assert {r[0]: (r[1], r[2]) for r in got} == plain_groups(ledger_pairs)


def test_payment_cores(spark, data_dir, ledger_pairs):
    got = graph.payment_cores(spark, f"{data_dir}/sf0.001").collect()
    assert {r["id"]: r["core"] for r in got} == plain_cores(ledger_pairs)
    pairs = random_pairs(3, 40, 200) + [("alone", "alone")]
    edges = frame(spark, pairs)
    # Few edges per part: the hub is split over tasks.
    got = payment_cores(endpoints(edges), edges, per_part=10).collect()
    assert {r["id"]: r["core"] for r in got} == plain_cores(pairs)


def test_payment_reach(spark, data_dir, ledger_pairs):
    payees = payees_of(ledger_pairs)
    got = graph.payment_reach(spark, f"{data_dir}/sf0.001").collect()
    assert len(got) == 4 * len({v for e in ledger_pairs for v in e})
    for r in got:
        exact = len(reached_from(r["id"], payees, r["hops"]))
        assert abs(r["reach"] - exact) <= 0.1 * exact, r


def test_money_circles(spark, data_dir):
    rng = random.Random(4)
    made = [(s, d, rng.choice([None, 0, 5, 2 ** 62])) for s, d in random_pairs(5, 25, 400)]
    stored = graph.payments(spark, f"{data_dir}/sf0.001").select("src", "dst", "amount")
    for rows in (made, [tuple(r) for r in stored.collect()]):
        payments = spark.createDataFrame(rows, "src string, dst string, amount bigint")
        got = money_circles(payments).collect()
        assert {tuple(r[:3]): int(r["amount"]) for r in got} == plain_circles(rows)
        assert len(got) == len({tuple(r[:3]) for r in got}) > 0


def test_circles_at_a_hub_stay_few(spark):
    """Ten thousand accounts around one hub: no pairs of them are made."""
    spokes = [(a, b, 1) for i in range(10_000) for a, b in itertools.permutations(["hub", f"s{i}"])]
    payments = spark.createDataFrame(spokes, "src string, dst string, amount bigint")
    assert money_circles(payments).count() == 0


def test_no_payments(spark):
    none = frame(spark, [])
    for found in (mutual_reach, payment_cores, payment_reach):
        assert found(endpoints(none), none).count() == 0


def test_size_estimate_of_long_chains_stays_small(spark):
    """Spark's estimate of the result's size does not grow with the number of rounds."""
    ring = frame(spark, [(f"a{i:03}", f"a{(i + 1) % 100:03}") for i in range(100)])
    plan = mutual_reach(endpoints(ring), ring)._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes().bit_length() < 500
