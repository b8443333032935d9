"""The stored payment projection against the transactions that it comes from."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerloom.operators import graph as G
from ledgerloom.operators import projection as J
from ledgerloom.operators.graph_algorithms import eigenvector_centrality
from ledgerloom.plans import graph
from ledgerloom.plans.inputs import account_nodes, flat_txns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_projection_and_importance(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    flat = flat_txns(spark, base)
    pairs = Counter((r["src"], r["dst"]) for r in G.payment_edges(flat).collect())
    ids = {r["id"] for r in account_nodes(flat).collect()}
    projection = graph.payment_projection(spark, base)
    assert {(r["src"], r["dst"]): r["k"] for r in J.payers(projection).collect()} == pairs
    found = [r["id"] for r in J.accounts(projection).collect()]
    assert len(found) == len(ids) and set(found) == ids

    rows = {r["account"]: r for r in J.account_importance(projection).collect()}
    assert set(rows) == ids
    sent, paid, received, paid_by = Counter(), Counter(), Counter(), Counter()
    for (a, b), k in pairs.items():
        sent[a] += k
        paid[a] += 1
        received[b] += k
        paid_by[b] += 1
    for i, r in rows.items():
        assert (r["sent"], r["paid"], r["received"], r["paid_by"]) == (
            sent[i], paid[i], received[i], paid_by[i])
    plain = eigenvector_centrality(account_nodes(flat), G.payment_edges(flat)).collect()
    assert {r["id"]: r["score"] for r in plain} == pytest.approx(
        {i: r["eigenvector"] for i, r in rows.items()})


def test_importance_without_transactions(spark):
    empty = spark.createDataFrame([], "src string, dst string, k long")
    assert J.account_importance(empty).count() == 0
