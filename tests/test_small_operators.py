"""Building blocks that reports are put together from, on hand-made rows."""

from __future__ import annotations

import tempfile

from ledgerloom.operators import accounts as A
from ledgerloom.operators import graph as G
from ledgerloom.operators import patterns as P
from ledgerloom.operators.changelog import distinct_changes
from ledgerloom.operators.common import rounds_below
from ledgerloom.operators.flatten import payload_problems, valid_payloads
from ledgerloom.operators.lake import register_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_degrees_and_endpoints(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "a"), ("b", "c")],
                                  "src string, dst string")
    assert rows(G.in_degrees(edges)) == [("a", 1), ("b", 2), ("c", 1)]
    assert rows(G.out_degrees(edges)) == [("a", 3), ("b", 1)]
    assert [r[0] for r in rows(G.endpoints_all(edges))] == list("aaaabbbc")


def test_nodes_and_edges_of_one_kind(spark):
    nodes = spark.createDataFrame([("Account", "a"), ("Asset", "7")], "label string, id string")
    assert rows(G.nodes_by_label(nodes, "Asset")) == [("7",)]
    edges = spark.createDataFrame([("PAYMENT", 1), ("ASSET_FREEZE", 2)], "edge_type string, n int")
    assert rows(G.edges_of_type(edges, "PAYMENT")) == [("PAYMENT", 1)]
    txns = spark.createDataFrame([(1, "a"), (4, "b"), (None, "c")], "typeenum int, txid string")
    assert rows(G.of_type(txns, 4)) == [(4, "b")]


def test_account_lists(spark):
    accounts = spark.createDataFrame(
        [("b", 5, False), ("a", 5, True), ("c", 9, False)],
        "addr string, microalgos bigint, deleted boolean")
    assert [r["addr"] for r in A.holders_sorted(accounts, 2).collect()] == ["c", "a"]
    assert [r["addr"] for r in A.deleted_accounts(accounts).collect()] == ["a"]


def test_small_payment_senders_add_up_their_pairs(spark):
    pairs = spark.createDataFrame([("a", "b", 3), ("a", "c", 4), ("d", "b", 1)],
                                  "senderAccount string, receiverAccount string, rel_count bigint")
    assert rows(P.small_payment_senders(pairs)) == [("a", 7), ("d", 1)]


def test_round_limit_and_copies(spark):
    log = spark.createDataFrame([(1, 10), (1, 10), (2, 11)], "round bigint, cdc_lsn bigint")
    assert rows(rounds_below(log, 2)) == [(1, 10), (1, 10)]
    assert rows(distinct_changes(log)) == [(1, 10), (2, 11)]


def test_payloads_are_valid_or_reported(spark):
    # Texts made up for the test, most of them deliberately broken.
    texts = ['{"txn": {"snd": "A"}}', '{"txn": {"snd": "A"}} more', "{'txn': {}}", '{"txn": 5}',
             '{"txn": "{x"}', '{"other": 1}', "", None]
    txns = spark.createDataFrame([(i, 0, "t", i, t) for i, t in enumerate(texts)],
                                 "round int, intra int, txid string, cdc_lsn int, txn string")
    assert [r["round"] for r in valid_payloads(txns).collect()] == [0]
    reasons = {r["round"]: r["reason"] for r in payload_problems(txns).collect()}
    assert reasons == {1: "invalid_json", 2: "invalid_json", 3: "missing_txn", 4: "missing_txn",
                       5: "missing_txn", 6: "invalid_json", 7: "invalid_json"}


def test_named_table_reads_its_folder(spark):
    path = tempfile.mkdtemp(prefix="named-") + "/t"
    spark.range(3).write.parquet(path)
    register_table(spark, "named_rows", path)
    assert spark.table("named_rows").count() == 3
    spark.sql("DROP TABLE named_rows")
