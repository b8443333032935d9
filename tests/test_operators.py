"""Operators on small hand-made rows, odd cases included."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.units import base64_to_hex, round_bucket, utc_text
from ledgerloom.operators import accounts as A
from ledgerloom.operators import graph as G
from ledgerloom.operators import patterns as P
from ledgerloom.operators.changelog import current_rows, change_counts
from ledgerloom.operators.flatten import compact_records, flatten_asset, flatten_txn, payload_problems
from ledgerloom.operators.histograms import linear_histogram, log_histogram, log_histogram_with_zero
from ledgerloom.schemas import FLAT_TXN_COLUMNS, TXN_LOG


def txn_rows(spark, rows):
    """rows: (round, intra, typeenum, asset, txn json text or None, op, lsn)."""
    data = [(r, i, f"T{r}-{i}", t, a, txt, "{}", op, lsn, None, None)
            for r, i, t, a, txt, op, lsn in rows]
    return spark.createDataFrame(data, TXN_LOG)


def pay(snd, rcv=None, amt=None, close=None, **extra):
    body = {"snd": snd, "type": "pay", "fee": 1000}
    if rcv is not None:
        body["rcv"] = rcv
    if amt is not None:
        body["amt"] = amt
    if close is not None:
        body["close"] = close
    body.update(extra)
    return json.dumps({"rr": 0, "sig": "s", "txn": body})


def test_current_rows_latest_version_and_deletes(spark):
    rows = [(1, 0, 1, 0, pay("A", "B", 5), "c", 10),
            (1, 0, 1, 0, pay("A", "B", 7), "u", 12),
            (1, 0, 1, 0, pay("A", "B", 7), "u", 12),     # redelivered copy
            (1, 1, 1, 0, pay("A", "B", 1), "c", 11),
            (1, 1, 1, 0, None, "d", 13),                  # deleted
            (2, 0, 1, 0, None, "d", 20),
            (2, 0, 1, 0, pay("C", "D", 3), "c", 21)]      # re-inserted after delete
    cur = current_rows(txn_rows(spark, rows), ["round", "intra"])
    got = sorted((r["round"], r["intra"], r["cdc_lsn"]) for r in cur.collect())
    assert got == [(1, 0, 12), (2, 0, 21)]
    counts = {r["round"]: (r["n_changes"], r["n_deletes"]) for r in
              change_counts(txn_rows(spark, rows), ["round"]).collect()}
    assert counts == {1: (4, 1), 2: (2, 1)}


def test_flatten_odd_payloads(spark):
    big = '{"rr": 1, "txn": {"snd": " Pad ", "amt": 99999999999999999999, "afrz": "yes", ' \
          '"apar": {"t": 1, "an": "é"}, "apaa": ["x", "y"], "note": "日本"}}'
    rows = [(1, 0, 1, 0, big, "c", 1),
            (1, 1, 1, 0, '{"rr": 5, "txn": {"snd": "A"', "c", 2),   # truncated (invalid) JSON
            (1, 2, 1, 0, '{"rr": 5, "txn": "not an object"}', "c", 3),
            (1, 3, 4, 7, json.dumps({"txn": {"snd": "A", "arcv": "A", "aamt": 0}}), "c", 4)]
    flat = flatten_txn(txn_rows(spark, rows))
    assert flat.columns == FLAT_TXN_COLUMNS
    got = {r["intra"]: r for r in flat.collect()}
    assert len(got) == 4
    assert got[0]["txn_snd"] == " Pad " and got[0]["txn_amt"] is None
    assert got[0]["txn_afrz"] is None and got[0]["txn_note"] == "日本"
    assert json.loads(got[0]["txn_apar"]) == {"t": 1, "an": "é"}
    assert json.loads(got[0]["txn_apaa"]) == ["x", "y"]
    assert all(got[1][c] is None for c in FLAT_TXN_COLUMNS[6:])
    assert got[2]["rr"] == 5 and got[2]["txn_snd"] is None
    assert got[3]["txn_aamt"] == 0
    problems = {r["intra"]: r["reason"] for r in payload_problems(txn_rows(spark, rows)).collect()}
    assert problems == {1: "invalid_json", 2: "missing_txn"}
    records = {r["intra"]: json.loads(r["record"]) for r in compact_records(flat).collect()}
    assert "txn_rcv" not in records[0] and records[3]["txn_aamt"] == 0
    assert records[0]["txn_apar"] == got[0]["txn_apar"]


def test_flatten_asset_keeps_large_totals(spark):
    rows = [(1, "C", '{"t": 18446744073709551615, "dc": 2, "an": "  Ünï  ", "df": false}', False, 5, None),
            (2, "C", "{}", True, 6, 9), (3, "C", '{"t": 1', False, 7, None)]
    df = spark.createDataFrame(rows, "index bigint, creator_addr string, params string, "
                                     "deleted boolean, created_at bigint, closed_at bigint")
    got = {r["index"]: r for r in flatten_asset(df).collect()}
    assert int(got[1]["t"]) == 2 ** 64 - 1 and got[1]["an"] == "  Ünï  " and got[1]["df"] is False
    assert got[2]["t"] is None and got[3]["t"] is None


def test_units_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.range(1).select(
            utc_text(F.lit(1640995200)).alias("t"), round_bucket(F.lit(15000)).alias("b1"),
            round_bucket(F.lit(14999)).alias("b2"), base64_to_hex(F.lit("AAEC")).alias("h"),
            base64_to_hex(F.lit("not base64!")).alias("bad")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["t"] == "2022-01-01 00:00:00"
    assert (row["b1"], row["b2"]) == (2, 1)
    assert row["h"] == "000102" and row["bad"] is None


def np_hist(values, edges):
    counts = np.zeros(len(edges) - 1, dtype=int)
    for x in values:
        for i in range(len(edges) - 1):
            last = i == len(edges) - 2
            if edges[i] <= x < edges[i + 1] or (last and x == edges[-1]):
                counts[i] += 1
                break
    return list(counts)


def test_linear_histogram_edges_and_counts(spark):
    values = [3, 3, 7, 10, 10, 4, 5, 9]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = sorted(linear_histogram(df, "v", 7).collect(), key=lambda r: r["bin"])
    edges = [3 + i * 7 / 7 for i in range(8)]
    assert [r["count"] for r in rows] == np_hist(values, edges)
    assert rows[-1]["hi_edge"] == 10.0 and sum(r["count"] for r in rows) == len(values)


def test_linear_histogram_single_value_and_empty(spark):
    one = spark.createDataFrame([(5,), (5,)], "v bigint")
    rows = sorted(linear_histogram(one, "v", 50).collect(), key=lambda r: r["bin"])
    assert rows[0]["lo_edge"] == 4.5 and rows[-1]["hi_edge"] == 5.5
    assert rows[25]["count"] == 2 and sum(r["count"] for r in rows) == 2
    empty = spark.createDataFrame([], "v bigint")
    assert linear_histogram(empty, "v", 50).collect() == []


def test_log_histogram_counts_every_value(spark):
    values = [19990, 20000, 123456789, 95096001, 500, 1, 77]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = sorted(log_histogram(df, "v", 50, mean_as="mean").collect(), key=lambda r: r["bin"])
    assert len(rows) == 49 and sum(r["count"] for r in rows) == len(values)
    a, b = math.log10(1), math.log10(123456789)
    edges = [10 ** (a + i * (b - a) / 49) for i in range(50)]
    edges[0], edges[-1] = min(edges[0], 1), max(edges[-1], 123456789)
    assert [r["count"] for r in rows] == np_hist(values, edges)
    assert rows[0]["mean"] == pytest.approx(sum(values) / len(values))


def test_log_histogram_with_zero_bin(spark):
    values = [0, 0, 1, 10, 1000, 999]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = sorted(log_histogram_with_zero(df, "v", 50).collect(), key=lambda r: r["bin"])
    assert len(rows) == 50 and rows[0]["count"] == 2 and rows[0]["hi_edge"] == 1.0
    assert sum(r["count"] for r in rows) == len(values)
    zeros = spark.createDataFrame([(0,), (0,)], "v bigint")
    only = log_histogram_with_zero(zeros, "v", 50).collect()
    assert [(r["bin"], r["lo_edge"], r["hi_edge"], r["count"]) for r in only] == [(0, 0.0, 1.0, 2)]


def accounts(spark, rows):
    return spark.createDataFrame(rows, "addr string, microalgos bigint, rewards_total bigint, "
                                       "deleted boolean, created_at bigint")


def test_top_k_ties_and_shares(spark):
    acc = accounts(spark, [("b", 10, 5, False, 1), ("a", 10, 5, True, 2), ("c", 0, 0, False, 3),
                           ("d", 9223372036854775807, 0, False, 4)])
    top = A.top_holders(acc, k=2).collect()
    assert [r["Address"] for r in top] == ["d", "a"]
    total = A.total_balance(acc).first()
    assert int(total["totalMicroAlgos"]) == 9223372036854775807 + 20
    ties = sorted(r["addr"] for r in A.top_reward_accounts(acc).collect())
    assert ties == ["a", "b"]
    counts = A.account_class_counts(acc).first().asDict()
    assert counts == {"active_miners": 1, "active_users": 2, "deleted_accounts": 1,
                      "stakers": 2, "zero_balance": 1}


def edges(spark, rows):
    return spark.createDataFrame(rows, "src string, dst string, amount bigint, "
                                       "blockNumber bigint, intraBlockTxNumber bigint")


def test_payment_patterns(spark):
    big = 200_000_000_000
    e = edges(spark, [("a", "b", big, 1, 0), ("b", "c", big, 1, 1), ("b", "b", big, 1, 2),
                      ("c", "a", big, 2, 0), ("d", "e", big, 2, 1), ("e", "e", big, 2, 2),
                      ("a", "b", None, 3, 0), ("a", "b", 5, 3, 1)])
    chain = {r["senderAccount"]: r["count"] for r in P.large_payment_chain(e).collect()}
    assert chain == {"a": 1, "b": 1, "c": 1}
    simple = {(r["src"], r["dst"]): r["weight"] for r in G.simple_graph(e).collect()}
    assert simple[("a", "b")] == 5 and simple[("e", "e")] == big
    e2 = edges(spark, [("a", "b", 7, 1, 0), ("a", "b", None, 2, 0)])
    assert G.simple_graph(e2).first()["weight"] is None
    top = P.max_payment(edges(spark, [("a", "b", 5, 1, 0), ("c", "d", 5, 2, 0)])).first()
    assert (top["snd"], top["rcv"]) == ("c", "d")
    deg = {r["id"]: (r["in_degree"], r["out_degree"]) for r in G.vertex_degrees(e).collect()}
    assert deg["b"] == (4, 2) and deg["e"] == (2, 1)
    pairs = {(r["snd"], r["rcv"]): r["rel_count"] for r in P.pair_transfer_count(e).collect()}
    assert pairs[("a", "b")] == 3


def test_history_ignores_versions_older_than_an_earlier_days(spark):
    import datetime as dt
    from ledgerloom.operators.history import daily_changes
    day = [dt.datetime(2024, 1, d, 12) for d in (1, 2, 3)]
    log = spark.createDataFrame(
        [("A", 10, 1, "c", day[0]), ("A", 30, 3, "u", day[0]), ("A", 20, 2, "u", day[1]),
         ("A", 0, 4, "d", day[2])],
        "addr string, coins bigint, cdc_lsn bigint, cdc_op string, cdc_ts timestamp")
    got = daily_changes(log, "addr", {"coins": F.col("coins")}).orderBy("day").collect()
    assert [int(r["coins"]) for r in got] == [30, 0, -30]
