"""Classification rules and brute-force property checks."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import classify as C
from ledgerloom.operators.changelog import current_rows
from ledgerloom.operators.histograms import linear_histogram, log_histogram
from ledgerloom.functions.payload import parse_txn_payload
from ledgerloom.sinks.tables import record_run, write_edges, write_table

APP_ROWS = [  # (apan, apid, apap, apsu)
    (None, None, "p", "c"), (None, None, "p", None), (None, None, None, None),
    (None, 5, "p", "c"), (1, 5, None, None), (2, None, None, None), (3, 5, None, None),
    (4, 5, "p", "c"), (5, 5, None, None), (0, 5, None, None), (9, 5, None, None)]


def test_application_call_rules(spark):
    df = spark.createDataFrame(APP_ROWS, "txn_apan bigint, txn_apid bigint, txn_apap string, "
                                         "txn_apsu string")
    got = [tuple(r) for r in df.select(C.app_call_type(), C.app_call_type_short(),
                                       C.app_call_use_case()).collect()]
    assert got == [
        ("create", "create", "createSC"), ("noOp", "create", "createSC"),
        ("noOp", "create", "NoOp"), ("noOp", "noOp", "createSC"),
        ("opt-in", "opt-in", "opt_in"), ("close-out", "close-out", "close_out"),
        ("clear-state", "clear-state", "clear_state"), ("update", "update", "updateSC"),
        ("delete", "delete", "deleteSC"), ("noOp", "noOp", "NoOp"), ("noOp", "noOp", "NoOp")]


def test_key_registration_and_asset_rules(spark):
    rows = [("s", None, None, None, None, None), (None, 7, None, None, None, None),
            (None, None, None, "k", None, None), (None, None, None, None, None, None)]
    kr = spark.createDataFrame(rows, "txn_selkey string, txn_votefst bigint, txn_votekd bigint, "
                                     "txn_votekey string, txn_votelst bigint, x string")
    got = [tuple(r) for r in kr.select(C.keyreg_type(), C.keyreg_status(),
                                       C.keyreg_type_selkey()).collect()]
    assert got == [("online", "offline", "online"), ("online", "online", "offline"),
                   ("online", "offline", "offline"), ("offline", "offline", "offline")]
    fr = spark.createDataFrame([(True,), (False,), (None,)], "txn_afrz boolean")
    assert [tuple(r) for r in fr.select(C.asset_freeze_type(), C.asset_freeze_type_present())
            .collect()] == [("freeze", "freeze"), ("unfreeze", "freeze"), (None, "unfreeze")]
    cfg = spark.createDataFrame([(None, None), (None, "{}"), (5, "{}"), (5, None)],
                                "txn_caid bigint, txn_apar string")
    assert [r[0] for r in cfg.select(C.asset_config_type()).collect()] == \
        ["creation", "creation", "configuration", "destruction"]
    xf = spark.createDataFrame([("a", "a", None), ("a", "b", None), ("a", "a", "c"), ("a", "A", None)],
                               "txn_snd string, txn_arcv string, txn_asnd string")
    assert [r[0] for r in xf.select(C.asset_transfer_type()).collect()] == \
        ["opt-in", "transfer", "revoke", "transfer"]
    tk = spark.createDataFrame([(1,), (2,), (None,), (0,)], "t bigint") \
        .select(F.col("t").cast("decimal(38,0)").alias("t"))
    assert [r[0] for r in tk.select(C.token_kind()).collect()] == ["NFT", "FT", None, "FT"]


change = st.tuples(st.integers(0, 4), st.integers(0, 30), st.sampled_from(["c", "u", "d", "r"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(change, min_size=0, max_size=40), st.integers(0, 10_000))
def test_current_rows_matches_brute_force(spark, changes, seed):
    # Made-up change rows: (key, lsn, op); copies share the lsn and the row.
    rows = {}
    for key, lsn, op in changes:
        rows.setdefault(lsn, (key, lsn, op))
    data = list(rows.values())
    data += data[: len(data) // 3]                      # redelivered copies
    random.Random(seed).shuffle(data)
    df = spark.createDataFrame(data, "k int, cdc_lsn bigint, cdc_op string")
    got = sorted((r["k"], r["cdc_lsn"]) for r in current_rows(df, ["k"]).collect())
    newest = {}
    for key, lsn, op in data:
        if key not in newest or lsn > newest[key][0]:
            newest[key] = (lsn, op)
    want = sorted((k, v[0]) for k, v in newest.items() if v[1] != "d")
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-1000, 10**12), min_size=1, max_size=60), st.integers(1, 60))
def test_linear_histogram_matches_brute_force(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = sorted(linear_histogram(df, "v", bins).collect(), key=lambda r: r["bin"])
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = [lo + (i * (hi - lo)) / bins for i in range(bins + 1)]
    want = [0] * bins
    for x in values:
        for i in range(bins):
            if edges[i] <= x < edges[i + 1] or (i == bins - 1 and x == edges[-1]):
                want[i] += 1
                break
    assert [r["count"] for r in rows] == want
    assert [r["lo_edge"] for r in rows] == edges[:-1]


def test_payloads_are_one_json_value_and_nothing_else(spark):
    texts = ['{"rr": 1, "txn": {"fee": 7}}', '{"rr": 1} trailing', "{'rr': 1}", '{"rr": 1',
             '{"rr": 1}, {"rr": 2}', "", None, '{"rr": "x", "txn": {"fee": 7}}']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, txn string")
    got = {r["i"]: r["p"] for r in rows.select("i", parse_txn_payload("txn").alias("p")).collect()}
    assert [i for i in got if got[i] is not None] == [0, 7]
    assert got[0]["rr"] == 1 and got[0]["txn"]["fee"] == got[7]["txn"]["fee"] == 7


def test_log_edges_reach_past_equal_values_with_an_offset(spark):
    same = spark.createDataFrame([(9,)] * 4, "x bigint")
    bins = log_histogram(same, "x", 4, hi_offset=1.0).orderBy("bin").collect()
    assert [r["count"] for r in bins] == [4, 0, 0]
    assert abs(bins[0]["lo_edge"] - 9) < 1e-9 and abs(bins[-1]["hi_edge"] - 10) < 1e-9


def test_table_writers_replace_or_add(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, kind string")
    out = str(tmp_path / "t")
    write_table(rows, out, partition_by=["kind"])
    write_table(rows.where("kind = 'a'"), out, partition_by=["kind"])
    assert [r["x"] for r in spark.read.parquet(out).collect()] == [1]
    for _ in range(2):
        write_edges(rows, str(tmp_path / "edges"), "PAYMENT")
        assert record_run(rows, str(tmp_path / "runs")).count() == 2
    assert spark.read.parquet(str(tmp_path / "edges")).count() == 2
    assert spark.read.parquet(str(tmp_path / "runs")).select("run").distinct().count() == 2
