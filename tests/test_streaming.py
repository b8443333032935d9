"""Streaming jobs: the same result for any arrival order and batch split,
and a restart from the checkpoint neither loses nor repeats changes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from ledgerloom.operators import graph as G
from ledgerloom.operators.changelog import current_rows, duplicate_keys
from ledgerloom.operators.flatten import flatten_txn
from ledgerloom.plans.streams import UPSERT_COLUMNS, keyed_table
from ledgerloom.schemas import log_schema
from ledgerloom.sinks.keyed import KeyedTable
from ledgerloom.sources.tables import read_change_log, read_change_stream
from ledgerloom.streaming import jobs as J


def split_copy(spark, data_dir, table, pieces=5, seed=7):
    """The change log rewritten as several files in shuffled row order."""
    out = tempfile.mkdtemp(prefix="split-")
    (read_change_log(spark, f"{data_dir}/sf0.001", table)
     .orderBy(F.rand(seed)).repartition(pieces)
     .write.mode("overwrite").parquet(f"{out}/{table}.parquet"))
    return out


def run_upsert(spark, base, table, work):
    keyed = keyed_table(spark, table, f"{work}/table")
    cols = UPSERT_COLUMNS[table] + ["cdc_lsn", "cdc_op"]
    stream = read_change_stream(spark, base, table, max_files_per_trigger=1)
    J.run_upsert(stream, keyed, cols, f"{work}/checkpoint").awaitTermination()
    return keyed


def test_txn_upsert_order_split_and_restart(spark, data_dir):
    base = split_copy(spark, data_dir, "ledger_txn")
    work = tempfile.mkdtemp(prefix="upsert-")
    keyed = run_upsert(spark, base, "ledger_txn", work)
    versions = keyed.versions()
    assert len(versions) == 5
    cols = UPSERT_COLUMNS["ledger_txn"] + ["cdc_lsn"]
    got = keyed.read_live().select(*cols).collect()
    want = current_rows(read_change_log(spark, base, "ledger_txn"), ["round", "intra"]) \
        .select(*cols).collect()
    assert same_rows(got, want)[0]
    run_upsert(spark, base, "ledger_txn", work)          # restart: nothing new
    assert keyed.versions() == versions


def test_late_old_version_does_not_revive_deleted_key(spark):
    base = tempfile.mkdtemp(prefix="late-")
    schema = log_schema("ledger_account")
    row = ("A", 5, 0, 0, False, 1, None, "sig", "{}")
    path = f"{base}/ledger_account.parquet"
    spark.createDataFrame([row + ("c", 1, None, None), row + ("d", 3, None, None)], schema) \
        .write.mode("append").parquet(path)
    work = tempfile.mkdtemp(prefix="upsert-")
    keyed = run_upsert(spark, base, "ledger_account", work)
    assert keyed.read_live().count() == 0
    # an older version arrives late, in a later file
    spark.createDataFrame([row + ("u", 2, None, None)], schema).write.mode("append").parquet(path)
    run_upsert(spark, base, "ledger_account", work)
    assert keyed.read_live().count() == 0
    spark.createDataFrame([row + ("c", 4, None, None)], schema).write.mode("append").parquet(path)
    run_upsert(spark, base, "ledger_account", work)
    assert [r["cdc_lsn"] for r in keyed.read_live().collect()] == [4]


def test_bronze_restart_adds_nothing(spark, data_dir):
    base = split_copy(spark, data_dir, "ledger_block", pieces=3)
    work = tempfile.mkdtemp(prefix="bronze-")
    for _ in range(2):
        stream = read_change_stream(spark, base, "ledger_block", 1)
        J.run_append(J.bronze_frame(stream, "round"), f"{work}/table", f"{work}/checkpoint",
                     ["spark_partition"]).awaitTermination()
    got = spark.read.parquet(f"{work}/table")
    assert got.count() == read_change_log(spark, base, "ledger_block").count()
    bad = got.where(F.col("spark_partition") != F.round(F.col("round") / 10000).cast("int"))
    assert bad.count() == 0


def test_flat_stream_one_row_per_change(spark, data_dir):
    base = split_copy(spark, data_dir, "ledger_txn", pieces=4)
    work = tempfile.mkdtemp(prefix="flat-")
    table = KeyedTable(spark, f"{work}/t", ["cdc_lsn"])
    for _ in range(2):
        J.run_flat_stream(read_change_stream(spark, base, "ledger_txn", 1), table,
                          f"{work}/c").awaitTermination()
    log = read_change_log(spark, base, "ledger_txn")
    want = J.flat_changes(log.where("cdc_op <> 'd'").dropDuplicates(["cdc_lsn"]))
    ok, difference = same_rows(table.read().select(*want.columns).collect(), want.collect())
    assert ok, difference


def test_graph_stream_equals_batch_edges(spark, data_dir):
    base = split_copy(spark, data_dir, "ledger_txn", pieces=4)
    work = tempfile.mkdtemp(prefix="graph-")
    edges = KeyedTable(spark, f"{work}/e", ["round", "intra"])
    nodes = KeyedTable(spark, f"{work}/n", ["label", "id"])
    J.run_graph_stream(read_change_stream(spark, base, "ledger_txn", 1), edges, nodes,
                       f"{work}/c").awaitTermination()
    live = J.live_edges(edges).select("edge_type", "src", "dst", "round", "intra", "fee")
    flat = flatten_txn(current_rows(read_change_log(spark, base, "ledger_txn"), ["round", "intra"]))
    want = G.all_edges(flat)
    assert same_rows(live.collect(), want.collect())[0]
    got_nodes = nodes.read().select("label", "id")
    want_nodes = G.graph_nodes(flat)
    assert same_rows(got_nodes.collect(), want_nodes.collect())[0]


CHANGES = "round bigint, intra int, v string, cdc_lsn bigint, cdc_op string"


def test_small_batch_on_a_large_table_writes_only_itself(spark):
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    keyed = KeyedTable(spark, path, ["round", "intra"])
    keyed.merge(spark.range(20_000).selectExpr(
        "id AS round", "0 AS intra", "'a' AS v", "id AS cdc_lsn", "'c' AS cdc_op"), 0)
    before = set(os.listdir(path))
    keyed.merge(spark.createDataFrame([(2, 0, "b", 30_000, "u"), (3, 0, None, 30_001, "d")],
                                      CHANGES), 1)
    assert set(os.listdir(path)) - before == {"v=1"}
    assert spark.read.parquet(f"{path}/v=1").count() == 2
    live = {r["round"]: r["v"] for r in keyed.read_live().collect()}
    assert len(live) == 19_999 and live[2] == "b" and 3 not in live


def test_a_key_added_from_outside_is_found(spark):
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    keyed = KeyedTable(spark, path, ["round", "intra"])
    keyed.check_unique()
    for epoch in range(2):  # the same key in two batches is an update
        keyed.merge(spark.createDataFrame([(1, 0, "x", epoch, "c")], CHANGES), epoch)
    keyed.check_unique()
    spark.read.parquet(f"{path}/v=0").write.mode("append").parquet(f"{path}/v=0")
    with pytest.raises(RuntimeError, match="repeated key"):
        keyed.check_unique()


def test_keys_are_checked_per_folder_without_a_pattern_for_each_row(spark, monkeypatch):
    keyed = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", ["round", "intra"])
    for epoch in range(2):
        keyed.merge(spark.createDataFrame([(1, None, "x", epoch, "c")], CHANGES), epoch)
    checked = []
    monkeypatch.setattr("ledgerloom.sinks.keyed.duplicate_keys", lambda keys, names: (
        checked.append(keys), duplicate_keys(keys, names))[1])
    keyed.check_unique()
    rows = sorted(tuple(r) for r in checked[0].collect())
    assert rows == [("v=0", 1, None), ("v=1", 1, None)]
    assert "regexp" not in checked[0]._jdf.queryExecution().toString()


def test_a_batch_is_read_once_for_all_edge_kinds(spark, data_dir):
    flat = J.flat_changes(read_change_log(spark, f"{data_dir}/sf0.001", "ledger_txn"))
    rows = J._edge_versions(flat, G.EDGE_BUILDERS, "intraBlockTxNumber")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Join" not in plan


def test_compaction_keeps_the_table_and_its_delete_markers(spark):
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    keyed = KeyedTable(spark, path, ["round", "intra"])
    for epoch in range(5):
        keyed.merge(spark.createDataFrame([(epoch, 0, "x", epoch, "c"),
                                           (9, 0, "x", 10 + epoch, "d")], CHANGES), epoch)
    keyed.compact()
    assert keyed._folders() == ([f"{path}/full=4"], [])
    assert sorted(r["round"] for r in keyed.read_live().collect()) == [0, 1, 2, 3, 4]
    # a version older than the delete arrives after the compaction
    keyed.merge(spark.createDataFrame([(9, 0, "late", 7, "u"), (0, 0, "y", 20, "u")], CHANGES), 5)
    live = {r["round"]: r["v"] for r in keyed.read_live().collect()}
    assert live == {0: "y", 1: "x", 2: "x", 3: "x", 4: "x"}


def test_connector_edge_streams_equal_batch_rules(spark, data_dir):
    from ledgerloom.plans import streams
    base = f"{data_dir}/sf0.001"
    flat = flatten_txn(current_rows(read_change_log(spark, base, "ledger_txn"), ["round", "intra"]))
    cases = [(streams.key_registration_edges_stream, G.key_registration_edges_connector),
             (streams.asset_freeze_edges_stream, G.asset_freeze_edges_connector),
             (streams.application_call_edges_stream, G.application_call_edges_connector)]
    for plan, rule in cases:
        got = plan(spark, base)
        want = rule(flat).select(*got.columns)
        assert same_rows(got.collect(), want.collect())[0], plan.__name__


def test_account_flows_over_small_batches_and_a_restart(spark, data_dir):
    from ledgerloom.plans import streams
    from ledgerloom.streaming.account_flows import read_account_flows, run_account_flows
    base = split_copy(spark, data_dir, "ledger_txn", pieces=5)
    work = tempfile.mkdtemp(prefix="flows-")
    for _ in range(2):
        run_account_flows(read_change_stream(spark, base, "ledger_txn", 1), f"{work}/t",
                          f"{work}/c").awaitTermination()
    got = read_account_flows(spark, f"{work}/t").collect()
    assert same_rows(got, streams.account_flows(spark, f"{data_dir}/sf0.001").collect())[0]
    assert sum(r["sent"] for r in got) == sum(r["received"] for r in got) > 0


def test_account_segments_and_landed_assets(spark, data_dir):
    import datetime as dt
    from ledgerloom.operators.flatten import flatten_asset
    from ledgerloom.plans import streams
    base = f"{data_dir}/sf0.001"
    log = read_change_log(spark, base, "ledger_account")
    got = streams.account_day_segments(spark, base)
    same = ["addr", "microalgos", "rewardsbase", "rewards_total", "created_at", "closed_at",
            "keytype", "account_data"]
    assert same_rows(got.select(*same).collect(), log.select(*same).collect())[0]
    assert [r["day"] for r in got.select("day").distinct().collect()] == [dt.date(2010, 1, 1)]
    assert got.where("deleted = 'true'").count() == log.where("deleted").count()

    assets = streams.bronze_asset(spark, base)
    want = flatten_asset(read_change_log(spark, base, "ledger_asset"), keep=("cdc_op", "cdc_lsn"))
    assert same_rows(assets.select(*want.columns).collect(), want.collect())[0]
