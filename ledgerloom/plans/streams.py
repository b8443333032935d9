"""Streaming plans over the change logs stored under ``base``.

Each plan starts its job on the change log as a file stream (in production
the same jobs read the broker topic through ``read_topic``), drains what is
available, and returns the resulting table. Durable state lives under the
shared checkpoint folder, one folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import graph as G
from ledgerloom.operators.flatten import flatten_asset, flatten_block_header
from ledgerloom.schemas import business_key, log_schema
from ledgerloom.session import work_path
from ledgerloom.sinks.keyed import KeyedTable, latest_by_epoch, read_epochs
from ledgerloom.sources.tables import read_change_stream
from ledgerloom.streaming import jobs as J
from ledgerloom.streaming.account_flows import read_account_flows, run_account_flows
from ledgerloom.streaming.key_watch import read_key_outcomes, run_key_watch

MAX_FILES_PER_TRIGGER = 16

# Columns the keyed tables keep per change log (payload columns + cdc_lsn).
UPSERT_COLUMNS = {
    "ledger_txn": ["round", "intra", "txid", "typeenum", "asset", "txn", "extra"],
    "ledger_account": ["addr", "microalgos", "rewardsbase", "rewards_total", "deleted",
                       "created_at", "closed_at", "keytype", "account_data"],
    "ledger_asset": ["index", "creator_addr", "params", "deleted", "created_at", "closed_at"],
    "ledger_holding": ["addr", "assetid", "amount", "frozen", "deleted", "created_at",
                       "closed_at"],
    "ledger_app": ["index", "creator", "params", "deleted", "created_at", "closed_at"],
    "ledger_app_optin": ["app", "addr", "localstate", "deleted", "created_at", "closed_at"],
    "ledger_block": ["round", "realtime", "rewardslevel", "header"],
}


def _stream(spark: SparkSession, base: str, table: str) -> DataFrame:
    return read_change_stream(spark, base, table, MAX_FILES_PER_TRIGGER)


def keyed_table(spark: SparkSession, table: str, path: str) -> KeyedTable:
    """The keyed table of one change log; round-keyed tables bucket by round."""
    return KeyedTable(spark, path, business_key(table))


def upsert_table(spark: SparkSession, base: str, table: str, path: str,
                 checkpoint: str, trigger: dict | None = None) -> KeyedTable:
    """Run (or resume) the keyed upsert of one change log, wait for it and check the table."""
    keyed = keyed_table(spark, table, path)
    cols = UPSERT_COLUMNS[table] + ["cdc_lsn", "cdc_op"]
    q = J.run_upsert(_stream(spark, base, table), keyed, cols, checkpoint, trigger,
                     name=f"upsert_{table}")
    q.awaitTermination()
    keyed.check_unique()
    return keyed


def _upsert_plan(spark: SparkSession, base: str, table: str) -> DataFrame:
    work = work_path(spark, f"upsert_{table}")
    keyed = upsert_table(spark, base, table, f"{work}/table", f"{work}/checkpoint")
    live = keyed.read_live()
    cols = UPSERT_COLUMNS[table] + ["cdc_lsn"]
    if live is None:
        return spark.createDataFrame([], log_schema(table)).select(*cols)
    return live.select(*cols)


def txn_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Keyed table of current transactions, maintained from the change stream."""
    return _upsert_plan(spark, base, "ledger_txn")


def account_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Keyed table of current accounts, maintained from the change stream."""
    return _upsert_plan(spark, base, "ledger_account")


def asset_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Keyed table of current assets, maintained from the change stream."""
    return _upsert_plan(spark, base, "ledger_asset")


def holding_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Keyed table of current holdings, maintained from the change stream."""
    return _upsert_plan(spark, base, "ledger_holding")


def app_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Keyed table of current applications, maintained from the change stream."""
    return _upsert_plan(spark, base, "ledger_app")


def app_optin_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Keyed table of current opt-ins, maintained from the change stream."""
    return _upsert_plan(spark, base, "ledger_app_optin")


def block_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Keyed table of current blocks, maintained from the change stream."""
    return _upsert_plan(spark, base, "ledger_block")


# Bronze landing -------------------------------------------------------------

def bronze(spark: SparkSession, base: str, table: str, path: str, checkpoint: str,
           trigger: dict | None = None) -> DataFrame:
    """Land one change log in an append-only table partitioned by round bucket,
    and return that table."""
    frame = J.bronze_frame(_stream(spark, base, table), J.BUCKET_SOURCE[table])
    if table == "ledger_asset":
        frame = flatten_asset(frame, keep=("cdc_op", "cdc_lsn", "t_kafka", "spark_partition"))
    q = J.run_append(frame, path, checkpoint, ["spark_partition"], trigger,
                     name=f"bronze_{table}")
    q.awaitTermination()
    return spark.read.schema(frame.schema).parquet(path)


def _bronze_plan(spark: SparkSession, base: str, table: str) -> DataFrame:
    work = work_path(spark, f"bronze_{table}")
    return bronze(spark, base, table, f"{work}/table", f"{work}/checkpoint")


def bronze_txn(spark: SparkSession, base: str) -> DataFrame:
    """Transaction changes landed unchanged, partitioned by round bucket."""
    return _bronze_plan(spark, base, "ledger_txn")


def bronze_block(spark: SparkSession, base: str) -> DataFrame:
    """Block changes landed unchanged, partitioned by round bucket."""
    return _bronze_plan(spark, base, "ledger_block")


def bronze_account(spark: SparkSession, base: str) -> DataFrame:
    """Account changes landed unchanged, partitioned by creation-round bucket."""
    return _bronze_plan(spark, base, "ledger_account")


def bronze_asset(spark: SparkSession, base: str) -> DataFrame:
    """Asset changes with typed parameters, partitioned by creation-round bucket."""
    return _bronze_plan(spark, base, "ledger_asset")


def bronze_holding(spark: SparkSession, base: str) -> DataFrame:
    """Holding changes landed unchanged, partitioned by creation-round bucket."""
    return _bronze_plan(spark, base, "ledger_holding")


# Graph sinks ----------------------------------------------------------------

_COMMON = ["edge_type", "src", "dst", "blockNumber", "intraBlockTxNumber", "fee"]


def graph_stream(spark: SparkSession, base: str, builders=None,
                 intra_col: str = "intraBlockTxNumber", name: str = "transaction_graph"):
    work = work_path(spark, name)
    edges = KeyedTable(spark, f"{work}/edges", ["round", "intra"])
    nodes = KeyedTable(spark, f"{work}/nodes", ["label", "id"])
    q = J.run_graph_stream(_stream(spark, base, "ledger_txn"), edges, nodes,
                           f"{work}/checkpoint", builders, intra_col, name=name)
    q.awaitTermination()
    return edges, nodes


def transaction_graph_stream(spark: SparkSession, base: str) -> DataFrame:
    """All six edge kinds maintained from the transaction change stream."""
    edges, _ = graph_stream(spark, base)
    live = J.live_edges(edges)
    return live.select("edge_type", "src", "dst", F.col("round").alias("blockNumber"),
                       F.col("intra").alias("intraBlockTxNumber"), "fee")


# Columns read from the edge table itself; the rest come from the stored
# edge properties.
_STATE_COLUMNS = {"src": "src", "fee": "fee", "blockNumber": "round",
                  "intraBlockNumber": "intra"}


def _connector_plan(spark: SparkSession, base: str, edge_type: str, builder,
                    columns: list[tuple[str, str]]) -> DataFrame:
    """Run a single-kind graph sink and return its live edges in ``columns``."""
    edges, _ = graph_stream(spark, base, {edge_type: builder}, "intraBlockNumber",
                            name=f"{edge_type.lower()}_sink")
    live = J.live_edges(edges)
    prop_cols = [(n, t) for n, t in columns if n not in _STATE_COLUMNS and n != "dst"]
    props = F.from_json("properties", ", ".join(f"{n} {t}" for n, t in prop_cols))
    out = []
    for n, t in columns:
        if n in _STATE_COLUMNS:
            out.append(F.col(_STATE_COLUMNS[n]).alias(n))
        elif n == "dst":
            out.append(F.col("dst").cast(t).alias(n))
        else:
            out.append(F.col(f"_p.{n}").alias(n))
    return live.withColumn("_p", props).select(*out)


def key_registration_edges_stream(spark: SparkSession, base: str) -> DataFrame:
    """Key-registration edges from the stream, online exactly with a selection key."""
    return _connector_plan(spark, base, G.KEY_REGISTRATION,
                           G.key_registration_edges_connector,
                           [("src", "string"), ("participationNodeId", "bigint"),
                            ("txid", "string"), ("fee", "bigint"), ("blockNumber", "bigint"),
                            ("intraBlockNumber", "bigint"), ("keyRegistrationType", "string")])


def asset_freeze_edges_stream(spark: SparkSession, base: str) -> DataFrame:
    """Freeze edges from the stream, freeze whenever the flag is present."""
    return _connector_plan(spark, base, G.ASSET_FREEZE, G.asset_freeze_edges_connector,
                           [("src", "string"), ("dst", "bigint"), ("txid", "string"),
                            ("fee", "bigint"), ("blockNumber", "bigint"),
                            ("intraBlockNumber", "bigint"),
                            ("frozenAssetAccountHolder", "string"),
                            ("assetIdBeingFrozen", "bigint"), ("freezeType", "string")])


def application_call_edges_stream(spark: SparkSession, base: str) -> DataFrame:
    """Application-call edges from the stream, create without code and id."""
    return _connector_plan(spark, base, G.APPLICATION_CALL,
                           G.application_call_edges_connector,
                           [("src", "string"), ("dst", "bigint"), ("txid", "string"),
                            ("fee", "bigint"), ("blockNumber", "bigint"),
                            ("intraBlockNumber", "bigint"),
                            ("applicationCallTypeEnum", "bigint"),
                            ("applicationId", "bigint"), ("applicationCallType", "string")])


# Flat stream and monitors ---------------------------------------------------

def _flat_changes(spark: SparkSession, base: str, table: str, flatten) -> DataFrame:
    """Run the flat stream of one change log and return its table."""
    work = work_path(spark, f"flat_{table}")
    flat = KeyedTable(spark, f"{work}/table", ["cdc_lsn"])
    q = J.run_flat_stream(_stream(spark, base, table), flat, f"{work}/checkpoint",
                          name=f"flat_{table}", flatten=flatten)
    q.awaitTermination()
    rows = flat.read()
    if rows is None:
        rows = flatten(spark.createDataFrame([], log_schema(table)))
    return rows.select("cdc_lsn", "cdc_op",
                       *[c for c in rows.columns if c not in ("cdc_lsn", "cdc_op")])


def stream_flatten_txn(spark: SparkSession, base: str) -> DataFrame:
    """Flat record of every distinct non-delete transaction change, from the stream."""
    return _flat_changes(spark, base, "ledger_txn", J.flat_changes)


def stream_flatten_block_header(spark: SparkSession, base: str) -> DataFrame:
    """Flat header record of every distinct non-delete block change, from the stream."""
    return _flat_changes(spark, base, "ledger_block",
                         lambda df: flatten_block_header(df, keep=("cdc_lsn", "cdc_op")))


def stream_flatten_asset(spark: SparkSession, base: str) -> DataFrame:
    """Typed parameters of every distinct non-delete asset change, from the stream."""
    return _flat_changes(spark, base, "ledger_asset",
                         lambda df: flatten_asset(df, keep=("cdc_lsn", "cdc_op")))


def stream_round_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running count of block records per round."""
    work = work_path(spark, "round_counts")
    q = J.run_update_monitor(J.round_counts(_stream(spark, base, "ledger_block")),
                             f"{work}/out", f"{work}/checkpoint", "round_counts")
    q.awaitTermination()
    return latest_by_epoch(read_epochs(spark, f"{work}/out"), ["round"]).select("round", "n")


def stream_max_round(spark: SparkSession, base: str) -> DataFrame:
    """Highest block round seen so far."""
    work = work_path(spark, "max_round")
    q = J.run_update_monitor(J.max_round(_stream(spark, base, "ledger_block")),
                             f"{work}/out", f"{work}/checkpoint", "max_round")
    q.awaitTermination()
    rows = read_epochs(spark, f"{work}/out").withColumn("_k", F.lit(0))
    return latest_by_epoch(rows, ["_k"]).select("max_round")


def stream_rounds_above(spark: SparkSession, base: str, r: int = 6_000_000) -> DataFrame:
    """Block records above a round threshold, passed through."""
    work = work_path(spark, "rounds_above")
    q = J.run_append(J.rounds_above(_stream(spark, base, "ledger_block"), r),
                     f"{work}/table", f"{work}/checkpoint", name="rounds_above")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/table")


def account_day_segments(spark: SparkSession, base: str) -> DataFrame:
    """Account changes as day-partitioned segments with a constant event time."""
    work = work_path(spark, "account_segments")
    rows = J.account_day_rows(_stream(spark, base, "ledger_account"))
    q = J.run_append(rows, f"{work}/table", f"{work}/checkpoint", partition_by=["day"],
                     name="account_segments", max_records_per_file=J.SEGMENT_MAX_ROWS)
    q.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{work}/table").select(
        "event_time", "day", "addr", "microalgos", "rewardsbase", "rewards_total",
        "deleted", "created_at", "closed_at", "keytype", "account_data")


def account_flows(spark: SparkSession, base: str) -> DataFrame:
    """Coins sent, received and paid in fees per account, kept by a stream of changes."""
    work = work_path(spark, "account_flows")
    run_account_flows(_stream(spark, base, "ledger_txn"), f"{work}/table",
                      f"{work}/checkpoint").awaitTermination()
    return read_account_flows(spark, f"{work}/table")


def key_expiry_watch(spark: SparkSession, base: str) -> DataFrame:
    """What became of every participation key, watched while transactions stream in."""
    work = work_path(spark, "key_expiry_watch")
    run_key_watch(_stream(spark, base, "ledger_txn"), f"{work}/table",
                  f"{work}/checkpoint").awaitTermination()
    return read_key_outcomes(spark, f"{work}/table")
