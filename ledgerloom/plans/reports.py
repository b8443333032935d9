"""Build the dashboard tables: silver tables once, then every report.

The change logs are reduced to current state once per run and written as
silver tables (the flat transaction table partitioned by type number, so
each edge kind reads only its own partition). Every gold report is then an
operator over those tables: history reports append one stamped snapshot per
run, current reports replace their table. Edge kinds are written to one
edge store partitioned by type and nodes are merged into a keyed node table.

Run as ``python -m ledgerloom.plans.reports <base_dir> <out_dir>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import accounts as A
from ledgerloom.operators import assets as S
from ledgerloom.operators import graph as G
from ledgerloom.operators import graph_algorithms as GA
from ledgerloom.operators import patterns as P
from ledgerloom.operators import staking as K
from ledgerloom.operators import usage as U
from ledgerloom.plans import inputs as I
from ledgerloom.sinks.keyed import KeyedTable
from ledgerloom.sinks.tables import write_edges, append_history, overwrite_current, write_table

SILVER_PARTITIONS = {"flat_txns": ["typeenum"]}


def build_silver(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Write the current-state tables and return them as fresh scans."""
    frames = {
        "accounts": I.accounts(spark, base), "blocks": I.blocks(spark, base),
        "apps": I.apps(spark, base), "flat_assets": I.flat_assets(spark, base),
        "flat_txns": I.flat_txns(spark, base),
    }
    # Unreadable payloads are set aside in their own table; the flat table
    # keeps those rows with null payload columns, and the edges (which need a
    # sender) leave them out.
    from ledgerloom.operators.flatten import payload_problems
    write_table(payload_problems(I.txns(spark, base)), f"{out}/silver/txn_quarantine")
    silver = {}
    for name, df in frames.items():
        path = f"{out}/silver/{name}"
        write_table(df, path, "overwrite", SILVER_PARTITIONS.get(name, ()))
        silver[name] = spark.read.parquet(path)
    return silver


def gold_reports(s: dict[str, DataFrame]) -> tuple[dict, dict]:
    """(history reports, current reports) computed from silver tables."""
    acc, flat = s["accounts"], s["flat_txns"]
    timed = K.keyreg_with_time(flat, s["blocks"])
    pay = G.payment_edges(flat)
    history = {
        "total_balance": A.total_balance(acc), "staker_count": A.staker_count(acc),
        "top_stakers": A.top_stakers(acc), "candidate_count": K.candidate_count(timed),
        "staker_tx_count": K.staker_tx_count(timed), "app_count": U.app_count(s["apps"]),
        "app_call_by_use_case": U.app_call_by_use_case(flat, s["apps"]),
        "tx_by_use_case": U.tx_by_use_case(flat),
        "asset_overview": S.asset_overview(s["flat_assets"]),
    }
    times = S.token_creation_times(s["flat_assets"], s["blocks"])
    current = {
        "balance_snapshot": A.balance_snapshot(acc), "top_holders": A.top_holders(acc),
        "staker_rewards": A.staker_rewards(acc),
        "active_miners": A.active_miners(acc), "active_users": A.active_users(acc),
        "NFT_creation_times": times.where("kind = 'NFT'"),
        "FT_creation_times": times.where("kind = 'FT'"),
        "tx_by_type": U.tx_by_type(flat),
        "large_payment_chain": P.large_payment_chain(pay),
        "many_asset_transfers": P.many_asset_transfers(G.asset_transfer_edges(flat)),
        "asset_creators": P.asset_creators(G.asset_config_edges(flat)),
        "shared_updaters": P.shared_updaters(G.application_call_edges(flat)),
        "small_payment_pairs": P.small_payment_pairs(pay),
        "degree_centrality": P.degree_centrality(G.account_payments(flat)),
        "account_activity": U.account_activity(flat, s["blocks"]),
    }
    return history, current


def build_reports(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    silver = build_silver(spark, base, out)
    history, current = gold_reports(silver)
    for name, df in history.items():
        append_history(df, f"{out}/history/{name}")
    for name, df in current.items():
        overwrite_current(df, f"{out}/current/{name}")
    flat = silver["flat_txns"]
    nodes = G.graph_nodes(flat).where("label = 'Account'").select("id")
    scores = GA.eigenvector_centrality(nodes, G.payment_edges(flat))
    overwrite_current(scores.orderBy(scores["score"].desc(), scores["id"]).limit(10),
                      f"{out}/current/eigenvector_centrality")
    return silver


def build_graph(spark: SparkSession, flat: DataFrame, out: str, version: int | None = None) -> None:
    """Replace the six edge kinds and merge the nodes they touch, as the next
    version of the node table unless one is given."""
    for edge_type, build in G.EDGE_BUILDERS.items():
        write_edges(build(flat), f"{out}/graph/edges", edge_type)
    nodes = KeyedTable(spark, f"{out}/graph/nodes", ["label", "id"], order_col="label")
    if version is None:
        version = max(nodes.versions(), default=-1) + 1
    nodes.merge(G.graph_nodes(flat), version)


def main(argv: list[str]) -> None:
    from ledgerloom.session import build_session
    base, out = argv[1], argv[2]
    spark = build_session("ledgerloom-reports")
    silver = build_reports(spark, base, out)
    build_graph(spark, silver["flat_txns"], out)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv)
