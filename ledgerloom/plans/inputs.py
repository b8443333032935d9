"""Current-state inputs shared by the report plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import graph as G
from ledgerloom.operators.changelog import current_rows, current_table
from ledgerloom.operators.flatten import flatten_asset, flatten_txn
from ledgerloom.sources.tables import read_change_log


def current(spark: SparkSession, base: str, table: str) -> DataFrame:
    return current_table(read_change_log(spark, base, table), table)


def accounts(spark: SparkSession, base: str) -> DataFrame:
    return current(spark, base, "ledger_account")


def blocks(spark: SparkSession, base: str) -> DataFrame:
    return current(spark, base, "ledger_block")


def apps(spark: SparkSession, base: str) -> DataFrame:
    return current(spark, base, "ledger_app")


def txns(spark: SparkSession, base: str) -> DataFrame:
    return current(spark, base, "ledger_txn")


def flat_txns(spark: SparkSession, base: str) -> DataFrame:
    """The flat table of current transactions.

    Payloads are parsed map-side, before the shuffle that picks each key's
    newest version, so the shuffle carries only the typed columns a query
    uses instead of the JSON text. Filters on payload fields stay above the
    version pick (they do not touch the key), so the result is that of
    flattening the current rows.
    """
    log = read_change_log(spark, base, "ledger_txn")
    flat = flatten_txn(log, keep=("cdc_lsn", "cdc_op"))
    return current_rows(flat, ["round", "intra"]).drop("cdc_lsn", "cdc_op")


def flat_assets(spark: SparkSession, base: str) -> DataFrame:
    return flatten_asset(current(spark, base, "ledger_asset"))


def payments(spark: SparkSession, base: str) -> DataFrame:
    return G.payment_edges(flat_txns(spark, base))


def account_nodes(flat: DataFrame) -> DataFrame:
    return G.graph_nodes(flat).where("label = 'Account'").select("id")
