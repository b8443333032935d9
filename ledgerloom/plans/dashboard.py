"""The scheduled dashboard run: new changes in, all figures out."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import accounts as A
from ledgerloom.operators import assets as S
from ledgerloom.operators import staking as K
from ledgerloom.operators import usage as U
from ledgerloom.operators.flatten import flatten_asset
from ledgerloom.plans.streams import upsert_table
from ledgerloom.schemas import log_schema
from ledgerloom.session import work_path
from ledgerloom.sinks.tables import record_run
from ledgerloom.streaming.jobs import flat_changes

TABLES = ["ledger_txn", "ledger_block", "ledger_account", "ledger_asset", "ledger_app"]


def _items(report: DataFrame, items: dict[str, str]) -> DataFrame:
    """One row for each named figure of a one-row report."""
    rows = [F.struct(F.lit(item).alias("item"),
                     F.col(column).cast("decimal(38,0)").alias("value"),
                     F.col("CreationRound").cast("long").alias("CreationRound"))
            for item, column in items.items()]
    return report.select(F.inline(F.array(*rows)))


def _use_cases(report: DataFrame) -> DataFrame:
    item: Column = F.coalesce("usecase", F.lit("other"))
    return report.select(item.alias("item"), F.col("count").cast("decimal(38,0)").alias("value"),
                         F.col("CreationRound").cast("long").alias("CreationRound"))


def figures(current: Callable[..., DataFrame],
            share: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[str, DataFrame]:
    """Every report of the dashboard as (item, value, CreationRound).

    ``current`` gives the current rows of a table, flattened by a function if one is given.
    Payloads are flattened before the current versions are picked: the reports need a few
    of their fields, and each report would move the whole payloads otherwise. ``share`` gets
    the rows that several reports count, and may keep them so that they are found once."""
    accounts, apps = current("ledger_account"), current("ledger_app")
    flat = current("ledger_txn", flat_changes)
    assets = current("ledger_asset", partial(flatten_asset, keep=("cdc_lsn", "cdc_op")))
    timed = share(K.keyreg_with_time(flat, current("ledger_block"))
                  .select("status", "applicationRound"))
    return {
        "staker_count": _items(A.staker_count(accounts), {"total": "NrOfAddresses"}),
        "candidate_count": _items(K.candidate_count(timed), {"total": "TotalCandidates"}),
        "staker_tx_count": _items(K.staker_tx_count(timed), {"total": "NrOfTransactions"}),
        "app_count": _items(U.app_count(apps), {"total": "AmountOfApplications"}),
        "total_balance": _items(A.total_balance(accounts), {
            "balance": "totalMicroAlgos", "accounts": "totalAccounts"}),
        "asset_overview": _items(S.asset_overview(assets), {
            "NFT": "AmountOfNFT", "FT": "AmountOfFT", "deleted": "AmountOfDeletedAssets"}),
        "app_call_by_use_case": _use_cases(U.app_call_by_use_case(flat, apps)),
        "tx_by_use_case": _use_cases(U.tx_by_use_case(current("ledger_txn"))),
    }


def refresh(spark: SparkSession, base: str, state: str) -> DataFrame:
    """One run over the tables kept under ``state``.

    The tables take in the changes that arrived since the last run, each once; then
    every report is computed from them and added to its history table."""
    keyed = {table: upsert_table(spark, base, table, f"{state}/tables/{table}",
                                 f"{state}/checkpoints/{table}") for table in TABLES}

    def current(table: str, shape: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        rows = keyed[table].read_live(shape)
        if rows is None:
            rows = spark.createDataFrame([], log_schema(table))
            rows = shape(rows) if shape else rows
        return rows

    shared: list[DataFrame] = []

    def share(rows: DataFrame) -> DataFrame:
        shared.append(rows.persist(StorageLevel.DISK_ONLY))
        return shared[-1]

    try:
        recorded = [record_run(rows, f"{state}/history/{name}")
                    .select(F.lit(name).alias("report"), "item", "value", "CreationRound")
                    for name, rows in figures(current, share).items()]
    finally:
        for rows in shared:
            rows.unpersist()
    return reduce(DataFrame.unionByName, recorded)


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """All dashboard figures, from current-state tables that this run brings up to date."""
    return refresh(spark, base, work_path(spark, "dashboard"))
