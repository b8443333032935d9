"""Flat tables, payload checks and data-quality reports of the change logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import audit as A
from ledgerloom.operators import flatten as FL
from ledgerloom.operators import quality as Q
from ledgerloom.operators import payload_drift as D
from ledgerloom.operators.history import headline_history
from ledgerloom.plans.inputs import accounts, apps, blocks, current, flat_txns, txns
from ledgerloom.sinks.tables import recorded
from ledgerloom.schemas import (
    ASSET_PARAM_FIELDS, BLOCK_HEADER_FIELDS, CHANGE_LOGS, TXN_PAYLOAD_FIELDS,
)
from ledgerloom.sources.tables import read_change_log


def flatten_txn(spark: SparkSession, base: str) -> DataFrame:
    """The 52-column flat table of current transactions."""
    return flat_txns(spark, base)


def flatten_block_header(spark: SparkSession, base: str) -> DataFrame:
    """Typed header fields of current blocks."""
    return FL.flatten_block_header(blocks(spark, base))


def flatten_asset(spark: SparkSession, base: str) -> DataFrame:
    """Typed parameters of current assets (totals exact to 38 digits)."""
    return FL.flatten_asset(current(spark, base, "ledger_asset"))


def compact_txn_records(spark: SparkSession, base: str) -> DataFrame:
    """Each current transaction as a JSON record without empty fields."""
    return FL.compact_records(flat_txns(spark, base))


@recorded
def txn_payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Current transactions whose payload cannot be read, with the reason."""
    return FL.payload_problems(txns(spark, base))


def change_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Business keys changed more than once, per change log."""
    parts = [Q.changed_keys(read_change_log(spark, base, t), t) for t in CHANGE_LOGS]
    return reduce(DataFrame.unionByName, parts)


def block_rows_per_round(spark: SparkSession, base: str, min_n: int = 1) -> DataFrame:
    """Stored block records per round."""
    return Q.rows_per_round(read_change_log(spark, base, "ledger_block"), min_n)


def round_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count and last round of current blocks; sum of current transaction rounds."""
    return Q.round_summary(blocks(spark, base), txns(spark, base))


def sent_by(spark: SparkSession, base: str, addr: str | None = None) -> DataFrame:
    """Transactions sent by ``addr``; by default the busiest sender's address.

    The default comes from a distributed top-1 over grouped sender counts,
    so the report needs no address known in advance.
    """
    flat = flat_txns(spark, base)
    if addr is not None:
        return Q.sent_by(flat, addr)
    busiest = (flat.where(F.col("txn_snd").isNotNull()).groupBy("txn_snd")
               .agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("txn_snd")).limit(1))
    return busiest.select(F.col("txn_snd").alias("addr"), "n")


def ledger_audit(spark: SparkSession, base: str) -> DataFrame:
    """Keys that other rows refer to but that have no row, and gaps within blocks."""
    missing = A.missing_keys(
        flat_txns(spark, base), blocks(spark, base), accounts(spark, base),
        current(spark, base, "ledger_asset"), current(spark, base, "ledger_holding"),
        apps(spark, base), current(spark, base, "ledger_app_optin"))
    return missing.unionByName(A.position_gaps(txns(spark, base)))


@recorded
def ledger_history(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures at the end of every day, rebuilt from the change logs."""
    assets = FL.flatten_asset(read_change_log(spark, base, "ledger_asset"),
                              keep=("cdc_op", "cdc_lsn", "cdc_ts"))
    return headline_history(read_change_log(spark, base, "ledger_account"), assets,
                            read_change_log(spark, base, "ledger_app"))


# The payload column of each change log, and the paths that become columns.
PAYLOADS = {
    "ledger_txn": ("txn", ["$.rr", "$.sig", *[f"$.txn.{n}" for n, _ in TXN_PAYLOAD_FIELDS]]),
    "ledger_block": ("header", [f"$.{n}" for n, _ in BLOCK_HEADER_FIELDS]),
    "ledger_asset": ("params", [f"$.{n}" for n, _ in ASSET_PARAM_FIELDS]),
}


def payload_drift(spark: SparkSession, base: str) -> DataFrame:
    """Fields and types that the current payloads hold, and whether they are declared."""
    return reduce(DataFrame.union, [
        D.payload_drift(current(spark, base, table), col, declared)
        .select(F.lit(table).alias("table_name"), "*")
        for table, (col, declared) in PAYLOADS.items()])
