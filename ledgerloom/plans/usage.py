"""Transaction use-case and application-call reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import usage as U
from ledgerloom.plans.inputs import apps, blocks, flat_txns, txns
from ledgerloom.sinks.tables import recorded


@recorded
def tx_by_use_case(spark: SparkSession, base: str) -> DataFrame:
    """Current transactions per use case, with the newest round."""
    return U.tx_by_use_case(txns(spark, base))


def tx_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Current transactions per payload type name, with each type's share."""
    return U.tx_by_type(flat_txns(spark, base))


@recorded
def app_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of applications, with the newest creation round."""
    return U.app_count(apps(spark, base))


@recorded
def app_call_by_use_case(spark: SparkSession, base: str) -> DataFrame:
    """Application calls per call use case, with the newest application round."""
    return U.app_call_by_use_case(flat_txns(spark, base), apps(spark, base))


def app_call_round_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, first and last round of application calls."""
    return U.app_call_round_stats(flat_txns(spark, base))


def app_call_hist(spark: SparkSession, base: str) -> DataFrame:
    """Application calls over rounds, 50 bins."""
    return U.app_call_hist(flat_txns(spark, base))


def account_activity(spark: SparkSession, base: str) -> DataFrame:
    """Transactions sent and received per account and UTC day of block time."""
    return U.account_activity(flat_txns(spark, base), blocks(spark, base))
