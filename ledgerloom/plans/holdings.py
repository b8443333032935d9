"""Holding and opt-in reports over current holdings and opt-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import holdings as H
from ledgerloom.plans.inputs import current


def asset_holder_stats(spark: SparkSession, base: str) -> DataFrame:
    """Holders, amount held, largest holding and frozen holdings per asset."""
    return H.asset_holder_stats(current(spark, base, "ledger_holding"))


def app_optin_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current and closed opt-ins per application."""
    return H.app_optin_counts(current(spark, base, "ledger_app_optin"))


def holder_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Share of each asset's held amount that its ten largest holders hold."""
    return H.holder_concentration(current(spark, base, "ledger_holding"))
