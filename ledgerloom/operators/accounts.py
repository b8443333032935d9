"""Balance and reward reports over current accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.units import base64_to_hex, to_coins
from ledgerloom.operators.common import share, top_k, with_totals
from ledgerloom.operators.histograms import (
    linear_histogram, log_histogram, log_histogram_with_zero,
)


def active_miners(accounts: DataFrame) -> DataFrame:
    """Open accounts that earn rewards, richest earners first."""
    return (accounts.where((F.col("rewards_total") > 0) & ~F.col("deleted"))
            .orderBy(F.col("rewards_total").desc(), F.col("addr")))


def active_users(accounts: DataFrame) -> DataFrame:
    return accounts.where((F.col("rewards_total") == 0) & ~F.col("deleted"))


def deleted_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("deleted"))


def stakers(accounts: DataFrame) -> DataFrame:
    """Accounts that ever earned rewards, closed ones included."""
    return accounts.where(F.col("rewards_total") > 0)


def nonzero_balances(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("microalgos") > 0)


def total_balance(accounts: DataFrame) -> DataFrame:
    total = F.sum(F.col("microalgos").cast("decimal(38,0)"))
    return accounts.agg(
        total.alias("totalMicroAlgos"),
        (total.cast("double") / 1_000_000).alias("totalAlgos"),
        F.count(F.lit(1)).alias("totalAccounts"),
        F.max("created_at").alias("CreationRound"))


def balance_snapshot(accounts: DataFrame) -> DataFrame:
    return accounts.select("addr", "microalgos")


def balance_hist_incl_zero(accounts: DataFrame, n_edges: int = 50) -> DataFrame:
    return log_histogram_with_zero(accounts, "microalgos", n_edges, mean_as="mean_balance")


def balance_hist_nonzero(accounts: DataFrame, n_edges: int = 50) -> DataFrame:
    return log_histogram(nonzero_balances(accounts), "microalgos", n_edges,
                         mean_as="mean_balance")


def top_holders(accounts: DataFrame, k: int = 10) -> DataFrame:
    totals = accounts.agg(F.sum(F.col("microalgos").cast("decimal(38,0)")).alias("_total"))
    top = top_k(accounts.select("addr", "microalgos"), k,
                F.col("microalgos").desc(), F.col("addr"))
    return (with_totals(top, totals)
            .select(F.col("addr").alias("Address"),
                    to_coins("microalgos").alias("Algos"),
                    share(F.col("microalgos"), F.col("_total")).alias("Proportion")))


def account_class_counts(accounts: DataFrame) -> DataFrame:
    r, d = F.col("rewards_total"), F.col("deleted")
    return accounts.agg(
        F.count_if((r > 0) & ~d).alias("active_miners"),
        F.count_if((r == 0) & ~d).alias("active_users"),
        F.count_if(d).alias("deleted_accounts"),
        F.count_if(r > 0).alias("stakers"),
        F.count_if(F.col("microalgos") == 0).alias("zero_balance"))


def avg_miner_reward(accounts: DataFrame) -> DataFrame:
    miners = accounts.where((F.col("rewards_total") > 0) & ~F.col("deleted"))
    return miners.agg(F.avg("rewards_total").alias("avg_reward"),
                      F.count(F.lit(1)).alias("n"))


def miner_reward_hist_30(accounts: DataFrame, bins: int = 30) -> DataFrame:
    miners = accounts.where((F.col("rewards_total") > 0) & ~F.col("deleted"))
    lin = linear_histogram(miners.withColumn("series", F.lit("linear")),
                           "rewards_total", bins, series="series")
    log = log_histogram(miners.withColumn("series", F.lit("log")),
                        "rewards_total", bins, series="series", hi_offset=1.0)
    return lin.unionByName(log)


def top_reward_accounts(accounts: DataFrame) -> DataFrame:
    """Every account holding the maximum reward (ties kept)."""
    best = accounts.agg(F.max("rewards_total").alias("_m"))
    return (accounts.join(F.broadcast(best), F.col("rewards_total") == F.col("_m"))
            .select("addr", base64_to_hex("addr").alias("addr_hex"),
                    to_coins("rewards_total").alias("coins")))


def staker_count(accounts: DataFrame) -> DataFrame:
    return stakers(accounts).agg(F.count(F.lit(1)).alias("NrOfAddresses"),
                                 F.max("created_at").alias("CreationRound"))


def staker_rewards(accounts: DataFrame) -> DataFrame:
    return stakers(accounts).select("addr", "rewards_total")


def reward_hist(accounts: DataFrame, n_edges: int = 50) -> DataFrame:
    return log_histogram(stakers(accounts), "rewards_total", n_edges)


def top_stakers(accounts: DataFrame, k: int = 10) -> DataFrame:
    s = stakers(accounts)
    totals = s.agg(F.sum(F.col("rewards_total").cast("decimal(38,0)")).alias("_total"),
                   F.max("created_at").alias("CreationRound"))
    top = top_k(s.select("addr", "rewards_total"), k,
                F.col("rewards_total").desc(), F.col("addr"))
    return (with_totals(top, totals)
            .select(F.col("addr").alias("Address"),
                    share(F.col("rewards_total"), F.col("_total")).alias("Proportion_in_pc"),
                    F.col("rewards_total").alias("Rewards_in_mAlgos"),
                    to_coins("rewards_total").alias("Rewards_in_Algos"),
                    "CreationRound"))


def reward_range(accounts: DataFrame) -> DataFrame:
    return stakers(accounts).agg(F.min("rewards_total").alias("min_reward"),
                                 F.max("rewards_total").alias("max_reward"))


def holders_sorted(accounts: DataFrame, k: int = 5) -> DataFrame:
    return top_k(accounts, k, F.col("microalgos").desc(), F.col("addr"))
