"""Balance and reward reports of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import accounts as A
from ledgerloom.plans.inputs import accounts
from ledgerloom.session import work_path
from ledgerloom.sinks.tables import record_run, recorded


@recorded
def total_balance(spark: SparkSession, base: str) -> DataFrame:
    """Sum of all current balances (exact and in coins), account count and newest creation round."""
    return A.total_balance(accounts(spark, base))


@recorded
def balance_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Current balance of every account, zero balances included."""
    return A.balance_snapshot(accounts(spark, base))


def balance_hist_incl_zero(spark: SparkSession, base: str) -> DataFrame:
    """Balance histogram: a zero bin, then log bins from 1 to the largest balance; with the mean."""
    return A.balance_hist_incl_zero(accounts(spark, base))


def balance_hist_nonzero(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of positive balances on 49 log bins, with their mean."""
    return A.balance_hist_nonzero(accounts(spark, base))


@recorded
def top_holders(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest balances and their share of all coins."""
    return A.top_holders(accounts(spark, base))


def account_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of reward earners, plain users, closed accounts, stakers and zero balances.

    The open reward earners and plain users are also recorded as lists."""
    found = accounts(spark, base)
    for name, members in {"active_miners": A.active_miners(found),
                          "active_users": A.active_users(found)}.items():
        record_run(members, work_path(spark, "reports", name, unique=False))
    return A.account_class_counts(found)


def avg_miner_reward(spark: SparkSession, base: str) -> DataFrame:
    """Mean reward of open accounts that earn rewards."""
    return A.avg_miner_reward(accounts(spark, base))


def miner_reward_hist_30(spark: SparkSession, base: str) -> DataFrame:
    """Rewards of open earners on 30 linear bins and on log bins."""
    return A.miner_reward_hist_30(accounts(spark, base))


def top_reward_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts holding the largest reward, address also in hex, reward in coins."""
    return A.top_reward_accounts(accounts(spark, base))


@recorded
def staker_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of accounts that ever earned rewards, with their newest creation round."""
    return A.staker_count(accounts(spark, base))


@recorded
def staker_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Every staker with its total rewards."""
    return A.staker_rewards(accounts(spark, base))


def reward_hist(spark: SparkSession, base: str) -> DataFrame:
    """Staker rewards on 49 log bins between the smallest and largest reward."""
    return A.reward_hist(accounts(spark, base))


@recorded
def top_stakers(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest stakers with their share of all rewards."""
    return A.top_stakers(accounts(spark, base))


def reward_range(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest staker reward."""
    return A.reward_range(accounts(spark, base))
