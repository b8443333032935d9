"""Patterns in the transaction graph, as joins and grouped counts.

Every pattern is answered without enumerating pairs of edges: existence of a
second hop is a semi-join against the distinct qualifying senders, and
"more than one account" is a grouped count followed by a semi-join. Grouped
counts combine map-side, so a hub account or application is pre-aggregated
before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.common import top_k


def large_payment_chain(payments: DataFrame, min_amount: int = 100_000_000_000) -> DataFrame:
    """Senders of large payments whose receiver sends a large payment on."""
    big = payments.where((F.col("amount") > min_amount) & (F.col("src") != F.col("dst")))
    relays = big.select(F.col("src").alias("_relay")).distinct()
    chained = big.join(relays, big["dst"] == relays["_relay"], "left_semi")
    return (chained.groupBy(F.col("src").alias("senderAccount"))
            .agg(F.count(F.lit(1)).alias("count")))


def many_asset_transfers(transfers: DataFrame) -> DataFrame:
    t = transfers.where((F.col("transferType") == "transfer") & (F.col("src") != F.col("dst")))
    return t.groupBy(F.col("src").alias("senderAccount")).agg(
        F.count(F.lit(1)).alias("rel_count"))


def asset_creators(configs: DataFrame) -> DataFrame:
    c = configs.where(F.col("configurationType") == "creation")
    return c.groupBy(F.col("src").alias("senderAccount")).agg(
        F.count(F.lit(1)).alias("rel_count"))


def shared_updaters(calls: DataFrame) -> DataFrame:
    """(application, account) pairs of applications updated by 2+ accounts."""
    pairs = (calls.where(F.col("applicationCallType") == "update")
             .select(F.col("dst").alias("application"), F.col("src").alias("account1"))
             .distinct())
    shared = (pairs.groupBy(F.col("application").alias("_app"))
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return pairs.join(shared, pairs["application"] == shared["_app"], "left_semi")


def small_payment_pairs(payments: DataFrame, max_amount: int = 100_000,
                        min_count: int = 100) -> DataFrame:
    small = payments.where((F.col("amount") < max_amount) & (F.col("src") != F.col("dst")))
    return (small.groupBy(F.col("src").alias("senderAccount"),
                          F.col("dst").alias("receiverAccount"))
            .agg(F.count(F.lit(1)).alias("rel_count"))
            .where(F.col("rel_count") > min_count))


def small_payment_senders(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("senderAccount").agg(F.sum("rel_count").alias("sum(rel_count)"))


def pair_transfer_count(payments: DataFrame) -> DataFrame:
    """Every payment tagged with the number of payments of its (src, dst) pair.

    A grouped count joined back on the pair, rather than a window: the count
    is combined map-side, and a very busy pair is split by adaptive skew-join
    handling instead of landing whole in one window task.
    """
    per_pair = payments.groupBy(F.col("src").alias("_s"), F.col("dst").alias("_d")).agg(
        F.count(F.lit(1)).alias("rel_count"))
    j = payments.join(per_pair, (payments["src"] == per_pair["_s"])
                      & (payments["dst"] == per_pair["_d"]))
    return j.select("blockNumber", "intraBlockTxNumber", F.col("src").alias("snd"),
                    F.col("dst").alias("rcv"), "rel_count")


def payment_projection_counts(accounts: DataFrame) -> DataFrame:
    """Size of the payment graph, from accounts with the payments they send."""
    return accounts.agg(F.count(F.lit(1)).alias("nodeCount"),
                        F.coalesce(F.sum("n_payments"), F.lit(0)).alias("relationshipCount"))


def degree_centrality(accounts: DataFrame, top: int = 50) -> DataFrame:
    """The accounts that send most payments, from accounts with the payments they send."""
    scored = accounts.select(F.col("id").alias("account"),
                             F.col("n_payments").cast("double").alias("degree"))
    return top_k(scored, top, F.col("degree").desc(), F.col("account"))


def large_amount_senders(payments: DataFrame, min_coins: int = 10_000_000) -> DataFrame:
    big = payments.where(F.col("amount") >= F.lit(int(min_coins) * 1_000_000))
    last = F.max(F.struct("blockNumber", "intraBlockTxNumber", "amount"))
    return (big.groupBy(F.col("src").alias("snd")).agg(last.alias("_last"))
            .select("snd", (F.col("_last.amount").cast("double") / 1_000_000).alias("coins")))


def max_payment(payments: DataFrame) -> DataFrame:
    p = payments.where(F.col("amount").isNotNull())
    return top_k(p, 1, F.col("amount").desc(), F.col("blockNumber").desc(),
                 F.col("intraBlockTxNumber").desc()).select(
        F.col("src").alias("snd"), F.col("dst").alias("rcv"),
        (F.col("amount").cast("double") / 1_000_000).alias("coins"))
