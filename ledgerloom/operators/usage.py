"""Transaction and application-call usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.classify import app_call_use_case, tx_use_case
from ledgerloom.operators.common import share, with_totals
from ledgerloom.operators.histograms import linear_histogram


def tx_by_use_case(txns: DataFrame) -> DataFrame:
    """Count per use case, stamped with the newest round of all transactions.

    The groups are bounded by the six type numbers plus null, so the final
    max over the grouped rows runs on at most seven rows.
    """
    per = (txns.groupBy(tx_use_case("typeenum").alias("usecase"))
           .agg(F.count(F.lit(1)).alias("count"), F.max("round").alias("_max")))
    stamp = per.agg(F.max("_max").alias("CreationRound"))
    return with_totals(per, stamp).select("usecase", "count", "CreationRound")


def tx_by_type(flat: DataFrame) -> DataFrame:
    per = flat.groupBy("txn_type").agg(F.count(F.lit(1)).alias("count"))
    total = per.agg(F.sum("count").alias("_total"))
    return (with_totals(per, total)
            .select("txn_type", "count", share(F.col("count"), F.col("_total")).alias("percent")))


def app_calls(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("txn_type") == "appl")


def app_count(apps: DataFrame) -> DataFrame:
    return apps.agg(F.count(F.lit(1)).alias("AmountOfApplications"),
                    F.max("created_at").alias("CreationRound"))


def app_call_by_use_case(flat: DataFrame, apps: DataFrame) -> DataFrame:
    per = (app_calls(flat).groupBy(app_call_use_case().alias("usecase"))
           .agg(F.count(F.lit(1)).alias("count")))
    stamp = apps.agg(F.max("created_at").alias("CreationRound"))
    return with_totals(per, stamp)


def app_call_round_stats(flat: DataFrame) -> DataFrame:
    return app_calls(flat).agg(F.avg("round").alias("mean_round"),
                               F.min("round").alias("min_round"),
                               F.max("round").alias("max_round"))


def app_call_hist(flat: DataFrame, bins: int = 50) -> DataFrame:
    return linear_histogram(app_calls(flat), "round", bins)


def account_activity(flat: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transactions sent and received per account and UTC day.

    The day is that of the block's time (epoch seconds, counted in whole
    UTC days, so no session time zone is involved). An account sends the
    transactions it signs as sender and receives the payments and asset
    transfers naming it as receiver; a transaction to oneself counts both
    ways. Transactions of rounds without a block row have no time and drop
    out. Each transaction becomes one row per role, and the grouped count
    on (account, day) is combined map-side, so a very busy account is
    counted in parts before its shuffle.
    """
    day = F.date_from_unix_date(F.floor(F.col("realtime") / 86400).cast("int"))
    times = blocks.select("round", day.alias("day"))
    roles = F.filter(F.array(
        F.struct(F.col("txn_snd").alias("account"), F.lit(True).alias("sent")),
        F.struct(F.coalesce("txn_rcv", "txn_arcv").alias("account"), F.lit(False).alias("sent"))),
        lambda r: r["account"].isNotNull())
    parts = (flat.select("round", F.explode(roles).alias("r"))
             .join(times, "round")
             .select("r.account", "day", "r.sent"))
    return parts.groupBy("account", "day").agg(
        F.count_if(F.col("sent")).alias("sent"),
        F.count_if(~F.col("sent")).alias("received"))
