"""Asset holding and application opt-in statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.common import share


def asset_holder_stats(holdings: DataFrame) -> DataFrame:
    """Per asset: open holders with a positive amount, the amount they hold
    (exact, 38 digits), the largest holding and the frozen holdings.

    One grouped aggregate, combined map-side, so an asset held by half of all
    accounts is summed in parts before its shuffle.
    """
    open_ = ~F.col("deleted")
    held = open_ & (F.col("amount") > 0)
    return holdings.groupBy("assetid").agg(
        F.count_if(held).alias("holders"),
        F.sum(F.when(held, F.col("amount").cast("decimal(38,0)"))).alias("total_amount"),
        F.max(F.when(held, F.col("amount"))).alias("max_amount"),
        F.count_if(open_ & F.col("frozen")).alias("frozen_holdings"))


def holder_concentration(holdings: DataFrame, top: int = 10) -> DataFrame:
    """Per asset: the share of the amount held that its ``top`` largest
    holders hold, as a percentage.

    The sum of the k largest amounts does not depend on how equal amounts
    are ordered, so the result is exact whatever the tie order. The ranking
    is a row number per asset filtered to ``<= top``; Spark turns that into
    a group limit applied before the shuffle as well, so every map task
    sends at most ``top`` rows per asset and an asset held by half of all
    accounts reaches its final task as a few hundred rows. Totals come from
    a grouped sum combined map-side.
    """
    held = (holdings.where(~F.col("deleted") & (F.col("amount") > 0))
            .select("assetid", "addr", F.col("amount").cast("decimal(38,0)").alias("amount")))
    rank = Window.partitionBy("assetid").orderBy(F.col("amount").desc(), F.col("addr"))
    leaders = (held.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= top)
               .groupBy("assetid").agg(F.sum("amount").alias("top_amount")))
    totals = held.groupBy("assetid").agg(F.count(F.lit(1)).alias("holders"),
                                         F.sum("amount").alias("total_amount"))
    return (totals.join(leaders, "assetid")
            .select("assetid", "holders", "total_amount", "top_amount",
                    share(F.col("top_amount"), F.col("total_amount")).alias("top_percent")))


def app_optin_counts(optins: DataFrame) -> DataFrame:
    """Per application: accounts currently opted in, and closed opt-ins."""
    return optins.groupBy("app").agg(
        F.count_if(~F.col("deleted")).alias("opted_in"),
        F.count_if(F.col("deleted")).alias("closed"))
