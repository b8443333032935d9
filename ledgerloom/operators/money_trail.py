"""Where money can have gone from one account, over any number of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root, work_path


def largest_sender(payments: DataFrame) -> DataFrame:
    """The sender of the largest payment, the latest of equal ones, as (account)."""
    return (payments.where(F.col("amount").isNotNull())
            .orderBy(F.col("amount").desc(), F.col("blockNumber").desc(),
                     F.col("intraBlockTxNumber").desc())
            .limit(1).select(F.col("src").alias("account")))


def money_trail(payments: DataFrame, source: DataFrame) -> DataFrame:
    """Accounts that money of ``source`` (one row, column account) can have reached.

    A payment passes money on if its sender is the source or was reached by a
    strictly earlier payment. Each account comes with the earliest payment that
    reaches it.

    The search goes hop by hop. Only accounts for which the last hop found an
    earlier payment look at their own payments in the next one, and each receiver
    keeps the earliest one, combined map-side. The payments are written once,
    reduced to the columns of the search; they are not laid out by sender, so a
    busy sender's payments stay spread over tasks as long as the frontier is small
    enough to be broadcast, and skew handling splits them beyond that.
    """
    spark = payments.sparkSession
    checkpoint_root(spark)
    path = work_path(spark, "money_trail")
    (payments.where(F.col("amount") > 0)
     .select("src", "dst", F.col("blockNumber").alias("block"),
             F.col("intraBlockTxNumber").alias("intra"), "amount").write.parquet(path))
    moves = spark.read.parquet(path)

    # ``first`` orders by time, so the smallest one is the earliest payment; a
    # payment found again keeps the smaller hop.
    reached = source.select("account", F.struct(
        F.lit(-1).cast("long").alias("block"), F.lit(-1).cast("long").alias("intra"),
        F.lit(None).cast("string").alias("src"), F.lit(None).cast("long").alias("amount"),
        F.lit(0).alias("hop")).alias("first")).checkpoint()
    hop = 0
    while True:
        frontier = reached.where(F.col("first.hop") == hop).select(
            F.col("account").alias("src"), F.struct("first.block", "first.intra").alias("since"))
        if frontier.isEmpty():
            break
        hop += 1
        found = (moves.join(frontier, "src")
                 .where(F.struct("block", "intra") > F.col("since"))
                 .select(F.col("dst").alias("account"), F.struct(
                     "block", "intra", "src", "amount", F.lit(hop).alias("hop")).alias("first")))
        reached = (reached.unionByName(found).groupBy("account")
                   .agg(F.min("first").alias("first")).checkpoint())
    return reached.where(F.col("first.block") >= 0).select(
        "account", F.col("first.block").alias("blockNumber"),
        F.col("first.intra").alias("intraBlockTxNumber"),
        F.col("first.src").alias("from_account"), F.col("first.amount").alias("amount"))
