"""Account balances as they were recorded at given times.

An account's versions and the times asked for are put on one time line, which is cut
into ranges of about equal size. A busy account's line spans several ranges: each range
passes on the newest version that it holds, so no task sees a whole account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import work_path


def balances_at(times: DataFrame, versions: DataFrame) -> DataFrame:
    """Balance of each account at each time: (addr, time, balance).

    ``times`` holds (addr, time) in epoch seconds, repeats allowed; ``versions`` is the
    account change log. The balance is that of the row with the largest change number
    among those captured by then, null if there is none or it is a delete.
    """
    spark = times.sparkSession
    version = F.struct("cdc_lsn", F.when(F.col("cdc_op") != "d", F.col("microalgos"))
                       .alias("balance"))
    # A version counts from the first full second that isn't before its capture.
    second = F.unix_seconds(F.col("cdc_ts") + F.expr("INTERVAL '0.999999' SECOND"))
    known = versions.select("addr", second.alias("time"), version.alias("version"),
                            F.lit(False).alias("asked"))
    asked = times.where("addr IS NOT NULL AND time IS NOT NULL").select(
        "addr", "time", F.lit(None).cast(known.schema["version"].dataType).alias("version"),
        F.lit(True).alias("asked"))
    # One row per account and second, so that ranges can be cut anywhere.
    line = (known.unionByName(asked).groupBy("addr", "time")
            .agg(F.max("version").alias("version"), F.max("asked").alias("asked")))
    path = work_path(spark, "balance_times")
    # Stored, as the ranges of a second run could lie elsewhere.
    cut = line.repartitionByRange("addr", "time").withColumn("part", F.spark_partition_id())
    cut.write.parquet(path)
    line = spark.read.schema(cut.schema).parquet(path)

    earlier = Window.partitionBy("addr").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    passed_on = (line.groupBy("addr", "part").agg(F.max("version").alias("version"))
                 .select("addr", "part", F.max("version").over(earlier).alias("before"))
                 .where("before IS NOT NULL"))
    so_far = F.max("version").over(Window.partitionBy("addr", "part").orderBy("time"))
    return (line.withColumn("within", so_far).where("asked")
            .join(passed_on, ["addr", "part"], "left")
            .select("addr", "time", F.greatest("within", "before")["balance"].alias("balance")))


def payment_balances(payments: DataFrame, blocks: DataFrame, versions: DataFrame) -> DataFrame:
    """Every payment with what its sender and receiver owned at its block's time.

    Both balances are null for a payment whose block is missing."""
    spark = payments.sparkSession
    path = work_path(spark, "timed_payments")
    times = blocks.select(F.col("round").alias("blockNumber"), F.col("realtime").alias("time"))
    timed = (payments.select("blockNumber", "intraBlockTxNumber", "src", "dst", "amount")
             .join(times, "blockNumber", "left"))
    timed.write.parquet(path)
    timed = spark.read.schema(timed.schema).parquet(path)
    ends = timed.select(F.explode(F.array("src", "dst")).alias("addr"), "time")
    found = balances_at(ends, versions)

    def of(end: str) -> DataFrame:
        return found.select(F.col("addr").alias(end), "time",
                            F.col("balance").alias(f"{end}_balance"))
    return (timed.join(of("src"), ["src", "time"], "left").join(of("dst"), ["dst", "time"], "left")
            .select("blockNumber", "intraBlockTxNumber", "src", "dst", "amount",
                    "src_balance", "dst_balance"))
