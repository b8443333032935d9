"""Figures of past days, rebuilt from the change logs.

The state of a key on a day is its version with the largest change number among
those captured by then. So a version adds its figures on its day and takes them
back on the day of the next version that replaces it; summed over all keys and
added up over the days, these changes give each day's totals. Versions are first
reduced to one per key and day, so a key that changes all the time stays small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_day(col: str) -> Column:
    """The UTC day of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86_400).cast("int"))


def daily_changes(log: DataFrame, key: str, figures: dict[str, Column]) -> DataFrame:
    """By how much each day's versions change the totals of ``figures``.

    One row per day on which the log has changes."""
    names = list(figures)
    by_day = (log.select(F.col(key).alias("key"), utc_day("cdc_ts").alias("day"), "cdc_lsn",
                         F.when(F.col("cdc_op") != "d", F.struct(
                             *[c.cast("decimal(38,0)").alias(n) for n, c in figures.items()]))
                         .alias("now"))
              .groupBy("key", "day").agg(F.max(F.struct("cdc_lsn", "now")).alias("v"))
              .select("key", "day", "v.*"))
    days = Window.partitionBy("key").orderBy("day")
    # A version that is older than one captured on an earlier day changes nothing.
    newest_so_far = F.max("cdc_lsn").over(days.rowsBetween(Window.unboundedPreceding, -1))
    steps = (by_day.withColumn("newest", newest_so_far)
             .withColumn("counts", F.col("newest").isNull() | (F.col("cdc_lsn") > F.col("newest"))))
    effective = (steps.where("counts").withColumn("old", F.lag("now").over(days))
                 .select("day", *[(F.coalesce(f"now.{n}", F.lit(0))
                                   - F.coalesce(f"old.{n}", F.lit(0))).alias(n) for n in names]))
    all_days = log.select(utc_day("cdc_ts").alias("day"), *[
        F.lit(0).cast("decimal(38,0)").alias(n) for n in names]).distinct()
    return (effective.unionByName(all_days).groupBy("day")
            .agg(*[F.sum(n).cast("decimal(38,0)").alias(n) for n in names]))


def headline_history(accounts: DataFrame, assets: DataFrame, apps: DataFrame) -> DataFrame:
    """Accounts, stakers, balances, tokens and applications at the end of each day.

    Takes the change logs, that of assets with its parameters flattened."""
    t = F.col("t")
    one = F.lit(1)
    changes = [
        daily_changes(accounts, "addr", {
            "accounts": one, "stakers": (F.col("rewards_total") > 0).cast("int"),
            "balance": F.col("microalgos"), "rewards": F.col("rewards_total")}),
        daily_changes(assets, "index", {
            "nft": (t == 1).cast("int"), "ft": (t != 1).cast("int"),
            "deleted_assets": F.col("deleted").cast("int")}),
        daily_changes(apps, "index", {"applications": one})]
    joined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes)
    names = [c for c in joined.columns if c != "day"]
    per_day = joined.groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    # One row per day by now, so a single ordered pass is small.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = {n: F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("decimal(38,0)") for n in names}
    rows = per_day.select("day", *[total[n].alias(n) for n in names])
    sums = ("balance", "rewards")
    return rows.select("day", *[
        F.when(F.col("accounts") > 0, F.col(n)).alias(n) if n in sums
        else F.col(n).cast("long").alias(n) for n in names])
