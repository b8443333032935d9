"""Distribution of payment sizes over any range of days, from one summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# Values that a summary keeps per level: its ranks are then off by well under 1 percent.
SUMMARY_SIZE = 800


def day_summaries(payments: DataFrame, blocks: DataFrame) -> DataFrame:
    """One quantile sketch of the amounts per UTC day of block time: (day, sizes).

    Sketches are built where the payments lie, so only they are shuffled. Payments without
    an amount or a block are left out."""
    day = F.to_date(F.timestamp_seconds("realtime"))
    return (payments.where("amount IS NOT NULL")
            .join(blocks.select(F.col("round").alias("blockNumber"), day.alias("day")),
                  "blockNumber")
            .groupBy("day").agg(F.kll_sketch_agg_bigint("amount", SUMMARY_SIZE).alias("sizes")))


def _quantiles(merged: DataFrame, key: list[str], percents: Sequence[int]) -> DataFrame:
    sizes = [F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_n_bigint("sizes").alias("n"),
                      F.kll_sketch_get_quantile_bigint("sizes", F.lit(p / 100)).alias("amount"))
             for p in percents]
    return merged.select(*key, F.inline(F.array(*sizes)))


def sizes_between(summaries: DataFrame, first: str, last: str,
                  percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Sizes of the payments from day ``first`` to day ``last``: (percent, n, amount).

    No rows if there were no payments."""
    merged = (summaries.where(F.col("day").between(F.lit(first).cast("date"),
                                                   F.lit(last).cast("date")))
              .agg(F.count(F.lit(1)).alias("days"), F.kll_merge_agg_bigint("sizes").alias("sizes"))
              .where("days > 0"))
    return _quantiles(merged, [], percents)


def trailing_sizes(summaries: DataFrame, length: int,
                   percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Sizes over the ``length`` days up to each day with payments.

    Returns (last_day, percent, n, amount)."""
    days = summaries.select(F.col("day").alias("last_day"))
    ranges = summaries.select("sizes", F.explode(F.sequence(
        "day", F.date_add("day", length - 1))).alias("last_day"))
    merged = (ranges.join(days, "last_day", "left_semi").groupBy("last_day")
              .agg(F.kll_merge_agg_bigint("sizes").alias("sizes")))
    return _quantiles(merged, ["last_day"], percents)
