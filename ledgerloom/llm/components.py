"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerloom.llm.columns import stored


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """node, root: for every linked node the smallest node that it can reach.

    ``links`` has two columns of numbers; direction and repeats don't matter.
    Each round moves the links of every node to its smallest neighbour, first
    those from larger nodes, then those to smaller ones, until all links lead
    to a root. The number of rounds grows with the logarithm of the size of
    the largest component. Rounds are stored, so none is ever run again.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                 .where("high > low").distinct(), "links")
    before = None
    while before != (state := _state(now)):
        before = state
        both = now.union(now.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        up = (both.where("other > node").join(least, "node")
              .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
              .distinct())
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = (up.join(least, "high")
                .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
                .where("high > low").distinct())
        now = stored(down, "links")
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
