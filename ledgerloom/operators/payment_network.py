"""How deep accounts lie in the payment network, and how many others they reach."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.graph_algorithms import EDGES_PER_PART, _cut, _StoredEdges


def payment_cores(vertices: DataFrame, edges: DataFrame, steps_per_cut: int = 4,
                  per_part: int = EDGES_PER_PART) -> DataFrame:
    """Core number of every account: (id, core).

    Accounts start with their number of partners. In each step an account takes the
    largest h for which h partners have a value of at least h. Values only fall, and
    where they rest they are the core numbers; so the sum of all values tells when to
    stop. Partners are counted by value before they meet, which leaves even a hub with
    few rows: there are few different large values.
    """
    both = edges.where("src <> dst").select(F.inline(F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))).distinct()
    partners = _StoredEdges(_cut(both), "src", "partners", per_part)
    falling = Window.partitionBy("dst").orderBy(F.col("core").desc())

    def step(values: DataFrame) -> DataFrame:
        counts = (partners.join(values).groupBy("dst", "core")
                  .agg(F.count(F.lit(1)).alias("n")))
        return (counts.withColumn("as_deep", F.sum("n").over(falling))
                .groupBy(F.col("dst").alias("src"))
                .agg(F.max(F.least("core", "as_deep")).alias("core")))

    values = _cut(partners.rows.groupBy("src").agg(F.count(F.lit(1)).alias("core")))
    total = values.agg(F.sum("core")).first()[0]
    while total:
        for _ in range(steps_per_cut):
            values = step(values)
        values = _cut(values)
        before, total = total, values.agg(F.sum("core")).first()[0]
        if total == before:
            break
    return (vertices.join(values.withColumnRenamed("src", "id"), "id", "left")
            .select("id", F.coalesce("core", F.lit(0).cast("bigint")).alias("core")))


def payment_reach(vertices: DataFrame, edges: DataFrame, max_hops: int = 4,
                  per_part: int = EDGES_PER_PART) -> DataFrame:
    """Accounts that each account's money can reach within 1 to ``max_hops`` payments.

    Returns (id, hops, reach), the account itself included. An account's reach is a sketch
    of 4 KB at most, with a standard error of 1.6 percent; each hop merges the sketches of
    the accounts that it pays, so the cost of a hop does not depend on how far money gets.
    """
    # Every account pays itself, so that it keeps what it has reached.
    paid = (edges.select("src", "dst")
            .unionByName(vertices.select(F.col("id").alias("src"), F.col("id").alias("dst")))
            .where("src IS NOT NULL AND dst IS NOT NULL").distinct())
    paid = _StoredEdges(_cut(paid), "dst", "paid_accounts", per_part)
    reached = vertices.groupBy(F.col("id").alias("dst")).agg(
        F.hll_sketch_agg("id", F.lit(12)).alias("reached"))
    hops = []
    for hop in range(1, max_hops + 1):
        reached = _cut(paid.join(reached).groupBy("src").agg(
            F.hll_union_agg("reached").alias("reached")).withColumnRenamed("src", "dst"))
        hops.append(reached.select(F.col("dst").alias("id"), F.lit(hop).alias("hops"),
                                   F.hll_sketch_estimate("reached").cast("double").alias("reach")))
    return reduce(DataFrame.unionByName, hops)
