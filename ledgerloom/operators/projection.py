"""The payment graph in a form that several measures can share.

A projection is one table with the columns src, dst and k. A row with a dst says
that src paid dst k times. A row without one names an account, so accounts that
never pay are there too. It is built in one pass over the transactions; stored
once, it serves any number of measures without another look at them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerloom.operators import graph as G
from ledgerloom.operators.graph_algorithms import eigenvector_centrality


def payment_projection(flat: DataFrame) -> DataFrame:
    """The projection of flat transactions. Repeated payments are added up before
    the shuffle, so a busy pair costs one row per task."""
    pays = F.col("edge_type") == G.PAYMENT
    reaches_account = pays | (F.col("edge_type") == G.ASSET_TRANSFER)

    def row(src: str, dst=F.lit(None).cast("string")):
        return F.struct(F.col(src).alias("src"), dst.alias("dst"))

    rows = F.array(row("src"), F.when(reaches_account, row("dst")),
                   F.when(pays, row("src", F.col("dst"))))
    return (G.all_edges(flat).select(F.explode(rows).alias("row")).where("row is not null")
            .groupBy("row.src", "row.dst").agg(F.count("*").alias("k")))


def accounts(projection: DataFrame) -> DataFrame:
    """id of every account."""
    return projection.where("dst is null").select(F.col("src").alias("id"))


def payers(projection: DataFrame) -> DataFrame:
    """src, dst, k: who paid whom how often."""
    return projection.where("dst is not null")


def account_importance(projection: DataFrame) -> DataFrame:
    """Per account: payments sent and received, accounts paid and paid by, and
    eigenvector centrality. Payments to oneself count on both sides."""
    def side(end: str, sent, paid, received, paid_by):
        return F.struct(F.col(end).alias("id"), sent.alias("sent"), paid.alias("paid"),
                        received.alias("received"), paid_by.alias("paid_by"))

    k, one, none = F.col("k"), F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = F.array(side("src", k, one, none, none), side("dst", none, none, k, one))
    columns = ["sent", "paid", "received", "paid_by"]
    degrees = (payers(projection).select(F.inline(sides))
               .groupBy("id").agg(*[F.sum(c).alias(c) for c in columns]))
    scores = eigenvector_centrality(accounts(projection), payers(projection))
    return (scores.join(degrees, "id", "left").na.fill(0, columns)
            .select(F.col("id").alias("account"), *columns, F.col("score").alias("eigenvector")))
