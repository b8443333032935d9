"""Money that goes in circles: three accounts that each pay the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root


def _partners(payments: DataFrame) -> DataFrame:
    """One row per pair of accounts a < b: what a paid b and b paid a, null for nothing."""
    amount = F.col("amount").cast("decimal(38,0)")
    forth = F.col("src") < F.col("dst")
    return (payments.where("amount > 0 AND src <> dst")
            .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .agg(F.sum(F.when(forth, amount)).cast("decimal(38,0)").alias("a_paid"),
                 F.sum(F.when(~forth, amount)).cast("decimal(38,0)").alias("b_paid")))


def _circle(first: str, second: str, third: str, *paid: str) -> Column:
    """A circle that starts at its smallest account, null if one of the payments is missing."""
    turns = [F.struct(F.col(x).alias("account1"), F.col(y).alias("account2"),
                      F.col(z).alias("account3"))
             for x, y, z in [(first, second, third), (second, third, first),
                             (third, first, second)]]
    whole = F.lit(True)
    for p in paid:
        whole = whole & F.col(p).isNotNull()
    return F.when(whole, F.struct(F.least(*turns).alias("turn"), F.least(*paid).alias("amount")))


def money_circles(payments: DataFrame) -> DataFrame:
    """Circles of three accounts with the most that can have gone all the way round.

    Every pair of partners hangs on the account with fewer partners. A circle is then
    found once, at its least connected account, and even the busiest account has no more
    than about the square root of twice the number of pairs hanging on it; pairs of those
    are looked up among the partners.
    """
    checkpoint_root(payments.sparkSession)
    pairs = _partners(payments).checkpoint()
    degrees = (pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id")
               .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    ranked = (pairs.join(degrees.select(F.col("id").alias("a"), F.col("n").alias("a_n")), "a")
              .join(degrees.select(F.col("id").alias("b"), F.col("n").alias("b_n")), "b"))
    a_first = F.struct("a_n", "a") < F.struct("b_n", "b")

    def either(x: str, y: str) -> Column:
        return F.when(a_first, F.col(x)).otherwise(F.col(y))
    # low is the account with fewer partners; gave is what it paid, got what it was paid.
    hung = ranked.select(
        either("a", "b").alias("low"), either("b", "a").alias("high"),
        either("b_n", "a_n").alias("n"), either("a_paid", "b_paid").alias("gave"),
        either("b_paid", "a_paid").alias("got")).checkpoint()

    one = hung.select(F.col("low").alias("u"), F.col("high").alias("v"), F.col("n").alias("v_n"),
                      F.col("gave").alias("uv"), F.col("got").alias("vu"))
    two = hung.select(F.col("low").alias("u"), F.col("high").alias("w"), F.col("n").alias("w_n"),
                      F.col("gave").alias("uw"), F.col("got").alias("wu"))
    across = hung.select(F.col("low").alias("v"), F.col("high").alias("w"),
                         F.col("gave").alias("vw"), F.col("got").alias("wv"))
    open_ends = (one.join(two, "u").where(F.struct("v_n", "v") < F.struct("w_n", "w"))
                 .where("(uv IS NOT NULL AND wu IS NOT NULL) OR (uw IS NOT NULL AND vu IS NOT NULL)"))
    return (open_ends.join(across, ["v", "w"])
            .select(F.explode(F.array(_circle("u", "v", "w", "uv", "vw", "wu"),
                                      _circle("u", "w", "v", "uw", "wv", "vu"))).alias("c"))
            .where("c IS NOT NULL").select("c.turn.*", "c.amount"))
