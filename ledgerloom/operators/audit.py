"""What the collected ledger lacks.

Every reference to a block, account, asset or application is one small row
(kind of key, key text). References are counted first, combined map-side, so an
asset or account that most rows refer to is one row by the time it meets the
known keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSET_TYPES = (3, 4, 5)
APPLICATION_CALL_TYPE = 6


def _keys(df: DataFrame, *keys: tuple[str, Column | str]) -> DataFrame:
    """One row for each non-null key of a row, as (check_name, key_text)."""
    found = [F.struct(F.lit(kind).alias("check_name"),
                      (F.col(k) if isinstance(k, str) else k).cast("string").alias("key_text"))
             for kind, k in keys]
    return df.select(F.explode(F.array(*found)).alias("k")).select("k.*").where(
        F.col("key_text").isNotNull())


def missing_keys(txns: DataFrame, blocks: DataFrame, accounts: DataFrame, assets: DataFrame,
                 holdings: DataFrame, apps: DataFrame, optins: DataFrame) -> DataFrame:
    """Keys that current rows refer to but that have no current row themselves.

    ``txns`` is the flat transaction table. Returns check_name, key_text and the
    number of references."""
    subject = F.when(F.col("asset") != 0, F.col("asset"))
    references = reduce(DataFrame.unionByName, [
        _keys(txns, ("block", "round"), ("account", "txn_snd"),
              ("asset", F.when(F.col("typeenum").isin(*ASSET_TYPES), subject)),
              ("application", F.when(F.col("typeenum") == APPLICATION_CALL_TYPE, subject))),
        _keys(holdings, ("account", "addr"), ("asset", "assetid")),
        _keys(optins, ("account", "addr"), ("application", "app")),
        _keys(assets, ("account", "creator_addr")),
        _keys(apps, ("account", "creator"))])
    known = reduce(DataFrame.unionByName, [
        _keys(blocks, ("block", "round")), _keys(accounts, ("account", "addr")),
        _keys(assets, ("asset", "index")), _keys(apps, ("application", "index"))])
    counted = references.groupBy("check_name", "key_text").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(known, ["check_name", "key_text"], "left_anti")


def position_gaps(txns: DataFrame) -> DataFrame:
    """Rounds with unused positions below their last transaction."""
    unused = F.max("intra").cast("long") + 1 - F.count_if(F.col("intra") >= 0)
    return (txns.groupBy("round").agg(unused.alias("n")).where(F.col("n") > 0)
            .select(F.lit("position").alias("check_name"),
                    F.col("round").cast("string").alias("key_text"), "n"))
