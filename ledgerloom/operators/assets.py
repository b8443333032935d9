"""Asset reports over flattened current assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.classify import token_kind
from ledgerloom.operators.histograms import linear_histogram


def asset_overview(assets: DataFrame) -> DataFrame:
    t = F.col("t")
    return assets.agg(
        F.count_if(t == 1).alias("AmountOfNFT"),
        F.count_if(t.isNotNull() & (t != 1)).alias("AmountOfFT"),
        F.count_if(F.col("deleted")).alias("AmountOfDeletedAssets"),
        F.max("created_at").alias("CreationRound"))


def token_creation_times(assets: DataFrame, blocks: DataFrame) -> DataFrame:
    tokens = assets.withColumn("kind", token_kind("t")).where(F.col("kind").isNotNull())
    b = blocks.select(F.col("round").alias("_block_round"), "realtime")
    return (tokens.join(b, tokens["created_at"] == b["_block_round"])
            .select("index", "kind", "realtime", "creator_addr", "t", "un", "an",
                    "au", "am", "m", "r", "f", "c", "deleted", "created_at",
                    "closed_at"))


def token_round_range(assets: DataFrame) -> DataFrame:
    t, c = F.col("t"), F.col("created_at")
    nft, ft = t == 1, t.isNotNull() & (t != 1)
    row = assets.agg(
        F.min(F.when(nft, c)).alias("nft_min"), F.max(F.when(nft, c)).alias("nft_max"),
        F.min(F.when(ft, c)).alias("ft_min"), F.max(F.when(ft, c)).alias("ft_max"),
        F.min(c).alias("all_min"), F.max(c).alias("all_max"))
    kinds = F.array(
        F.struct(F.lit("NFT").alias("kind"), F.col("nft_min").alias("min_created"),
                 F.col("nft_max").alias("max_created")),
        F.struct(F.lit("FT").alias("kind"), F.col("ft_min").alias("min_created"),
                 F.col("ft_max").alias("max_created")),
        F.struct(F.lit("all").alias("kind"), F.col("all_min").alias("min_created"),
                 F.col("all_max").alias("max_created")))
    return row.select(F.inline(kinds))


def nft_vs_ft_hist(assets: DataFrame, bins: int = 50) -> DataFrame:
    tokens = assets.withColumn("series", token_kind("t")).where(F.col("series").isNotNull())
    return linear_histogram(tokens, "created_at", bins, series="series")


def asset_created_vs_deleted_hist(assets: DataFrame, bins: int = 50) -> DataFrame:
    """Creation rounds of assets with a total; destruction rounds of deleted ones.

    Both series come from one pass: each asset emits up to two
    (series, value) pairs.
    """
    pairs = F.array(
        F.when(F.col("t").isNotNull(),
               F.struct(F.lit("created").alias("series"), F.col("created_at").alias("v"))),
        F.when(F.col("deleted") & F.col("closed_at").isNotNull(),
               F.struct(F.lit("deleted").alias("series"), F.col("closed_at").alias("v"))))
    values = (assets.select(F.explode(pairs).alias("p"))
              .where(F.col("p").isNotNull()).select("p.series", "p.v"))
    return linear_histogram(values, "v", bins, series="series")
