"""Asset and token reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import assets as S
from ledgerloom.plans.inputs import blocks, flat_assets
from ledgerloom.session import work_path
from ledgerloom.sinks.tables import record_run, recorded


@recorded
def asset_overview(spark: SparkSession, base: str) -> DataFrame:
    """Unique tokens, fungible tokens and destroyed assets, with the newest creation round."""
    return S.asset_overview(flat_assets(spark, base))


def token_creation_times(spark: SparkSession, base: str) -> DataFrame:
    """Unique and fungible tokens with the block time of their creation round.

    Each kind has a result table of its own, ``nft_creation_times`` and
    ``ft_creation_times`` (see ``current_report``)."""
    tokens = S.token_creation_times(flat_assets(spark, base), blocks(spark, base))
    nfts, fts = (record_run(tokens.where(F.col("kind") == kind),
                            work_path(spark, "reports", f"{kind.lower()}_creation_times",
                                      unique=False)) for kind in ("NFT", "FT"))
    return nfts.unionByName(fts)


def token_round_range(spark: SparkSession, base: str) -> DataFrame:
    """First and last creation round of unique tokens, fungible tokens and all assets."""
    return S.token_round_range(flat_assets(spark, base))


def nft_vs_ft_hist(spark: SparkSession, base: str) -> DataFrame:
    """Creation rounds of unique and fungible tokens, 50 bins each."""
    return S.nft_vs_ft_hist(flat_assets(spark, base))


def asset_created_vs_deleted_hist(spark: SparkSession, base: str) -> DataFrame:
    """Creation and destruction rounds of assets, 50 bins each."""
    return S.asset_created_vs_deleted_hist(flat_assets(spark, base))
