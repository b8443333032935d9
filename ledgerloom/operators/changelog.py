"""Current state of a change log.

Each row of a change log is one captured version of a source row. The
current state of a business key is its version with the largest change
sequence number; redelivered copies share that number and are identical, so
any one of them may stand for the version. A key whose current version is a
delete has no current row.

``row_number() ... = 1`` lets Spark insert a per-partition group limit
before the shuffle, so only one candidate per key and map partition crosses
the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schemas import business_key


def latest_versions(df: DataFrame, keys: Sequence[str],
                    order_col: str = "cdc_lsn") -> DataFrame:
    """One row per key: its newest version, delete markers included."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def live_rows(latest: DataFrame) -> DataFrame:
    """Drop keys whose newest version is a delete."""
    return latest.where(F.col("cdc_op").isNull() | (F.col("cdc_op") != "d"))


def current_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current version of every live key of a change log."""
    return live_rows(latest_versions(df, keys))


def current_table(df: DataFrame, table: str) -> DataFrame:
    """``current_rows`` with the business key of a named ledger table."""
    return current_rows(df, business_key(table))


def distinct_changes(df: DataFrame) -> DataFrame:
    """Remove redelivered copies (rows equal in the change sequence number)."""
    return df.dropDuplicates(["cdc_lsn"])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once: empty for a proper keyed table."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def change_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: distinct changes and distinct deletes, copies counted once.

    Copies share their change sequence number and are identical, so a
    distinct on (key, lsn, op), combined map-side, leaves one row per change;
    the per-key counts are then plain counts.
    """
    changes = df.select(*keys, "cdc_lsn", "cdc_op").distinct()
    return (changes.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.count_if(F.col("cdc_op") == "d").alias("n_deletes")))
