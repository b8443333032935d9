"""Small shared building blocks for report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row.

    The aggregate has exactly one row, so broadcasting it is bounded; this
    replaces collecting a scalar to the driver and sending it back as a
    literal.
    """
    return df.crossJoin(F.broadcast(totals))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first k rows by the given order (distributed partial top-k)."""
    return df.orderBy(*order).limit(k)


def share(part: Column, whole: Column) -> Column:
    """part * 100 / whole as a double; null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def rounds_below(df: DataFrame, limit: int, col: str = "round") -> DataFrame:
    """Rows before a round limit; the predicate reaches the parquet scan."""
    return df.where(F.col(col) < limit)


def between_rounds(df: DataFrame, lo: int, hi: int, col: str = "round",
                   bucket_col: str = "spark_partition", size: int = 10_000) -> DataFrame:
    """Rows with lo <= round <= hi of a table partitioned by round bucket.

    Besides the round predicate it adds the implied bucket range, so only
    the partitions that can hold such rows are listed and read.
    """
    lo_b = int((lo / size) + 0.5)
    hi_b = int((hi / size) + 0.5)
    return df.where(F.col(bucket_col).between(lo_b, hi_b) & F.col(col).between(lo, hi))
