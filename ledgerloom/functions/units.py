"""Units, encodings and bucket numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO_PER_COIN = 1_000_000
ROUND_BUCKET_SIZE = 10_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_coins(col: str | Column) -> Column:
    """Integer micro-units to coins as a double."""
    return _c(col).cast("double") / MICRO_PER_COIN


def utc_text(epoch_seconds: str | Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session zone.

    Adding seconds to a timestamp without time zone keeps the session zone out
    of the conversion.
    """
    ts = F.timestamp_add("SECOND", _c(epoch_seconds),
                         F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def base64_to_hex(col: str | Column) -> Column:
    """Lower-case hex of the bytes a base64 text encodes; null if invalid."""
    return F.lower(F.hex(F.try_to_binary(_c(col), F.lit("base64"))))


def round_bucket(col: str | Column, size: int = ROUND_BUCKET_SIZE) -> Column:
    """Partition number: value / size rounded half up, as int."""
    return F.round(_c(col).cast("double") / size).cast("int")
