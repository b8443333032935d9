"""Flat typed tables from the JSON payload columns.

Each flattening is one projection over a single ``from_json`` per row, so it
is a narrow, codegen-friendly stage that needs no shuffle; on a stream it
runs unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.payload import (
    BLOCK_HEADER_FIELDS, asset_param_columns, json_object_or_null,
    parse_asset_params, parse_block_header, parse_txn_payload,
    txn_payload_columns,
)
from ledgerloom.schemas import FLAT_TXN_COLUMNS


def parsed_once(parsed: Column, name: str) -> Column:
    """The parsed payload as a generated column, evaluated once per row.

    A one-element ``inline_outer`` is a generator: filters on the payload's
    fields stay above it, so the optimizer cannot copy the parse into a
    pushed-down filter and run it twice. Filters on plain columns (such as
    the type number) still go below it, so only matching rows are parsed.
    """
    return F.inline_outer(F.array(F.struct(parsed.alias(name))))


def flatten_txn(txns: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw transactions -> the 52-column flat transaction table.

    ``keep`` names extra input columns (such as cdc_lsn) to carry along in
    front of the flat columns.
    """
    parsed = txns.select("*", parsed_once(parse_txn_payload("txn"), "_payload"))
    return parsed.select(
        *keep,
        "round", "txid", F.col("intra").cast("bigint").alias("intra"),
        "typeenum", "asset", "extra",
        *txn_payload_columns("_payload"),
    )


def flatten_block_header(blocks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw block headers -> round, realtime, rewardslevel + header fields."""
    parsed = blocks.select("*", parsed_once(parse_block_header("header"), "_header"))
    return parsed.select(
        *keep, "round", "realtime", "rewardslevel",
        *[F.col(f"_header.{n}").alias(n) for n, _ in BLOCK_HEADER_FIELDS])


def flatten_asset(assets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw assets -> pass-through columns + typed params (t as DECIMAL(38,0))."""
    parsed = assets.select("*", parsed_once(parse_asset_params("params"), "_params"))
    return parsed.select(
        "index", "creator_addr", "deleted", "created_at", "closed_at", *keep,
        *asset_param_columns("_params"))


def compact_records(flat: DataFrame, key: tuple[str, ...] = ("round", "intra")) -> DataFrame:
    """One JSON object per row holding only the non-null columns.

    ``to_json`` leaves null members out; numbers and booleans stay JSON
    numbers and booleans, text (also text that holds JSON) stays a string.
    """
    cols = [c for c in flat.columns]
    return flat.select(*key, F.to_json(F.struct(*cols)).alias("record"))


def payload_problems(current_txns: DataFrame) -> DataFrame:
    """Current transactions whose payload is unreadable, with the reason.

    ``invalid_json``: the text is not a JSON object. ``missing_txn``: it is,
    but has no object under ``txn``.
    """
    top = current_txns.withColumn("_top", json_object_or_null("txn"))
    inner = F.col("_top").getItem("txn")
    reason = (F.when(F.col("_top").isNull(), "invalid_json")
              .when(json_object_or_null(inner).isNull(), "missing_txn"))
    return (top.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("round", "intra", "txid", "cdc_lsn", "txn", "reason"))


def valid_payloads(current_txns: DataFrame) -> DataFrame:
    """The complement of ``payload_problems``: rows safe to flatten."""
    top = json_object_or_null("txn")
    inner = top.getItem("txn")
    return current_txns.where(json_object_or_null(inner).isNotNull())


__all__ = ["flatten_txn", "flatten_block_header", "flatten_asset",
           "compact_records", "payload_problems", "valid_payloads",
           "FLAT_TXN_COLUMNS"]
