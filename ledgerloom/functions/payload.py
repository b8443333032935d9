"""Typed extraction from JSON text columns.

Payloads are parsed once per row with ``from_json`` and a declared schema;
Catalyst prunes the schema to the fields a query actually uses. Numbers that
do not fit their type, and values of another JSON type, give null for that
field only; unreadable text gives null in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import (
    ASSET_PARAM_FIELDS, BLOCK_HEADER_FIELDS, TXN_PAYLOAD, TXN_PAYLOAD_FIELDS,
)


def strict_json(text: str | Column, schema: T.DataType) -> Column:
    """The value of a text that is one JSON value and nothing else, or null.

    Read as the only element of a list: a lone value may be followed by anything."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema),
                         {"allowSingleQuotes": "false"})
    return F.transform(F.array(parsed), lambda a: F.when(F.size(a) == 1, a[0]))[0]


def parse_txn_payload(col: str | Column = "txn") -> Column:
    """Struct of the signed-transaction payload (rr, sig, txn.*)."""
    return strict_json(col, TXN_PAYLOAD)


def txn_payload_columns(parsed: str = "_payload") -> list[Column]:
    """rr, sig and one ``txn_<field>`` column per payload field."""
    cols = [F.col(f"{parsed}.rr").alias("rr"), F.col(f"{parsed}.sig").alias("sig")]
    cols += [F.col(f"{parsed}.txn.{name}").alias(f"txn_{name}")
             for name, _ in TXN_PAYLOAD_FIELDS]
    return cols


_BLOCK_HEADER = T.StructType([T.StructField(n, t) for n, t in BLOCK_HEADER_FIELDS])


def parse_block_header(col: str | Column = "header") -> Column:
    return strict_json(col, _BLOCK_HEADER)


# The total is read as JSON text and converted exactly; a decimal field in
# from_json would depend on the reader's float/decimal options.
_ASSET_PARAMS = T.StructType([
    T.StructField(n, T.StringType() if n == "t" else t)
    for n, t in ASSET_PARAM_FIELDS
])


def parse_asset_params(col: str | Column = "params") -> Column:
    return strict_json(col, _ASSET_PARAMS)


def asset_param_columns(parsed: str = "_params") -> list[Column]:
    out = []
    for name, dtype in ASSET_PARAM_FIELDS:
        c = F.col(f"{parsed}.{name}")
        if name == "t":
            c = c.try_cast(dtype)
        out.append(c.alias(name))
    return out


def json_object_or_null(col: str | Column) -> Column:
    """Map of the top-level members when the text is a JSON object."""
    return strict_json(col, T.MapType(T.StringType(), T.StringType()))
