"""Declared schemas of the ledger change logs and of the payload JSON.

Reading with a declared schema avoids an inference pass over the data and
pins the column types that every downstream operator relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Change columns that end every change-log row.
CHANGE_FIELDS = [
    T.StructField("cdc_op", T.StringType()),
    T.StructField("cdc_lsn", T.LongType()),
    T.StructField("cdc_ts", T.TimestampType()),
    T.StructField("kafka_ts", T.TimestampType()),
]


def _with_change(fields: list[T.StructField]) -> T.StructType:
    return T.StructType(fields + CHANGE_FIELDS)


TXN_LOG = _with_change([
    T.StructField("round", T.LongType()),
    T.StructField("intra", T.IntegerType()),
    T.StructField("txid", T.StringType()),
    T.StructField("typeenum", T.IntegerType()),
    T.StructField("asset", T.LongType()),
    T.StructField("txn", T.StringType()),
    T.StructField("extra", T.StringType()),
])

BLOCK_LOG = _with_change([
    T.StructField("round", T.LongType()),
    T.StructField("realtime", T.LongType()),
    T.StructField("rewardslevel", T.LongType()),
    T.StructField("header", T.StringType()),
])

ACCOUNT_LOG = _with_change([
    T.StructField("addr", T.StringType()),
    T.StructField("microalgos", T.LongType()),
    T.StructField("rewardsbase", T.LongType()),
    T.StructField("rewards_total", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("closed_at", T.LongType()),
    T.StructField("keytype", T.StringType()),
    T.StructField("account_data", T.StringType()),
])

ASSET_LOG = _with_change([
    T.StructField("index", T.LongType()),
    T.StructField("creator_addr", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("closed_at", T.LongType()),
])

HOLDING_LOG = _with_change([
    T.StructField("addr", T.StringType()),
    T.StructField("assetid", T.LongType()),
    T.StructField("amount", T.DecimalType(20, 0)),
    T.StructField("frozen", T.BooleanType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("closed_at", T.LongType()),
])

APP_LOG = _with_change([
    T.StructField("index", T.LongType()),
    T.StructField("creator", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("closed_at", T.LongType()),
])

APP_OPTIN_LOG = _with_change([
    T.StructField("addr", T.StringType()),
    T.StructField("app", T.LongType()),
    T.StructField("localstate", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("closed_at", T.LongType()),
])

# Change log name -> (schema, business key columns).
CHANGE_LOGS: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "ledger_txn": (TXN_LOG, ("round", "intra")),
    "ledger_block": (BLOCK_LOG, ("round",)),
    "ledger_account": (ACCOUNT_LOG, ("addr",)),
    "ledger_asset": (ASSET_LOG, ("index",)),
    "ledger_holding": (HOLDING_LOG, ("addr", "assetid")),
    "ledger_app": (APP_LOG, ("index",)),
    "ledger_app_optin": (APP_OPTIN_LOG, ("app", "addr")),
}


def business_key(table: str) -> tuple[str, ...]:
    return CHANGE_LOGS[table][1]


def log_schema(table: str) -> T.StructType:
    return CHANGE_LOGS[table][0]


# Fields of the signed-transaction payload under $.txn, in the order of the
# flat transaction table, with their Spark types.
TXN_PAYLOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("fee", T.LongType()), ("fv", T.LongType()), ("gh", T.StringType()),
    ("lv", T.LongType()), ("snd", T.StringType()), ("type", T.StringType()),
    ("gen", T.StringType()), ("grp", T.StringType()), ("lx", T.StringType()),
    ("note", T.StringType()), ("rekey", T.StringType()),
    ("rcv", T.StringType()), ("amt", T.LongType()), ("close", T.StringType()),
    ("votekey", T.StringType()), ("selkey", T.StringType()),
    ("votefst", T.LongType()), ("votelst", T.LongType()),
    ("votekd", T.LongType()), ("nonpart", T.BooleanType()),
    ("caid", T.LongType()), ("apar", T.StringType()),
    ("xaid", T.LongType()), ("aamt", T.LongType()), ("asnd", T.StringType()),
    ("arcv", T.StringType()), ("aclose", T.StringType()),
    ("fadd", T.StringType()), ("faid", T.LongType()), ("afrz", T.BooleanType()),
    ("apid", T.LongType()), ("apan", T.LongType()), ("apat", T.StringType()),
    ("apap", T.StringType()), ("apaa", T.StringType()), ("apsu", T.StringType()),
    ("apfa", T.StringType()), ("apas", T.StringType()), ("apgs", T.StringType()),
    ("apls", T.StringType()), ("apep", T.StringType()),
    ("sig", T.StringType()), ("msig", T.StringType()), ("lsig", T.StringType()),
]

# The whole payload: {"rr": ..., "sig": ..., "txn": {...}}. String fields of
# objects or lists receive the value as JSON text.
TXN_PAYLOAD = T.StructType([
    T.StructField("rr", T.LongType()),
    T.StructField("sig", T.StringType()),
    T.StructField("txn", T.StructType(
        [T.StructField(n, t) for n, t in TXN_PAYLOAD_FIELDS])),
])

# Top-level fields of a block header.
BLOCK_HEADER_FIELDS: list[tuple[str, T.DataType]] = [
    ("gh", T.StringType()), ("ts", T.LongType()), ("gen", T.StringType()),
    ("rnd", T.LongType()), ("rwd", T.StringType()), ("txn", T.StringType()),
    ("earn", T.LongType()), ("frac", T.LongType()), ("prev", T.StringType()),
    ("rate", T.LongType()), ("seed", T.StringType()), ("proto", T.StringType()),
    ("rwcalr", T.LongType()),
]

# Top-level fields of an asset's params. The total is read as text first
# and converted to DECIMAL(38,0) so totals up to 2^64-1 survive.
ASSET_PARAM_FIELDS: list[tuple[str, T.DataType]] = [
    ("t", T.DecimalType(38, 0)), ("dc", T.LongType()), ("df", T.BooleanType()),
    ("un", T.StringType()), ("an", T.StringType()), ("au", T.StringType()),
    ("am", T.StringType()), ("m", T.StringType()), ("r", T.StringType()),
    ("f", T.StringType()), ("c", T.StringType()),
]

# Columns of the flat transaction table, in order.
FLAT_TXN_COLUMNS: list[str] = (
    ["round", "txid", "intra", "typeenum", "asset", "extra", "rr", "sig"]
    + [f"txn_{n}" for n, _ in TXN_PAYLOAD_FIELDS]
)
