"""Classification rules as column expressions.

The ledger's tools state some rules in more than one way (the batch graph
builder, the change-stream graph connector and the dashboard reports each
have their own); each variant is a separate named rule here, so every report
keeps the meaning it was defined with. All are plain ``when`` chains and run
inside whole-stage code generation, on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction type number -> use-case name of the transaction dashboard.
TX_USE_CASES = {1: "payment", 2: "keyreg", 3: "assetconfig",
                4: "assettransfer", 5: "assetfreeze", 6: "application"}

# On-completion code of an application call -> dashboard use-case name.
APP_CALL_USE_CASES = {1: "opt_in", 2: "close_out", 3: "clear_state",
                      4: "updateSC", 5: "deleteSC"}

# On-completion code of an application call -> graph edge call type.
APP_CALL_TYPES = {4: "update", 5: "delete", 1: "opt-in", 2: "close-out",
                  3: "clear-state"}


def _lookup(col: Column, mapping: dict, otherwise=None) -> Column:
    expr = None
    for key, name in mapping.items():
        expr = F.when(col == key, name) if expr is None else expr.when(col == key, name)
    return expr.otherwise(otherwise) if otherwise is not None else expr


def tx_use_case(typeenum: str | Column = "typeenum") -> Column:
    """payment, keyreg, assetconfig, assettransfer, assetfreeze, application."""
    return _lookup(F.col(typeenum) if isinstance(typeenum, str) else typeenum,
                   TX_USE_CASES)


def app_call_use_case() -> Column:
    """Dashboard rule: create needs only a missing code and a program."""
    apan = F.col("txn_apan")
    rule = _lookup(apan, APP_CALL_USE_CASES)
    return (F.when(apan.isin(*APP_CALL_USE_CASES), rule)
            .when(apan.isNull() & F.col("txn_apap").isNotNull(), "createSC")
            .otherwise("NoOp"))


def _app_call_by_code(create: Column) -> Column:
    apan = F.col("txn_apan")
    expr = F.when(create, "create")
    for code, name in APP_CALL_TYPES.items():
        expr = expr.when(apan == code, name)
    return expr.otherwise("noOp")


def app_call_type() -> Column:
    """Batch graph rule: create needs no code, no id and both programs."""
    return _app_call_by_code(
        F.col("txn_apan").isNull() & F.col("txn_apid").isNull()
        & F.col("txn_apap").isNotNull() & F.col("txn_apsu").isNotNull())


def app_call_type_short() -> Column:
    """Connector rule: create needs only a missing code and a missing id."""
    return _app_call_by_code(F.col("txn_apan").isNull() & F.col("txn_apid").isNull())


def keyreg_type() -> Column:
    """Online when any participation key field is given."""
    fields = ["txn_selkey", "txn_votefst", "txn_votekd", "txn_votekey", "txn_votelst"]
    any_set = F.lit(False)
    for f in fields:
        any_set = any_set | F.col(f).isNotNull()
    return F.when(any_set, "online").otherwise("offline")


def keyreg_status() -> Column:
    """Reward report rule: offline when no first voting round is given."""
    return F.when(F.col("txn_votefst").isNull(), "offline").otherwise("online")


def keyreg_type_selkey() -> Column:
    """Connector rule: online exactly when a selection key is given."""
    return F.when(F.col("txn_selkey").isNotNull(), "online").otherwise("offline")


def asset_config_type() -> Column:
    caid, apar = F.col("txn_caid"), F.col("txn_apar")
    return (F.when(caid.isNull(), "creation")
            .when(apar.isNotNull(), "configuration")
            .otherwise("destruction"))


def asset_transfer_type() -> Column:
    return (F.when(F.col("txn_asnd").isNotNull(), "revoke")
            .when(F.col("txn_snd") == F.col("txn_arcv"), "opt-in")
            .otherwise("transfer"))


def asset_freeze_type() -> Column:
    """freeze when the flag is true, unfreeze when false, null when absent."""
    afrz = F.col("txn_afrz")
    return F.when(afrz, "freeze").when(~afrz, "unfreeze")


def asset_freeze_type_present() -> Column:
    """Connector rule: freeze whenever the flag is present."""
    return F.when(F.col("txn_afrz").isNotNull(), "freeze").otherwise("unfreeze")


def payment_type() -> Column:
    return F.when(F.col("txn_close").isNotNull(), "closeAccount").otherwise("pay")


def token_kind(t: str | Column = "t") -> Column:
    """NFT for a total of exactly one, FT for any other total, else null."""
    total = F.col(t) if isinstance(t, str) else t
    return F.when(total == 1, "NFT").when(total.isNotNull(), "FT")
