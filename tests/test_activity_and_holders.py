"""Holder concentration and account activity on small hand-made rows,
checked against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from ledgerloom.operators.holdings import holder_concentration
from ledgerloom.operators.usage import account_activity

HOLDING = T.StructType([
    T.StructField("addr", T.StringType()), T.StructField("assetid", T.LongType()),
    T.StructField("amount", T.DecimalType(20, 0)), T.StructField("deleted", T.BooleanType())])


def test_holder_concentration_brute_force(spark):
    rows = []
    # Asset 1: 40 holders with many equal amounts (ties at the tenth place).
    rows += [(f"a{i:02d}", 1, Decimal(100 if i < 15 else i), False) for i in range(40)]
    # Asset 2: fewer holders than the top count, one above bigint range.
    rows += [("b1", 2, Decimal(18_446_744_073_709_551_615), False), ("b2", 2, Decimal(5), False)]
    # Asset 3: only deleted and empty holdings; it has no row in the result.
    rows += [("c1", 3, Decimal(0), True), ("c2", 3, Decimal(0), False)]
    # Deleted and zero holdings of asset 1 are not counted.
    rows += [("z1", 1, Decimal(10**9), True), ("z2", 1, Decimal(0), False)]
    got = {r["assetid"]: r for r in holder_concentration(spark.createDataFrame(rows, HOLDING))
           .collect()}
    want = {}
    for asset in {r[1] for r in rows}:
        amounts = sorted((r[2] for r in rows if r[1] == asset and not r[3] and r[2] > 0),
                         reverse=True)
        if amounts:
            want[asset] = (len(amounts), sum(amounts), sum(amounts[:10]))
    assert set(got) == set(want) == {1, 2}
    for asset, (n, total, top) in want.items():
        r = got[asset]
        assert (r["holders"], r["total_amount"], r["top_amount"]) == (n, total, top)
        assert abs(r["top_percent"] - float(top) * 100 / float(total)) < 1e-9
    assert got[2]["top_percent"] == 100.0


def test_account_activity_brute_force(spark):
    flat = spark.createDataFrame(
        [(1, "x", "y", None), (1, "x", None, "z"), (2, "x", "x", None), (2, "y", None, None),
         (3, None, "y", None), (9, "x", "y", None)],
        "round long, txn_snd string, txn_rcv string, txn_arcv string")
    day0 = 19_000 * 86_400
    # Rounds 1 and 2 fall on the same UTC day, round 3 one second into the next;
    # round 9 has no block row and drops out.
    blocks = spark.createDataFrame([(1, day0), (2, day0 + 86_399), (3, day0 + 86_400)],
                                   "round long, realtime long")
    got = {(r["account"], r["day"]): (r["sent"], r["received"])
           for r in account_activity(flat, blocks).collect()}
    d0 = dt.date(1970, 1, 1) + dt.timedelta(days=19_000)
    d1 = d0 + dt.timedelta(days=1)
    assert got == {("x", d0): (3, 1), ("y", d0): (1, 1), ("z", d0): (0, 1), ("y", d1): (0, 1)}
