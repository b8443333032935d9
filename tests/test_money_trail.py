"""Money trails against one ordered pass over all payments."""

from __future__ import annotations

import random

from ledgerloom.operators.money_trail import largest_sender, money_trail

PAYMENTS = "src string, dst string, amount bigint, blockNumber bigint, intraBlockTxNumber bigint"


def one_pass(payments, source):
    first = {}
    for src, dst, amount, block, intra in sorted(payments, key=lambda p: p[3:]):
        if (amount or 0) > 0 and (src == source or src in first) \
                and dst != source and dst not in first:
            first[dst] = (dst, block, intra, src, amount)
    return sorted(first.values())


def test_trail_equals_one_pass_in_time_order(spark):
    rng = random.Random(3)
    names = [f"A{i}" for i in range(40)]
    rows = [(rng.choice(names), rng.choice(names), rng.choice([None, 0, 5, 900]), n // 7, n % 7)
            for n in range(150)]
    source = spark.createDataFrame([("A1",)], "account string")
    got = money_trail(spark.createDataFrame(rows, PAYMENTS), source)
    assert sorted(tuple(r) for r in got.collect()) == one_pass(rows, "A1")


def test_money_moves_forward_in_time_only(spark):
    rows = [("B", "C", 5, 1, 0), ("A", "B", 5, 1, 1), ("B", "D", 5, 1, 2), ("D", "A", 5, 2, 0)]
    payments = spark.createDataFrame(rows, PAYMENTS)
    source = spark.createDataFrame([("A",)], "account string")
    assert {r["account"] for r in money_trail(payments, source).collect()} == {"B", "D"}


def test_no_payments_no_trail(spark):
    empty = spark.createDataFrame([], PAYMENTS)
    assert money_trail(empty, largest_sender(empty)).count() == 0
