"""The transaction table's new layout, and what payloads hold beyond the declared fields."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from ledgerloom.operators.payload_drift import found_in, payload_drift
from ledgerloom.plans import ledger
from ledgerloom.plans.inputs import current, flat_txns


def test_paths_and_types():
    # A made-up payload.
    assert found_in('{"a": {"b": [1, 2.0, 1e3, {"c": null}]}, "a.b": true, "n": 12345678901234567890123}') == {
        ("$.a", "object"), ("$.a.b", "list"), ("$.a.b[*]", "integer"), ("$.a.b[*]", "number"),
        ("$.a.b[*]", "object"), ("$.a.b[*].c", "null"), ("$.a.b", "boolean"), ("$.n", "integer")}
    for text in ("", "[1]", '{"a": NaN}', '{"a": 1', "{'a': 1}", "[" * 100_000):
        assert found_in(text) == set()


def test_drift_of_declared_and_other_fields(spark):
    rows = [('{"a": {"x": 1}, "new": "s"}',), ('{"a": {"x": 2, "y": [1]}}',), (None,), ("{",)]
    found = payload_drift(spark.createDataFrame(rows, "p string"), "p", ["$.a.x", "$.gone", "$.a.y"])
    assert {tuple(r) for r in found.collect()} == {
        ("$.a", "object", 2, True), ("$.a.x", "integer", 2, True), ("$.new", "string", 1, False),
        ("$.a.y", "list", 1, True), ("$.a.y[*]", "integer", 1, True), ("$.gone", "absent", 0, True)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_drift_of_the_ledger(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = {tuple(r[:3]): r for r in ledger.payload_drift(spark, base).collect()}
    assert rows["ledger_txn", "$.txn.snd", "string"]["n"] == \
        flat_txns(spark, base).where("txn_snd is not null").count()
    for table in ("ledger_txn", "ledger_block", "ledger_asset"):
        want: Counter = Counter()
        for row in current(spark, base, table).select(ledger.PAYLOADS[table][0]).collect():
            want.update(found_in(row[0] or ""))
        assert {k[1:]: r["n"] for k, r in rows.items() if k[0] == table and r["n"]} == want
