"""Balances at payment time, payment sizes over ranges of days, and expiring keys."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict

from compare import same_rows
from test_streaming import split_copy

from ledgerloom.operators.balance_times import balances_at
from ledgerloom.operators.payment_sizes import PERCENTS, sizes_between
from ledgerloom.plans import graph, streams
from ledgerloom.plans.inputs import blocks, payments
from ledgerloom.session import work_path
from ledgerloom.sinks.tables import current_run
from ledgerloom.sources.tables import read_change_stream
from ledgerloom.streaming.key_watch import read_key_alerts, read_key_outcomes, run_key_watch


def test_balances_of_a_busy_account(spark):
    """One account holds half of all versions, and its time line spans several ranges."""
    rng = random.Random(6)
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [("busy" if rng.random() < 0.5 else f"a{rng.randrange(50)}", lsn,
             start + dt.timedelta(microseconds=rng.randrange(2_000_000_000)),
             "d" if rng.random() < 0.1 else "u", rng.randrange(1000)) for lsn in range(3000)]
    versions = spark.createDataFrame(
        rows, "addr string, cdc_lsn bigint, cdc_ts timestamp, cdc_op string, microalgos bigint")
    asked = [(rng.choice(["busy", "a1", "a2", "unknown"]),
              int(start.timestamp()) + rng.randrange(-10, 2010)) for _ in range(1500)]
    got = balances_at(spark.createDataFrame(asked, "addr string, time bigint"), versions).collect()

    def plain(addr, time):
        known = [r for r in rows if r[0] == addr and r[2].timestamp() <= time]
        last = max(known, key=lambda r: r[1], default=None)
        return None if last is None or last[3] == "d" else last[4]
    assert {tuple(r) for r in got} == {(a, t, plain(a, t)) for a, t in asked}
    assert len(got) == len(set(asked))


def near(percent, amount, sizes):
    smaller = sum(s < amount for s in sizes) / len(sizes) * 100
    up_to = sum(s <= amount for s in sizes) / len(sizes) * 100
    return smaller <= percent + 2 and up_to >= percent - 2 and amount in sizes


def test_payment_sizes(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = graph.payment_size_quantiles(spark, base, length=3).collect()
    time_of = {r["round"]: r["realtime"] for r in blocks(spark, base).collect()}
    by_day = defaultdict(list)
    for r in payments(spark, base).where("amount IS NOT NULL").collect():
        if r["blockNumber"] in time_of:
            by_day[dt.datetime.fromtimestamp(time_of[r["blockNumber"]], dt.timezone.utc).date()
                   ].append(r["amount"])
    assert len(got) == len(PERCENTS) * len(by_day)
    for r in got:
        sizes = [s for back in range(3) for s in by_day.get(r["last_day"] - dt.timedelta(back), [])]
        assert r["n"] == len(sizes) and near(r["percent"], r["amount"], sizes), r

    # Another range, from the stored summaries alone.
    stored = current_run(spark, work_path(spark, "payment_sizes", unique=False))
    days = sorted(by_day)
    sizes = [s for d in days[1:] for s in by_day[d]] or by_day[days[0]]
    first = days[1] if len(days) > 1 else days[0]
    for r in sizes_between(stored, str(first), str(days[-1])).collect():
        assert r["n"] == len(sizes) and near(r["percent"], r["amount"], sizes), r
    assert sizes_between(stored, "1990-01-01", "1990-01-02").count() == 0


def test_key_watch_over_small_batches_and_a_restart(spark, data_dir):
    base = split_copy(spark, data_dir, "ledger_txn", pieces=4)
    work = tempfile.mkdtemp(prefix="keys-")
    for _ in range(2):
        run_key_watch(read_change_stream(spark, base, "ledger_txn", 1), f"{work}/t",
                      f"{work}/c").awaitTermination()
    got = read_key_outcomes(spark, f"{work}/t").collect()
    assert same_rows(got, streams.key_expiry_watch(spark, f"{data_dir}/sf0.001").collect())[0]
    alerts = [(r["round"], r["intra"]) for r in read_key_alerts(spark, f"{work}/t").collect()]
    expired = {(r["round"], r["intra"]) for r in got if r["outcome"] == "expired"}
    assert len(alerts) == len(set(alerts)) and expired <= set(alerts)
