"""Broker ingest and the dashboard run, each over several runs."""

from __future__ import annotations

import json
import re
import tempfile

from pyspark.sql import functions as F

from ledgerloom.plans import  dashboard
from ledgerloom.plans.streams import keyed_table
from ledgerloom.sources.tables import read_change_log


def message(op, lsn, **row):
    # A change-capture record made up for the test.
    row = {"index": 1, "creator": "A", "params": '{"x": 1}', **row}
    state = {"before": row} if op == "d" else {"after": row}
    return json.dumps({**state, "op": op, "ts_ms": lsn, "source": {"lsn": lsn, "ts_ms": lsn}})


def test_dashboard_figures_leave_payloads_where_they_are(spark, data_dir, tmp_path, capsys):
    """Only fields of the payloads are shuffled when tables have several batches."""
    def current(table, shape=None):
        keyed = keyed_table(spark, table, f"{tmp_path}/{table}")
        if not keyed.versions():
            log = read_change_log(spark, f"{data_dir}/sf0.001", table)
            for batch in (0, 1):
                keyed.merge(log.where(F.pmod("cdc_lsn", F.lit(2)) == batch), batch)
        return keyed.read_live(shape)

    for name, report in dashboard.figures(current).items():
        capsys.readouterr()
        report.explain("formatted")
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
        assert moved, name
        assert not re.search(r"\b(txn|params|header|account_data)#", " ".join(moved)), name
