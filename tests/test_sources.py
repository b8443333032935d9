"""Broker-record decoding and round filters on small made-up records."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F
from ledgerloom.operators.common import between_rounds


def record(op, lsn, before=None, after=None):
    # A change-capture record made up for the test.
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": 1000 * lsn,
                       "source": {"lsn": lsn, "ts_ms": 1000 * lsn, "table": "block_header"}})


def test_between_rounds_prunes_buckets(spark):
    path = tempfile.mkdtemp(prefix="bucketed-")
    data = spark.range(0, 50_000, 997).select(F.col("id").alias("round"),
                                              F.round(F.col("id") / 10000).cast("int")
                                              .alias("spark_partition"))
    data.write.mode("overwrite").partitionBy("spark_partition").parquet(path)
    df = spark.read.parquet(path)
    got = between_rounds(df, 14_000, 26_000)
    assert sorted(r["round"] for r in got.collect()) == \
        [r for r in range(0, 50_000, 997) if 14_000 <= r <= 26_000]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "spark_partition" in plan
