"""Lake maintenance: compaction keeps every row; the storage description adds up."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from compare import same_rows
from ledgerloom.operators.lake import compact_table, table_detail
from ledgerloom.sources.tables import read_change_log
from ledgerloom.streaming import jobs as J


def small_files_table(spark, data_dir):
    out = tempfile.mkdtemp(prefix="lake-")
    log = read_change_log(spark, f"{data_dir}/sf0.001", "ledger_txn")
    framed = J.bronze_frame(log, "round")
    for part in framed.randomSplit([1.0] * 4, seed=3):
        part.repartition(3).write.mode("append").partitionBy("spark_partition").parquet(out)
    return out, framed


def data_files(path):
    found = []
    for root, _, files in os.walk(path):
        found += [os.path.join(root, f) for f in files
                  if not f.startswith((".", "_"))]
    return found


def test_compaction_round_trip(spark, data_dir):
    src, framed = small_files_table(spark, data_dir)
    dst = tempfile.mkdtemp(prefix="compacted-") + "/t"
    for n in (1, 2):
        out = compact_table(spark, src, f"{dst}{n}", ["spark_partition"], n)
        assert same_rows(out.select(*framed.columns).collect(), framed.collect())[0]
        per_part = {}
        for f in data_files(f"{dst}{n}"):
            per_part.setdefault(os.path.dirname(f), []).append(f)
        assert max(len(v) for v in per_part.values()) <= n


def test_compaction_of_a_larger_table_takes_more_tasks(spark, tmp_path, monkeypatch):
    src = f"{tmp_path}/small-files"
    rows = spark.range(4000).select("id", (F.col("id") % 100).alias("part"))
    rows.repartition(4).write.partitionBy("part").parquet(src)
    monkeypatch.setattr("ledgerloom.operators.lake.TASK_BYTES",
                        table_detail(spark, src).first()["size_in_bytes"] // 40)
    out = compact_table(spark, src, f"{tmp_path}/compacted", ["part"])
    assert same_rows(out.collect(), rows.collect())[0]
    files = data_files(f"{tmp_path}/compacted")
    tasks = {re.match(r"part-(\d+)", os.path.basename(f))[1] for f in files}
    assert len(files) == 100
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_table_detail_counts_files_and_bytes(spark, data_dir):
    src, framed = small_files_table(spark, data_dir)
    row = table_detail(spark, src).first()
    files = data_files(src)
    assert row["num_files"] == len(files)
    assert row["size_in_bytes"] == sum(os.path.getsize(f) for f in files)
    assert row["partition_columns"] == ["spark_partition"]
    assert row["num_partitions"] == framed.select("spark_partition").distinct().count()


def test_table_detail_takes_few_tasks_for_many_small_files(spark, tmp_path):
    (spark.range(300).withColumn("part", F.col("id") % 3).repartition(100, "id")
     .write.partitionBy("part").parquet(f"{tmp_path}/t"))
    files = data_files(f"{tmp_path}/t")
    split = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(split, "4m")  # as much as a file counts at least: a split for each file
    spark.sparkContext.setJobGroup("detail", "table_detail")
    try:
        row = table_detail(spark, f"{tmp_path}/t").first()
    finally:
        spark.conf.unset(split)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (row["num_files"], row["num_partitions"]) == (len(files), 3)
    assert row["size_in_bytes"] == sum(os.path.getsize(f) for f in files)
    seen = spark.sparkContext.statusTracker()
    stages = [s for job in seen.getJobIdsForGroup("detail") for s in seen.getJobInfo(job).stageIds]
    tasks = [info.numTasks for s in stages if (info := seen.getStageInfo(s))]
    assert len(files) > 100 and tasks and max(tasks) <= 8


def test_reports_write_history_and_current(spark, data_dir):
    from ledgerloom.plans.reports import build_graph, build_reports
    out = tempfile.mkdtemp(prefix="reports-")
    base = f"{data_dir}/sf0.001"
    build_reports(spark, base, out)
    silver = build_reports(spark, base, out)
    assert spark.read.parquet(f"{out}/history/total_balance").count() == 2
    assert spark.read.parquet(f"{out}/current/top_holders").count() <= 10
    build_graph(spark, silver["flat_txns"], out)
    build_graph(spark, silver["flat_txns"], out)
    kinds = {r["edge_type"] for r in spark.read.parquet(f"{out}/graph/edges")
             .select("edge_type").distinct().collect()}
    assert "PAYMENT" in kinds


def test_table_detail_counts_files_without_rows(spark):
    path = tempfile.mkdtemp(prefix="lake-")
    for rows in (3, 0):
        spark.range(rows).coalesce(1).write.mode("append").parquet(path)
    row = table_detail(spark, path).first()
    assert row["num_files"] == len(data_files(path)) == 2
    assert row["partition_columns"] == [] and row["num_partitions"] == 0
