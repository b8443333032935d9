"""Result-table writers.

History tables (``append``) keep one snapshot per run, each stamped with a
round by the report itself; current tables (``overwrite``) hold the latest
result only. Graph edges go to one store partitioned by edge type; nodes
are merged by (label, id).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import work_path
from ledgerloom.sinks.keyed import KeyedTable
from ledgerloom.sinks.storage import exists, list_dirs


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    # Static: partitions that the new result lacks go with the old one.
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_history(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    write_table(df, path, "append", fmt=fmt)


def overwrite_current(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    write_table(df, path, "overwrite", fmt=fmt)


def write_edges(edges: DataFrame, path: str, edge_type: str) -> None:
    """Put one edge kind into the edge store, in place of its edges so far."""
    write_table(edges, f"{path}/edge_type={edge_type}")


def record_run(rows: DataFrame, table: str) -> DataFrame:
    """Add a result to a table of runs, and return it as stored.

    The whole table is the result's history; the largest ``run`` is the current
    result. Earlier runs are never touched."""
    path = f"{table}/run={time.time_ns()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def current_run(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest finished result in a table of runs, None if there is none."""
    for run in sorted(list_dirs(spark, table), reverse=True):
        if run.startswith("run=") and exists(spark, f"{table}/{run}/_SUCCESS"):
            return spark.read.parquet(f"{table}/{run}")
    return None


def current_report(spark: SparkSession, name: str) -> DataFrame | None:
    """The newest result of a recorded report, None if it has not run yet."""
    return current_run(spark, work_path(spark, "reports", name, unique=False))


def record_nodes(nodes: DataFrame) -> DataFrame:
    """Merge (label, id) nodes into the graph's node table, and return them as stored."""
    spark = nodes.sparkSession
    table = KeyedTable(spark, work_path(spark, "graph", "nodes", unique=False), ["label", "id"],
                       order_col="label")
    return table.merge(nodes, time.time_ns())


def recorded(report: Callable[[SparkSession, str], DataFrame]):
    """A report that also records each result, under its name in the shared work
    folder (see ``record_run``)."""
    @wraps(report)
    def run(spark: SparkSession, base: str) -> DataFrame:
        return record_run(report(spark, base),
                          work_path(spark, "reports", report.__name__, unique=False))

    return run
