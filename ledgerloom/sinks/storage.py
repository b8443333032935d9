"""File-system helpers through Spark's Hadoop file system API.

They work for any storage the cluster is configured for (HDFS, object
stores, local disk) because they go through the same Hadoop configuration
as Spark's readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


COMMIT_MARKER = "_COMMITTED"


def mark_committed(spark: SparkSession, path: str) -> None:
    """Write the marker that makes a finished folder visible to readers."""
    p, fs = _fs(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")
    fs.create(p, True).close()


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")
