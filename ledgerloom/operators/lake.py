"""Lake table maintenance: compaction and storage description."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of the source's files for each task that writes a compacted table.
TASK_BYTES = 64 << 20

# Splits of a file listing for each task that reads it. A split holds few files, as Spark
# sizes it for their content.
LISTED_SPLITS = 32


def table_detail(spark: SparkSession, path: str) -> DataFrame:
    """One row: data files, their bytes, partition column names and partitions.

    Only the table's file listing is read, no data, so files without rows count
    too. Partition columns are those that Spark finds in the folder names.
    """
    files = spark.read.format("binaryFile").load(path).drop("modificationTime", "content")
    parts = [c for c in files.columns if c not in ("path", "length")]
    files = files.coalesce(max(spark.sparkContext.defaultParallelism,
                               files.rdd.getNumPartitions() // LISTED_SPLITS))
    # One row per partition first, so a table of many files stays spread out.
    per_part = files.groupBy(*parts).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("s"))
    return per_part.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("num_files"),
        F.coalesce(F.sum("s"), F.lit(0)).alias("size_in_bytes"),
        F.array(*[F.lit(p) for p in parts]).cast("array<string>").alias("partition_columns"),
        (F.count(F.lit(1)) if parts else F.lit(0).cast("long")).alias("num_partitions"))


def compact_table(spark: SparkSession, src: str, dst: str,
                  partition_by: Sequence[str] = ("spark_partition",),
                  files_per_partition: int = 1, schema: StructType | None = None) -> DataFrame:
    """Rewrite a partitioned table to a new location ``dst`` with at most n
    files per partition.

    Rows are shuffled on the partition columns (plus a hash salt in
    0..n-1 when n > 1), so every partition value, or every (value, salt)
    slice, is written by exactly one task. A larger table gets more tasks
    than the session's number of shuffle partitions, so what one of them reads
    doesn't grow with the table. ``dst`` must not exist yet: the source stays
    as it is and nothing is replaced. Returns the new table. A table that may
    be empty needs its ``schema``.
    """
    def read(path: str) -> DataFrame:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)

    df = read(src)
    tasks = table_detail(spark, src).first()["size_in_bytes"] // TASK_BYTES
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in partition_by]
    number = [tasks] if tasks > usual else []
    if files_per_partition > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.withColumn("_salt", salt).repartition(*number, *cols, F.col("_salt")).drop("_salt")
    else:
        df = df.repartition(*number, *cols)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(dst)
    return read(dst)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Name a table stored at a location in the session catalog."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}'")
