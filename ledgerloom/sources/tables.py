"""Readers for the change logs, broker topics and lake tables.

A change log is stored as ``<base>/<table>.parquet`` (a file or a folder of
files). Reading it with its declared schema keeps the scan free of schema
inference, and Catalyst pushes filters and column pruning into the parquet
reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import log_schema


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_change_log(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Batch read of one change log with its declared schema."""
    return spark.read.schema(log_schema(table)).parquet(table_path(base, table))


def _stream_glob(base: str, table: str) -> str:
    # A file stream needs a folder or a glob; a bracket glob on the last
    # character matches the single file as well as a folder of that name.
    return f"{base.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"


def read_change_stream(spark: SparkSession, base: str, table: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log as an unbounded stream of files, from the earliest."""
    reader = spark.readStream.schema(log_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(base, table))


def read_topic(spark: SparkSession, topic: str, servers: str,
               starting: str = "earliest", with_time: bool = True,
               fmt: str = "kafka", fail_on_data_loss: bool = True) -> DataFrame:
    """Subscribe to a broker topic: key and value as text, record time.

    The stream fails if records expired before it read them; a monitoring feed
    may choose to go on without them.
    """
    raw = (spark.readStream.format(fmt)
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .option("failOnDataLoss", str(fail_on_data_loss).lower())
           .load())
    cols = [F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value")]
    if with_time:
        cols.append(F.col("timestamp"))
    return raw.select(*cols)


def read_topic_batch(spark: SparkSession, topic: str, servers: str,
                     fmt: str = "kafka") -> DataFrame:
    """One-shot bounded read of a whole topic."""
    return (spark.read.format(fmt)
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .select(F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value"),
                    "timestamp"))


def read_lake_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch scan of a lake table folder (partition columns discovered)."""
    return spark.read.format(fmt).load(path)


def read_lake_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """A lake table folder as a stream of newly added files."""
    return spark.readStream.format(fmt).schema(schema).load(path)


def read_entity(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of one entity from any data source, with a declared schema.

    The format and options name the store (a document store connector, a
    lake folder); declaring the schema avoids an inference pass.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def read_entity_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                       options: dict[str, str] | None = None) -> DataFrame:
    """One entity of a store as a stream of full documents, new and changed ones."""
    reader = spark.readStream.format(fmt).options(**(options or {})).schema(schema)
    return reader.load(path) if path else reader.load()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a database table; with a numeric partition column the scan is
    split into ``num_partitions`` range queries read in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()
