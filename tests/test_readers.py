"""Readers of broker topics, lake tables and stores."""

from __future__ import annotations

import datetime as dt
import sys
import tempfile

import pytest
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql.datasource import DataSource, DataSourceReader, SimpleDataSourceStreamReader

from ledgerloom.sources import tables as T

RECORDS = [(b"k1", b"one", dt.datetime(2024, 1, 1)), (b"k2", None, dt.datetime(2024, 1, 2))]


class StandInBroker(DataSource):
    """Two made-up records in the shape that a broker's source returns."""

    @classmethod
    def name(cls):
        return "stand_in_broker"

    def schema(self):
        return "key binary, value binary, timestamp timestamp"

    def reader(self, schema):
        options = dict(self.options)

        class Batch(DataSourceReader):
            def read(self, partition):
                assert options["endingoffsets"] == "latest"
                yield from RECORDS
        return Batch()

    def simpleStreamReader(self, schema):
        options = dict(self.options)

        class Stream(SimpleDataSourceStreamReader):
            def initialOffset(self):
                assert options["failondataloss"] == "true"
                return {"next": 0}

            def read(self, start):
                return iter(RECORDS[start["next"]:]), {"next": len(RECORDS)}

            def readBetweenOffsets(self, start, end):
                return iter(RECORDS[start["next"]:end["next"]])

            def commit(self, end):
                pass
        return Stream()


@pytest.fixture
def broker(spark):
    # Spark's Python workers cannot import this module, so it travels with the class.
    register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(StandInBroker)
    return {"topic": "t", "servers": "unused", "fmt": "stand_in_broker"}


def drained(stream, name):
    query = stream.writeStream.format("memory").queryName(name).start()
    try:
        query.processAllAvailable()
        return stream.sparkSession.table(name).collect()
    finally:
        query.stop()


def test_topic_as_batch_and_as_stream(spark, broker):
    want = [("k1", "one", RECORDS[0][2]), ("k2", None, RECORDS[1][2])]
    assert sorted(map(tuple, T.read_topic_batch(spark, **broker).collect())) == want
    assert sorted(map(tuple, drained(T.read_topic(spark, **broker), "topic_rows"))) == want
    assert T.read_topic(spark, **broker, with_time=False).columns == ["key", "value"]


def test_lake_tables_and_entities(spark):
    path = tempfile.mkdtemp(prefix="lake-") + "/t"
    rows = spark.range(5).selectExpr("id", "id % 2 AS part")
    rows.write.partitionBy("part").parquet(path)
    want = sorted(map(tuple, rows.collect()))
    schema = "id bigint, part bigint"
    assert sorted((r["id"], r["part"]) for r in T.read_lake_table(spark, path).collect()) == want
    assert sorted(map(tuple, T.read_entity(spark, path, schema).collect())) == want
    assert T.read_entity(spark, path).count() == 5
    for read, name in ((T.read_lake_stream, "lake_rows"), (T.read_entity_stream, "entity_rows")):
        assert sorted(map(tuple, drained(read(spark, path, schema), name))) == want
