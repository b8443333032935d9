"""Batch and streaming sources of the ledger change logs and lake tables."""
from ledgerloom.sources.tables import (
    read_change_log, read_change_stream, read_entity, read_entity_stream, read_jdbc,
    read_lake_stream, read_lake_table, read_topic, read_topic_batch, table_path,
)

__all__ = [ "read_change_log",
           "read_change_stream", "read_entity", "read_entity_stream", "read_jdbc",
           "read_lake_stream", "read_lake_table", "read_topic", "read_topic_batch", "table_path"]
