"""Streaming jobs: keyed upserts, bronze landing, graph sinks, monitors.

Every job has its own checkpoint folder, so a stopped job resumes where it
left off: file and broker sources replay only uncommitted input, the
parquet sink commits through its metadata log, and ``foreachBatch`` sinks
write epoch-numbered folders that a replay overwrites rather than repeats.
Triggers are parameters: ``available_now`` drains what is there and stops,
a processing-time interval keeps the job running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.units import round_bucket
from ledgerloom.operators import graph as G
from ledgerloom.operators.flatten import flatten_txn
from ledgerloom.sinks.keyed import KeyedTable, epoch_append

BUCKET_SOURCE = {
    "ledger_txn": "round", "ledger_block": "round", "ledger_account": "created_at",
    "ledger_asset": "created_at", "ledger_holding": "created_at",
}


def _start(writer, checkpoint: str, trigger: dict | None, name: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_upsert(stream: DataFrame, table: KeyedTable, columns: Sequence[str],
               checkpoint: str, trigger: dict | None = None,
               name: str | None = None) -> StreamingQuery:
    """Merge every micro-batch of a change stream into a keyed table."""
    writer = stream.writeStream.foreachBatch(table.merge_batch(columns))
    return _start(writer, checkpoint, trigger, name)


def bronze_frame(stream: DataFrame, bucket_col: str, size: int = 10_000) -> DataFrame:
    """Input columns unchanged, broker time as t_kafka, round bucket added."""
    cols = [F.col(c).alias("t_kafka") if c == "kafka_ts" else F.col(c)
            for c in stream.columns]
    return stream.select(*cols, round_bucket(bucket_col, size).alias("spark_partition"))


def run_append(frame: DataFrame, path: str, checkpoint: str,
               partition_by: Sequence[str] = (), trigger: dict | None = None,
               name: str | None = None, max_records_per_file: int | None = None,
               fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a lake table (exactly once through the sink log)."""
    writer = frame.writeStream.format(fmt).option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return _start(writer, checkpoint, trigger, name)


def flat_changes(changes: DataFrame) -> DataFrame:
    """Flat typed record of each change row, carrying cdc_lsn and cdc_op."""
    return flatten_txn(changes, keep=("cdc_lsn", "cdc_op"))


def run_flat_stream(stream: DataFrame, table: KeyedTable, checkpoint: str,
                    trigger: dict | None = None, name: str | None = None,
                    flatten: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """One flat record per distinct non-delete change (copies once).

    The table is keyed by cdc_lsn, which redelivered copies share.
    ``flatten`` turns change rows into flat rows that keep cdc_lsn and
    cdc_op; it defaults to the transaction flattening.
    """
    flatten = flatten or flat_changes

    def _batch(batch: DataFrame, epoch_id: int) -> None:
        table.merge(flatten(batch.where(F.col("cdc_op") != "d")), epoch_id)
    return _start(stream.writeStream.foreachBatch(_batch), checkpoint, trigger, name)


EdgeBuilder = Callable[[DataFrame], DataFrame]

# Columns of the edge table that the graph stream keeps.
EDGE_ROWS = ("round bigint, intra bigint, cdc_lsn bigint, cdc_op string, edge_type string, "
             "src string, dst string, fee bigint, properties string")


def _edge_versions(flat: DataFrame, builders: dict[str, EdgeBuilder],
                   intra_col: str) -> DataFrame:
    """The edge each transaction version gives, from flat version rows.

    Every row is routed to its edge kind in one projection: the first kind whose
    rule holds. Versions that give no edge (other type, missing endpoint,
    delete) keep a row with edge_type 'NONE', which removes an earlier edge of
    that transaction on merge.
    """
    routes = []
    for edge_type, build in builders.items():
        holds, columns = build.rule()
        named = dict(zip(flat.select(*columns).columns, columns))
        props = [c for n, c in named.items()
                 if n not in ("src", "dst", "blockNumber", intra_col, "fee")]
        dst = named["dst"] if "dst" in named else named["participationNodeId"]
        routes.append(F.when(holds, F.struct(
            F.lit(edge_type).alias("edge_type"), named["src"].alias("src"),
            dst.cast("string").alias("dst"), named["fee"].alias("fee"),
            F.to_json(F.struct(*props)).alias("properties"))))
    routed = flat.select("round", "intra", "cdc_lsn", "cdc_op", F.coalesce(*routes).alias("edge"))
    return routed.select("round", "intra", "cdc_lsn", "cdc_op",
                         F.coalesce("edge.edge_type", F.lit("NONE")).alias("edge_type"),
                         "edge.src", "edge.dst", "edge.fee", "edge.properties")


def _node_rows(edges: DataFrame) -> DataFrame:
    """Nodes an edge batch touches, as (label, id, cdc_lsn)."""
    t = F.col("edge_type")
    dst_label = (F.when(t.isin("PAYMENT", "ASSET_TRANSFER"), "Account")
                 .when(t == "KEY_REGISTRATION", "ParticipationNode")
                 .when(t.isin("ASSET_CONFIGURATION", "ASSET_FREEZE"), "Asset")
                 .when(t == "APPLICATION_CALL", "Application"))
    live = edges.where((F.col("cdc_op") != "d") & (t != "NONE"))
    transferred = F.when(t == "ASSET_TRANSFER",
                         F.get_json_object("properties", "$.assetId"))
    nodes = live.select(F.explode(F.array(
        F.struct(F.lit("Account").alias("label"), F.col("src").alias("id")),
        F.struct(dst_label.alias("label"), F.col("dst").alias("id")),
        F.struct(F.lit("Asset").alias("label"), transferred.alias("id")))).alias("n"),
        "cdc_lsn")
    return (nodes.where(F.col("n.id").isNotNull())
            .select("n.label", "n.id", "cdc_lsn"))


def run_graph_stream(stream: DataFrame, edges: KeyedTable, nodes: KeyedTable,
                     checkpoint: str, builders: dict[str, EdgeBuilder] | None = None,
                     intra_col: str = "intraBlockTxNumber", trigger: dict | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Route each transaction change to its edge kind in one query.

    One ``foreachBatch`` merges the batch's edges into an edge table keyed by
    (round, intra), then upserts the touched nodes; one checkpoint serves the whole job.
    """
    builders = builders or G.EDGE_BUILDERS

    def _batch(batch: DataFrame, epoch_id: int) -> None:
        rows = _edge_versions(flat_changes(batch), builders, intra_col)
        nodes.merge(_node_rows(edges.merge(rows, epoch_id)), epoch_id)
    return _start(stream.writeStream.foreachBatch(_batch), checkpoint, trigger, name)


def live_edges(edges: KeyedTable) -> DataFrame:
    rows = edges.read_live()
    if rows is None:
        rows = edges.spark.createDataFrame([], EDGE_ROWS)
    return rows.where(F.col("edge_type") != "NONE")


def run_update_monitor(aggregated: DataFrame, path: str, checkpoint: str, name: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """A named monitoring query whose updated rows land in epoch folders."""
    def _batch(batch: DataFrame, epoch_id: int) -> None:
        epoch_append(batch.sparkSession, path, batch, epoch_id)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_batch)
    return _start(writer, checkpoint, trigger, name)


def round_counts(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("round").agg(F.count(F.lit(1)).alias("n"))


def max_round(blocks: DataFrame) -> DataFrame:
    return blocks.agg(F.max("round").alias("max_round"))


def rounds_above(blocks: DataFrame, r: int = 6_000_000) -> DataFrame:
    return (blocks.where(F.col("round") > r)
            .select("round", "realtime", "rewardslevel", "header", "cdc_lsn"))


# Time given to change records that carry no event time of their own
# (2010-01-01 00:00:00 UTC), and the most rows one segment file may hold.
DEFAULT_EVENT_DAY = (2010, 1, 1)
SEGMENT_MAX_ROWS = 5_000_000


def account_day_rows(accounts: DataFrame) -> DataFrame:
    """Account changes with a constant event time and its day; deleted as text."""
    y, m, d = DEFAULT_EVENT_DAY
    ts = F.make_timestamp(F.lit(y), F.lit(m), F.lit(d), F.lit(0), F.lit(0), F.lit(0),
                          F.lit("UTC"))
    day = F.make_date(F.lit(y), F.lit(m), F.lit(d))
    return accounts.select(
        ts.alias("event_time"), day.alias("day"), "addr", "microalgos",
        "rewardsbase", "rewards_total",
        F.when(F.col("deleted"), "true").when(~F.col("deleted"), "false").alias("deleted"),
        "created_at", "closed_at", "keytype", "account_data")
