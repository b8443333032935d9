"""Watch over participation keys: alerts when one runs out without renewal.

A key votes until its last round, unless its account registers again before. The job
keeps the newest version of every registration and of every transaction's existence.
After each batch it looks for keys whose last round has passed and writes those that it
has not reported yet to the alerts. The report over the kept registrations does not
depend on the order in which changes came; alerts stay as they were raised, also if a
renewal turns up late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.changelog import latest_versions
from ledgerloom.sinks.keyed import KeyedTable, epoch_append, read_epochs
from ledgerloom.streaming.jobs import flat_changes

KEYS = ["round", "intra"]
KEYREG = 2
# Rounds from a registration to its effect.
DELAY = 320
OUTCOMES = ("account string, round bigint, intra bigint, last_round bigint, outcome string, "
            "end_round bigint")


def key_outcomes(registrations: DataFrame, newest: DataFrame) -> DataFrame:
    """What became of every key that was registered to go online.

    ``registrations`` holds (account, round, intra, online, last_round), ``newest`` one row
    with the newest round of the ledger. A key without a last round never expires."""
    following = Window.partitionBy("account").orderBy("round", "intra")
    effect = F.lead("round").over(following) + DELAY
    timely = F.col("next_round").isNotNull() & (
        F.col("last_round").isNull() | (F.col("next_round") <= F.col("last_round")))
    outcome = (F.when(timely & F.col("next_online"), "renewed").when(timely, "offline")
               .when(F.col("last_round") < F.col("newest"), "expired").otherwise("valid"))
    end = F.when(timely, F.col("next_round")).when(F.col("outcome") == "expired",
                                                   F.col("last_round"))
    return (registrations.withColumn("next_round", effect)
            .withColumn("next_online", F.lead("online").over(following))
            .where("online").crossJoin(F.broadcast(newest.select(F.max("newest").alias("newest"))))
            .withColumn("outcome", outcome)
            .select("account", "round", F.col("intra").cast("bigint").alias("intra"),
                    "last_round", "outcome", end.alias("end_round")))


def registration_versions(changes: DataFrame) -> DataFrame:
    """Newest version of each changed key registration, deletes included.

    A transaction keeps its type, so other types are left out before payloads are read."""
    newest = latest_versions(changes.where(F.col("typeenum") == KEYREG), KEYS)
    return flat_changes(newest).select(
        *KEYS, "cdc_lsn", "cdc_op", F.when(F.col("txn_type") == "keyreg", F.col("txn_snd"))
        .alias("account"), F.col("txn_votefst").isNotNull().alias("online"),
        F.col("txn_votelst").alias("last_round"))


def _registrations(spark: SparkSession, path: str) -> DataFrame | None:
    rows = KeyedTable(spark, f"{path}/registrations", KEYS).read_live()
    return None if rows is None else rows.where("account IS NOT NULL")


def run_key_watch(stream: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep registrations and alerts under ``path`` up to date with a transaction stream."""
    spark = stream.sparkSession
    registrations = KeyedTable(spark, f"{path}/registrations", KEYS)
    existing = KeyedTable(spark, f"{path}/existing", KEYS)

    def _batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        existing.merge(batch.select(*KEYS, "cdc_lsn", "cdc_op"), epoch_id)
        registrations.merge(registration_versions(batch), epoch_id)
        # Alerts go by the newest round seen, which costs one row per batch to know.
        epoch_append(session, f"{path}/rounds", batch.where("cdc_op <> 'd'").agg(
            F.max("round").alias("newest")), epoch_id)
        expired = key_outcomes(_registrations(session, path),
                               read_epochs(session, f"{path}/rounds")).where("outcome = 'expired'")
        raised = read_epochs(session, f"{path}/alerts")
        if raised is not None:
            # Only earlier batches count, so a repeated one raises its alerts again.
            expired = expired.join(raised.where(F.col("epoch") < epoch_id), KEYS, "left_anti")
        epoch_append(session, f"{path}/alerts", expired.select(
            "account", *KEYS, "last_round"), epoch_id)

    return (stream.writeStream.foreachBatch(_batch).queryName("key_watch")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_key_alerts(spark: SparkSession, path: str) -> DataFrame | None:
    """Every alert raised so far: (account, round, intra, last_round, epoch)."""
    return read_epochs(spark, f"{path}/alerts")


def read_key_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """What has become of every key, as of the newest current transaction."""
    registrations = _registrations(spark, path)
    if registrations is None:
        return spark.createDataFrame([], OUTCOMES)
    live = KeyedTable(spark, f"{path}/existing", KEYS).read_live()
    return key_outcomes(registrations, live.agg(F.max("round").alias("newest")))
