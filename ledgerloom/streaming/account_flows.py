"""Running totals of coins per account, kept up to date by a stream of changes.

Two tables hold the job's state. The first is keyed by transaction and holds the
newest version of each, as the payment that it is (or none). A batch is compared
with it to find what the batch changes: a new version adds its payment and takes
back that of the version before. The second holds these changes summed by account,
one folder per batch; an account's totals are the sum over the folders. So a batch
adds rows for the accounts that it touches and rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.changelog import latest_versions
from ledgerloom.sinks.keyed import KeyedTable, epoch_append, read_epochs
from ledgerloom.streaming.jobs import flat_changes

TOTALS = ["sent", "received", "fees", "n_sent", "n_received"]
TYPES = dict.fromkeys(TOTALS[:3], "decimal(38,0)") | dict.fromkeys(TOTALS[3:], "bigint")
KEYS = ["round", "intra"]


def payment_versions(changes: DataFrame) -> DataFrame:
    """Newest version of each changed transaction, with its payment, if it is one."""
    flat = flat_changes(latest_versions(changes, KEYS))
    is_payment = ((F.col("cdc_op") != "d") & (F.col("typeenum") == 1)
                  & F.col("txn_snd").isNotNull() & F.col("txn_rcv").isNotNull())
    payment = F.struct(F.col("txn_snd").alias("src"), F.col("txn_rcv").alias("dst"),
                       F.coalesce("txn_amt", F.lit(0)).alias("amount"),
                       F.coalesce("txn_fee", F.lit(0)).alias("fee"))
    return flat.select(*KEYS, "cdc_lsn", F.when(is_payment, payment).alias("payment"))


def changed_payments(new: DataFrame, known: DataFrame | None) -> DataFrame:
    """Payments that new versions add (sign 1) or take back (sign -1)."""
    if known is None:
        return new.select("payment", F.lit(1).alias("sign")).where("payment IS NOT NULL")
    # Batches hold few, mostly recent rounds: the range keeps the scan to them.
    span = new.agg(F.min("round").alias("lo"), F.max("round").alias("hi")).first()
    old = (known.where(F.col("round").between(span["lo"], span["hi"]))
           .select(*KEYS, F.col("cdc_lsn").alias("old_lsn"), F.col("payment").alias("old")))
    newer = new.join(old, KEYS, "left").where("old_lsn IS NULL OR cdc_lsn > old_lsn")
    steps = F.array(F.struct(F.col("payment").alias("payment"), F.lit(1).alias("sign")),
                    F.struct(F.col("old").alias("payment"), F.lit(-1).alias("sign")))
    return newer.select(F.inline(steps)).where("payment IS NOT NULL")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("account").agg(*[F.sum(c).cast(TYPES[c]).alias(c) for c in TOTALS])


def by_account(payments: DataFrame) -> DataFrame:
    """Signed payments (payment, sign) summed by account."""
    p, sign, none = F.col("payment"), F.col("sign"), F.lit(0)

    def side(account, *values):
        return F.struct(p[account].alias("account"),
                        *[v.cast(TYPES[c]).alias(c) for c, v in zip(TOTALS, values)])
    # The sign goes on after the cast, since amounts may fill all 64 bits.
    amount = p["amount"].cast("decimal(20,0)") * sign
    fee = p["fee"].cast("decimal(20,0)") * sign
    return _summed(payments.select(F.inline(F.array(
        side("src", amount, none, fee, sign, none),
        side("dst", none, amount, none, none, sign)))))


def run_account_flows(stream: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the totals under ``path`` up to date with a transaction change stream."""
    spark = stream.sparkSession
    versions = KeyedTable(spark, f"{path}/versions", KEYS)

    def _batch(batch: DataFrame, epoch_id: int) -> None:
        # Batch-sized and used three times.
        new = payment_versions(batch).persist()
        try:
            if not new.isEmpty():
                # Only earlier batches count, so a repeated one finds what it found before.
                changed = changed_payments(new, versions.read(before=epoch_id))
                epoch_append(batch.sparkSession, f"{path}/totals", by_account(changed), epoch_id)
                versions.merge(new, epoch_id)
        finally:
            new.unpersist()

    return (stream.writeStream.foreachBatch(_batch).queryName("account_flows")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_account_flows(spark: SparkSession, path: str) -> DataFrame:
    """Current totals of every account that takes part in a payment."""
    rows = read_epochs(spark, f"{path}/totals")
    if rows is None:
        rows = spark.createDataFrame([], "account string, " + ", ".join(
            f"{c} {t}" for c, t in TYPES.items()))
    return _summed(rows).where((F.col("n_sent") > 0) | (F.col("n_received") > 0))
