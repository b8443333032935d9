"""Spark session settings and the shared work folder.

Jobs that need durable intermediate storage (streaming checkpoints, keyed
tables, lineage cuts of iterative graph algorithms) put it under the folder
the cluster names in ``spark.checkpoint.dir``. That folder must be on shared
storage so that any executor, and a restarted driver, can read it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing,
# skew-join splitting and conversion of joins whose measured side is small
# into broadcast joins), UTC session time and ANSI semantics.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "ledgerloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Only a single-machine (``local``) session without a configured folder
    gets a temporary one of its own; on a cluster a missing setting is an
    error, since a machine-local folder breaks as soon as an executor or the
    driver is replaced.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_root = spark.conf.get("spark.checkpoint.dir", None)
        if not conf_root and sc.master.startswith("local"):
            conf_root = tempfile.mkdtemp(prefix="ledgerloom-checkpoint-")
        if not conf_root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(conf_root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the checkpoint folder for one job's durable state."""
    path = "/".join([checkpoint_root(spark), "ledgerloom", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path
