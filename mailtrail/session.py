"""Spark session settings and the shared work folder.

Jobs that write (fact partitions, contact snapshots, response files, stream
checkpoints) put their output below one shared folder.  On a cluster that
folder is the one named by ``spark.checkpoint.dir``; it must be reachable by
every executor, so a machine-local temporary folder is only used when the
session runs in local mode and no checkpoint folder has been set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime join choice,
# skew splitting, partition coalescing) and an explicit broadcast threshold so
# a join side is broadcast only when Spark has measured it to be small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "mailtrail",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh temporary
    folder is created and registered as the checkpoint folder.  On a cluster
    an unset checkpoint folder is an error, because a machine-local folder is
    not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="mailtrail-")
    sc.setCheckpointDir(root)
    return root


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept as Parquet below the checkpoint folder, for a result
    that is used several times; it outlives lost executors."""
    path = new_work_dir(df.sparkSession, "computed")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "mailtrail", job, uuid.uuid4().hex)
