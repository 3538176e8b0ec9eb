"""Spark session settings shared by every job."""

from __future__ import annotations

import os
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings every job relies on.  UTC keeps calendar buckets independent of
# the machine a task lands on; adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions (one recipient can hold a
# tenth of all transactions).  Broadcasting is decided only at run time,
# from the measured size of a finished shuffle: the plan-time threshold,
# which trusts file-size estimates, is switched off.  Sides whose size is
# bounded by construction (a top-ten list, one row per month) are
# broadcast explicitly by the operators.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def configure(spark: SparkSession) -> SparkSession:
    """Fill in the runtime settings of JOB_SETTINGS that the session leaves unset.

    A setting the user or the cluster made explicitly always wins, so a
    job can still tune broadcast or skew thresholds for its own data.
    """
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    On a cluster, leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` so one partition of the largest shuffle fits
    comfortably in executor memory (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    submitted = SparkConf()
    for key, value in JOB_SETTINGS.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables.

    Uses ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint folder), so files land on storage every executor can reach
    and that survives executor loss.  Only a local-mode session without
    one gets a fresh local folder, recorded in the session; on a cluster a
    missing setting is an error, because a machine-local folder would not
    survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage (HDFS, S3, ...)")
        configured = os.path.join("/tmp", f"ledgerlens-checkpoints-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the checkpoint root for one job's files."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
