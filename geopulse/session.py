"""Session settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Prepare a session for the jobs.

    Documents store instants; days, buckets and formatted times are defined in
    UTC, so every job runs with a UTC session. The parsers already read only
    the fields they need, so the optimizer's rewrite of JSON field access
    into separate pruned parses only adds work; it is turned off.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.optimizer.enableJsonExpressionOptimization", None) != "false":
        spark.conf.set("spark.sql.optimizer.enableJsonExpressionOptimization", "false")


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every "
            "executor can reach (HDFS, S3, a shared mount)"
        )
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job.

    Streaming checkpoints, landed topics and table versions of a run live
    there, so that a lost executor or a restarted driver finds them again.
    """
    return f"{shared_root(spark)}/geopulse-{purpose}-{uuid.uuid4().hex[:12]}"
