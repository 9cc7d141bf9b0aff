"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, so text output does not depend on the host zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def slice_count(spark: SparkSession, slices: int | None = None) -> int:
    """Number of balanced slices for ordered scans: the caller's choice, else the shuffle width."""
    if slices:
        return int(slices)
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder and return it.

    The session's ``spark.checkpoint.dir`` (a shared folder on a cluster) is used as is.
    Only a local-mode session without one gets a fresh folder of its own; a cluster
    session without one is an error, since a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ordered scans")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job output (sinks, stream checkpoints) under the checkpoint folder.

    Jobs that write and read back (sinks, streaming state) need a folder every executor
    can reach; the checkpoint folder is the one shared folder a cluster names.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
