"""Spark session settings for running the jobs, and where jobs keep state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "ordergrid", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` unset so the launcher decides; the shuffle
    partition count should then be sized so each partition holds roughly
    128-256 MB of shuffled data, and adaptive execution coalesces the rest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) when
    the cluster names one. When neither is set, a local run gets a new private
    folder; on a cluster that is an error, since executors share no such folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="ordergrid-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job, under the checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{job}-{uuid.uuid4().hex}")
