"""Session settings and shared scratch space.

Jobs that write and read back (staging tables, landed files, lineage cuts) keep
their files under the folder that ``spark.checkpoint.dir`` names, which on a
cluster must be shared storage.  A local session without that setting gets a
fresh temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "conveyor", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings every job relies on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged files.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir); when it
    is unset on a local master a new temporary folder is taken and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that stage data")
    root = tempfile.mkdtemp(prefix="conveyor-ckpt-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of one step."""
    root = checkpoint_root(spark)
    if "://" not in root and root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "conveyor-scratch", f"{name}-{uuid.uuid4().hex[:12]}")
