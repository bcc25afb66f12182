"""Spark session settings shared by every job of the keyword-mention monitor.

All minute, hour and day keys are UTC, so every job pins the session time zone to
UTC before it builds expressions.  Jobs that write tables or checkpoints place them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``); a local
session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "mentionlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the monitor's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC time keys, a JSON name given twice keeps
    its last value (as common JSON readers do), and session windows merged inside
    each task before their shuffle."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys",
                "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: ``spark.checkpoint.dir``.

    A cluster must name it.  A local session without one gets a fresh temporary
    folder, which is then registered as the session's checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="mentionlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root, for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
