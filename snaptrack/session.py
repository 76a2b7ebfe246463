"""Spark session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, UTC dates, AQE for runtime
# re-planning (partition coalescing and skew-join splitting), dynamic
# partition overwrite so a snapshot write replaces only its own partition.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "snaptrack", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints.

    On a cluster ``spark.checkpoint.dir`` must name shared storage, as executors would write
    to their own disks otherwise. A local session without the setting gets a private folder.
    The folder is set once for each Spark application; later calls return the same one.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.split("[")[0] == "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="snaptrack-ckpt-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{label}-{uuid.uuid4().hex[:12]}")
