"""Spark session settings and the shared storage folder for stored tables.

Every job assumes UTC day boundaries, ANSI arithmetic and adaptive query
execution.  Stored tables (snapshots, histories, stream sinks) live under the
cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``; a local folder is chosen only for local sessions
where nothing was configured.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streaming state kept in RocksDB off the JVM heap, so large window state does not pressure GC.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "lendscope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (safe on a shared session)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, SESSION_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="lendscope-")
    sc.setCheckpointDir(root)
    got = sc.getCheckpointDir()
    return (got or root).rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder of all stored tables: ``spark.lendscope.store.dir``, else ``spark.checkpoint.dir``, used as given.

    Unlike Spark's own checkpoints, which get a new folder in every
    application, stored tables are found again by later sessions.
    """
    root = spark.conf.get("spark.lendscope.store.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (root or checkpoint_root(spark)).rstrip("/")


def store_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder of a stored table derived from the tables under ``source_dir``.

    Keyed by the source folder, so stores built from different inputs never
    mix; a path with a scheme counts as it is.
    """
    source = source_dir if re.match(r"[a-zA-Z][\w+.-]*:/", source_dir) else os.path.abspath(source_dir)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{store_root(spark)}/lendscope-store/{tag}/{name}"
