"""Session settings the jobs rely on, and scratch space on shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for.  Times are UTC wall
# times, so the session zone must be UTC for the streaming watermark casts.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (open windows, product sets, recent order ids) lives in
    # RocksDB off the JVM heap, checkpointed as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app: str = "ordertide", conf: dict | None = None) -> SparkSession:
    """A session with the settings in ``DEFAULTS`` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_utc(spark: SparkSession) -> None:
    """Fail unless the session time zone is UTC (streaming casts depend on it)."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        raise ValueError(f"session time zone must be UTC, not {zone!r}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session on a single machine that names none gets a temporary folder; on a cluster, whose machines could not share it, this fails.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need shared storage for checkpoints")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = context.getCheckpointDir()
    return root


def _store_of(spark: SparkSession, path: str) -> tuple:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder in whatever store ``path`` names, unless it is there."""
    store, target = _store_of(spark, path)
    store.mkdirs(target)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself, with all it holds."""
    store, target = _store_of(spark, path)
    store.delete(target, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
