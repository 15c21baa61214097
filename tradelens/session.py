"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (coalesced
# shuffle partitions, skew-join splitting, runtime broadcast of small sides).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tradelens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above (cluster settings win when given)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or an already set checkpoint folder).
    Only a local-mode session may fall back to a fresh temporary folder; on a
    cluster a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tradelens-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique folder path under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so Python code can use a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    p = local_path(path)
    if "://" not in p:
        os.makedirs(p, exist_ok=True)


def checkpointed(df):
    """Reliable checkpoint of ``df`` in the shared folder, computing ``df`` once.

    The rows are persisted while the checkpoint is written, so the write reads
    them instead of evaluating the plan a second time; the persisted copy is
    released as soon as the checkpoint exists. The result's lineage starts at
    the checkpoint files, which survive the loss of any executor.
    """
    from pyspark import StorageLevel

    shared_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def stored(df, purpose: str):
    """``df`` written once to the shared folder and read back.

    Like ``checkpointed``, and the planner knows the size of what it reads: a
    small table is broadcast from the start, and a join with a large one can
    split hot keys.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version_path(base: str) -> str:
    """A fresh, time-ordered version folder under ``base``; nothing existing is touched."""
    from datetime import datetime, timezone

    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` on any Hadoop-supported storage."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob whose write has completed, in name order.

    Spark's writers leave a marker in a folder only when every task has
    committed, so a folder that a stopped job left half written is not listed.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return sorted(str(st.getPath().getParent().toString()) for st in found or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the storage Hadoop resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
