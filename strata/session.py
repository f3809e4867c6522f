"""Session helpers: building a session, UTC time, and where jobs keep their tables."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.strata.lake"


def build_session(app: str = "strata", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Streaming state (dedupe ids, open windows) lives in RocksDB on local disk and is
        # checkpointed incrementally, instead of in executor memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All day, hour and window boundaries in the jobs are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when neither is set, as in a local test session, a private folder is created
    and registered so that ``DataFrame.checkpoint()`` works.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # A local run: the context remembers the folder, so later calls find the same one.
        value = tempfile.mkdtemp(prefix="strata-checkpoints-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir() or value
    return value.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder of the tables jobs write: ``spark.strata.lake`` or a folder under the checkpoint dir."""
    value = spark.conf.get(LAKE_CONF, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/strata-lake"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; streams need their own checkpoint and sink per run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{lake_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with the local file API."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)
