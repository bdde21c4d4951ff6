"""Session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOT: str | None = None


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "polyrisk") -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC, Arrow on, no web UI."""
    spark = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach, and it
    is used as is. Where it is unset, a fresh local folder is created and
    registered, but only for a local master: executors elsewhere could not see it.
    """
    global _LOCAL_WORK_ROOT
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if _LOCAL_WORK_ROOT is None:
        _LOCAL_WORK_ROOT = tempfile.mkdtemp(prefix="polyrisk-")
    spark.sparkContext.setCheckpointDir(_LOCAL_WORK_ROOT)
    return _LOCAL_WORK_ROOT


def work_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder under the shared checkpoint folder for written tables.

    With ``unique`` a new random leaf is appended, for scratch output of one run.
    """
    root = ensure_checkpoint_dir(spark)
    path = "/".join([root, "polyrisk", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
