"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wavestat", driver_memory: str = "8g"
) -> SparkSession:
    """Create (or reuse) a session with the settings this library expects.

    On a cluster the session normally comes from the launcher; this helper is
    for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and streaming progress.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh private folder of its own, which
    is then also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="wavestat-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused sub-folder of the work root for one run of one job."""
    return os.path.join(work_root(spark), "wavestat", purpose, uuid.uuid4().hex)


def _located(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS or object store)."""
    files, hpath = _located(spark, path)
    return files.exists(hpath)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder; none if there is no such folder."""
    files, hpath = _located(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(hpath)) if files.exists(hpath) else []
