"""Spark session settings and the shared working folder.

Jobs that cut lineage or stage intermediate tables write under the folder the cluster names in
``spark.checkpoint.dir``. Only on a local master, where no such folder is configured, is a fresh
temporary folder taken instead.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Session settings the jobs are planned for: adaptive execution re-plans joins and partition
# counts at run time, splits skewed join partitions and broadcasts only sides measured small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` and partitions for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    When it is unset on a local master, a fresh temporary folder is made and set as the
    checkpoint folder; on a cluster an unset folder is an error, since executors cannot share a
    machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared working folder for one job's state."""
    return "/".join([shared_folder(spark), "tillroll", *[p.strip("/") for p in parts]])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes sure ``DataFrame.checkpoint`` has a folder, and returns it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = job_folder(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def local_path(path: str) -> str | None:
    """The local file system path of ``path``, or None when it lives elsewhere."""
    if path.startswith("file:"):
        return path[len("file:"):] if not path.startswith("file://") else path[len("file://"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
