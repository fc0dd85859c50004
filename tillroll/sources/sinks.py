"""Sinks: replacing tables, staging intermediate results and publishing atomically.

A published table is one or more versioned folders ``<root>/<table>/build=<id>`` plus a manifest written
last: the manifest is one small file, so it appears at once, and readers always resolve tables
through the newest complete manifest. A half-written build is therefore never visible, and the
previous build stays readable until the new manifest lands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("build_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (its commit marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling job wrote in this run and that nothing reads any more."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Creates or replaces the table at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)


def replace_jdbc_table(df: DataFrame, url: str, table: str,
                       properties: Mapping[str, str] | None = None) -> None:
    """Creates or replaces a database table with the rows of ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` once to ``path`` unless a complete copy is already there, then reads it.

    Re-running a job after a failure reuses every stage that completed, and later steps read
    the staged rows instead of recomputing their lineage.
    """
    if not is_complete(spark, path):
        replace_table(df, path)
    return spark.read.parquet(path)


def write_manifest(spark: SparkSession, root: str, build_id: str,
                   entries: list[tuple[str, str, int]]) -> None:
    """Commits a build: one manifest file naming every table's folders and their row counts."""
    rows = [(build_id, name, path, int(n)) for name, path, n in entries]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
    manifest.write.mode("overwrite").parquet(f"{root.rstrip('/')}/_manifests/build={build_id}")


def latest_manifest(spark: SparkSession, root: str, suffix: str = "") -> DataFrame | None:
    """The manifest committed last under ``root`` by a build whose id ends in ``suffix``, or None."""
    folder = f"{root.rstrip('/')}/_manifests"
    builds = [n for n in list_children(spark, folder)
              if n.startswith("build=") and n.endswith(suffix) and is_complete(spark, f"{folder}/{n}")]
    if not builds:
        return None
    newest = max(builds, key=lambda n: (_committed_at(spark, f"{folder}/{n}"), n))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{newest}")


def _committed_at(spark: SparkSession, path: str) -> int:
    """When the table at ``path`` was completed, in milliseconds."""
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.getFileStatus(p).getModificationTime()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of all files under ``paths``: their places, lengths and times of change."""
    digest = hashlib.sha1()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            continue
        found, files = [], fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


def unfinished_build(spark: SparkSession, root: str, suffix: str) -> str | None:
    """The newest build under ``root`` whose id ends in ``suffix`` and that has no manifest yet."""
    root = root.rstrip("/")
    manifests = f"{root}/_manifests"
    done = {n for n in list_children(spark, manifests) if is_complete(spark, f"{manifests}/{n}")}
    begun = {n for table in list_children(spark, root) if table != "_manifests"
             for n in list_children(spark, f"{root}/{table}") if n.startswith("build=") and n.endswith(suffix)}
    return max(begun - done, default="build=").removeprefix("build=") or None


def published_paths(spark: SparkSession, root: str, suffix: str = "") -> dict[str, list[str]]:
    """Table name -> folders that make up the table in the newest published build whose id ends in ``suffix``."""
    manifest = latest_manifest(spark, root, suffix)
    if manifest is None:
        raise FileNotFoundError(f"no published build under {root}")
    paths: dict[str, list[str]] = {}
    for r in manifest.orderBy("table_name", "path").collect():
        paths.setdefault(r["table_name"], []).append(r["path"])
    return paths
