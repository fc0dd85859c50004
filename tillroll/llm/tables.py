"""Intermediate tables in the shared folder, and row keys that every operator can rely on."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import job_folder


# With this setting Spark deletes a query's shuffle files when the query ends, not when the driver
# happens to collect its garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the shared working folder and reads it back.

    This cuts the lineage where rows are used more than once: a lost executor costs no more than
    the tasks after this point. The shuffle files behind the table are removed once it is written.
    """
    return StagedTable.write(df, name).rows


@dataclass(frozen=True)
class StagedTable:
    """A staged table and its folder, for jobs that replace one by the next in turns."""

    rows: DataFrame
    path: str

    @classmethod
    def write(cls, df: DataFrame, name: str) -> StagedTable:
        path = job_folder(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
        with _shuffles_removed(df.sparkSession):
            df.write.parquet(path)
        return cls(df.sparkSession.read.schema(df.schema).parquet(path), path)

    def delete(self) -> None:
        """Removes the folder that :meth:`write` made, once nothing reads it any more."""
        spark = self.rows.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows as ``key`` (a unique long in id order) and ``row`` (all columns, as a struct).

    Whole-number ids without nulls or repeats are the keys themselves. Otherwise rows are ordered
    by id (nulls first), then text, and numbered in that order in a staged table, so that rows
    sharing an id still count as documents of their own.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    number = isinstance(documents.schema[id_column].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if number:
        ids = documents.groupBy(F.col(f"`{id_column}`").alias("id")).count()
        if ids.where("count > 1 OR id IS NULL").limit(1).count() == 0:
            return documents.select(F.col(f"`{id_column}`").cast("long").alias("key"), row.alias("row"))
    ordered = documents.select(row.alias("row")).orderBy(
        F.col("row")[id_column].asc_nulls_first(), F.col("row")[text_column].asc_nulls_first())
    return staged(ordered.select(F.monotonically_increasing_id().alias("key"), "row"), "keyed")
