"""Lands sources from the files that they are delivered in, so that every job can start from them.

A delivery names the format and place of each source. Files are read with declared schemas in their
tasks and written as one raw table per source; the folder of these tables is a source folder for
all other jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.rows import union_by_name
from tillroll.sources import sinks
from tillroll.sources.files import read_csv_table, read_json_table, read_page_documents
from tillroll.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class SourceFiles:
    """Files of one source: ``csv``, ``json`` (see :func:`read_json_table` for layouts) or page ``documents``."""

    format: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        readers = {"csv": read_csv_table, "json": read_json_table, "documents": read_page_documents}
        if self.format not in readers:
            raise ValueError(f"unknown format {self.format!r}; known are {', '.join(readers)}")
        return readers[self.format](spark, self.path, schema, **self.options)


def land_files(spark: SparkSession, delivered: Mapping[str, SourceFiles], folder: str) -> dict[str, DataFrame]:
    """Replaces the raw table of every delivered source by what its files hold; returns the tables."""
    landed = {}
    for name, files in delivered.items():
        path = f"{folder.rstrip('/')}/{name}.parquet"
        sinks.replace_table(files.read(spark, RAW_SCHEMAS[name]), path)
        landed[name] = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    return landed


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What every column of every table holds, to compare a landed table with its source.

    ``source, column_name, row_count, filled, distinct_values, characters``: characters is the summed length
    of texts, null for other types. Equal values are counted together first, so frequent ones cost little.
    """
    parts = []
    for name, table in tables.items():
        cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("string").alias("value"))
                                    for f in table.schema.fields])).alias("cell")
        texts = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
        found = table.select(cells).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n")) \
            .groupBy("column_name").agg(
                F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
                F.count("value").alias("distinct_values"), F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0)).alias("length"))
        # An empty table has a row per column too.
        columns = table.sparkSession.createDataFrame([(f.name, f.name in texts) for f in table.schema.fields], "column_name STRING, text BOOLEAN")
        counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "filled", "distinct_values")]
        parts.append(columns.join(found, "column_name", "left").select(
            F.lit(name).alias("source"), "column_name", *counts,
            F.when(F.col("text"), F.coalesce("length", F.lit(0))).cast("long").alias("characters")))
    return union_by_name(*parts)
