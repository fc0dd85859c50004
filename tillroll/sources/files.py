"""File readers for the product sheet (CSV), for JSON records and for decoded documents.

All read with declared schemas, so a blank CSV header or an awkward name never changes a column
name, and text such as ``NULL`` or ``N/A`` stays text for the cleaning jobs to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Stands for a missing CSV field while it is read; any text that no file holds will do.
NOT_IN_FILES = "\0"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV file or folder of files, columns named and typed by ``schema`` in order.

    Quoted fields may hold separators, quotes (doubled) and line breaks. An empty field is null, a quoted
    empty one is an empty text.
    """
    return (spark.read.schema(schema).option("header", "true").option("escape", '"')
            .option("nullValue", NOT_IN_FILES)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def read_json_table(spark: SparkSession, path: str, schema: T.StructType, layout: str = "lines",
                    ordinal: str = "row_label") -> DataFrame:
    """JSON records with ``schema``, in one of three layouts.

    ``lines``: one object per line. ``records``: each file one array of objects. ``columns``:
    each file one object mapping every column name to an object from row label to value (the
    layout a pandas frame writes by default); the row labels become ``ordinal``. Values are read
    as text whatever their JSON type. A document in the ``columns`` layout is parsed by one task,
    so large data should come as several files.
    """
    if layout == "lines":
        return spark.read.schema(schema).json(path)
    if layout == "records":
        return spark.read.schema(schema).option("multiLine", "true").json(path)
    if layout != "columns":
        raise ValueError(f"unknown JSON layout {layout!r}")
    docs = spark.read.text(path, wholetext=True)
    by_column = docs.select(F.explode(F.from_json("value", "map<string, map<string, string>>")).alias("col", "cells"))
    cells = by_column.select("col", F.explode("cells").alias("row", "value"))
    names = [f.name for f in schema.fields if f.name != ordinal]
    wide = cells.groupBy("row").pivot("col", names).agg(F.first("value"))
    return wide.select(*[F.col("row").cast(schema[ordinal].dataType).alias(ordinal) if f.name == ordinal
                         else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_page_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Pages of decoded documents: one JSON object per document with its ``file_name`` and its ``pages``.

    Every page has the remaining columns of ``schema``.
    """
    page = T.StructType([f for f in schema.fields if f.name != "file_name"])
    document = T.StructType([schema["file_name"], T.StructField("pages", T.ArrayType(page))])
    pages = spark.read.schema(document).json(path).select("file_name", F.explode("pages").alias("page"))
    return pages.select("file_name", "page.*").select(*[f.name for f in schema.fields])
