"""Turns raw documents into packed training sequences, one written table per stage.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before it left, and the
folder with the other tables (``labels``, ``benchmark``). Stages are independent jobs; a named run
that stops goes on from the last table written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import drop_leaked_documents
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import keep_good_documents
from tillroll.llm.queries import read_table, tokenizer_file
from tillroll.session import job_folder
from tillroll.sources.sinks import is_complete


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts repeated passages out of texts; a document of which nothing is left goes.

    ``n_chars``, where there is one, follows the text. All other columns stay as they are, whatever their names.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    left = remove_repeated_lines(docs.select("doc_id", "text", row.alias("row"))).where("n_removed_lines = 0 OR text <> ''")
    cut = F.col("n_removed_lines") > 0
    new = {"text": F.col("text"), "n_chars": F.when(cut, F.length("text").cast("long")).otherwise(F.col("row").getField("n_chars"))
           if "n_chars" in docs.columns else None}
    return left.select(*[(new[c] if c in new else F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, percent=80)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return drop_leaked_documents(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Runs all stages over the documents of ``folder``; returns the packed pieces.

    Give a run a ``name`` to go on with it after a stop: stages whose table is whole are read, not run
    again. Without a name every run starts anew.
    """
    docs, out = read_table(spark, folder, "documents"), job_folder(spark, "corpus", name or uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage={i}"
        if not is_complete(spark, path):
            stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
