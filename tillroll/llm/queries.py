"""Text jobs over a folder of tables: each takes the session and the folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.centroids import cluster_vectors, with_centroid_digests
from tillroll.llm.decontaminate import find_leaks
from tillroll.llm.licences import find_licences, licence_summary
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.packing import pack_documents
from tillroll.llm.pseudonyms import pseudonymise
from tillroll.llm.quality import score_quality
from tillroll.llm.suffix_dedup import remove_repeated_strings

TOKENIZER = "word_bpe_49k.json"
KEY_SETTING = "spark.tillroll.pseudonymKey"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left once 100-byte strings seen earlier are removed, and its checksum."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, so that a model isn't tested on what it was trained on."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced, under the secret key set as ``spark.tillroll.pseudonymKey``."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"set {KEY_SETTING} to a secret of your own")
    return pseudonymise(read_table(spark, folder, "documents"), key)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of three or more lines or sentences that an earlier one has."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are nearly the same, and which of them to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4,096."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster among 40, how tight the clusters are, and a checksum of their centroids."""
    return with_centroid_digests(cluster_vectors(read_table(spark, folder, "embeddings")))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, and where the plain phrases stand."""
    return licence_summary(find_licences(read_table(spark, folder, "documents").select("doc_id", "text")))
