"""Scores document quality with a regularised quadratic discriminant.

Each class is a normal distribution over transformed text statistics, with its own covariance
shrunk towards its diagonal. A score comes from the difference of the two Mahalanobis
log-densities. The model is a few hundred numbers: means and Cholesky factors, computed once on
the driver from sums that Spark adds up over all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rolling import text_chunks
from tillroll.llm.statistics import NAMES, text_statistics
from tillroll.llm.tables import keyed, staged

FOLDS = 5
CUT = 0.3
SHRINKAGE = 0.1
# Added to every variance: a class whose documents agree in a statistic stays invertible.
FLOOR = 1e-3


@dataclass(frozen=True)
class Discriminant:
    """Per class 0 and 1: prior, mean and lower Cholesky factor of the covariance."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        logs = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors, strict=True):
            z = np.linalg.solve(factor, (x - mean).T)
            logs.append(np.log(prior) - np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, bounds in text_chunks(batches):
        x = text_statistics(data, bounds)
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(NAMES))
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))],
                                         names=["id", "x"])


def fit_discriminant(examples: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fits on rows of ``x`` (array of numbers) and ``label`` (0 or 1; others are left out).

    A class without examples takes the other's shape and half a row as its prior; with no
    examples at all every score is 0.5.
    """
    n = len(NAMES)
    upper = [(i, j) for i in range(n) for j in range(i, n)]
    x = F.col("x")
    sums = examples.where("label IN (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)), *[F.sum(x[i]) for i in range(n)], *[F.sum(x[i] * x[j]) for i, j in upper]).collect()
    counts, means, factors = np.full(2, 0.5), [None, None], [None, None]
    for row in sums:
        label, count, values = row[0], row[1], np.array(row[2:], dtype=float)
        mean, square = values[:n] / count, np.zeros((n, n))
        for (i, j), v in zip(upper, values[n:], strict=True):
            square[i, j] = square[j, i] = v / count
        cov = square - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + FLOOR * np.eye(n)
        counts[label], means[label], factors[label] = count, mean, np.linalg.cholesky(cov)
    for label in (0, 1):
        if means[label] is None:
            other = means[1 - label] is not None
            means[label] = means[1 - label] if other else np.zeros(n)
            factors[label] = factors[1 - label] if other else np.eye(n)
    return Discriminant(counts / counts.sum(), np.array(means), np.array(factors))


def _score(model: Discriminant):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(NAMES))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(x))], names=["id", "score"])

    return run


def _scored(rows: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, cut: float) -> DataFrame:
    """``key, held_out, score, predicted`` of keyed rows."""
    name = F.col("row")[id_column]
    held_out = F.coalesce(F.crc32(name.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))
    texts = rows.select(F.struct("key", name.alias("name"), held_out.alias("held_out")).alias("id"),
                        F.col("row")[text_column].cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    measured = staged(texts.mapInArrow(_statistics, f"id {kind}, x array<double>"), "statistics")
    known = labels.select(F.col(f"`{id_column}`").alias("name"), F.col(f"`{label_column}`").cast("int").alias("label"))
    learnt = measured.where("NOT id.held_out").select(F.col("id.name").alias("name"), "x").join(known, "name").select("x", "label")
    return measured.mapInArrow(_score(fit_discriminant(learnt)), f"id {kind}, score double").select(
        "id.key", "id.held_out", "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def score_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", cut: float = CUT) -> DataFrame:
    """The id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``cut`` on) of every document.

    Only the text is an input of the score. One document in five, by the CRC-32 of its id, is
    held out: its label is never learnt from. A null text counts as empty; an empty text scores
    like a short, average one. Rows with a null id are scored and held out. Repeated rows are
    scored alike. Null labels and labels other than 0 and 1 are left out. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = keyed(documents, id_column, text_column)
    scored = _scored(rows, labels, id_column, text_column, label_column, cut)
    return rows.select("key", F.col("row")[id_column].alias("name")).join(scored, "key") \
        .select(F.col("name").alias(id_column), "held_out", "score", "predicted")


def keep_good_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", cut: float = CUT) -> DataFrame:
    """The rows of ``documents``, all columns, whose score reaches ``cut``; see ``score_quality``."""
    rows = keyed(documents, id_column, text_column)
    bad = _scored(rows, labels, id_column, text_column, label_column, cut).where("predicted = 0").select("key")
    return rows.join(bad, "key", "left_anti").select("row.*")
