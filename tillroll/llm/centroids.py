"""Groups vectors around centroids in rounds, comparing only what could have changed.

Every vector keeps, for each centroid, the distance last measured and the round of that
measurement. All earlier centroids are retained, so a stored distance is loosened by how far its
centroid lies from where it stood then: the norm of its total displacement, which is smaller than
the sum of its moves from round to round. Only centroids whose loosened distance comes as near as
the vector's own centroid are measured again, exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import StagedTable

# Components from this size on would make squared distances outgrow 64 bits.
LARGEST = 2**27
# Covers the rounding of stored distances (single precision) when bounds are compared.
SLACK = 1e-6

_MEMBERS = "id long, point array<int>, cluster int, distance long, measured array<float>, since array<short>"


@dataclass(frozen=True)
class Clusters:
    """``members``: ``id, cluster, distance`` (squared) per vector; ``centroids``: ``cluster, centroid,
    size, inertia`` (summed squared distance) per centroid."""

    members: DataFrame
    centroids: DataFrame


def whole_vectors(vectors: DataFrame, scale: int, dimension: int, id_column: str, vector_column: str) -> DataFrame:
    """``id, point``: vectors of ``dimension`` finite components as whole numbers, floor(scale * x)."""
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST))
    return vectors.where(F.coalesce((F.size(vector) == dimension) & fits, F.lit(False))) \
        .select(F.col(f"`{id_column}`").cast("long").alias("id"),
                F.transform(vector, lambda x: F.floor(x * scale).cast("int")).alias("point"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to the centroid in the same row (or to a single one)."""
    apart = points.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", apart, apart)


def assign(points: np.ndarray, cluster: np.ndarray, measured: np.ndarray, since: np.ndarray,
           history: np.ndarray) -> tuple[np.ndarray, int]:
    """Moves each point to its nearest centroid of the last round; ties go to the smaller number.

    ``history`` holds the centroids of all rounds. ``cluster``, ``measured`` and ``since`` are brought up
    to date in place. Returns the squared distances and how many of them were measured.
    """
    now, latest = history[-1], len(history) - 1
    moved = np.sqrt(((history - now).astype(np.float64) ** 2).sum(axis=2))
    rows = np.arange(len(points))
    best = squared_distances(points, now[cluster])
    measured[rows, cluster], since[rows, cluster] = np.sqrt(best), latest
    count = len(points)
    for j in range(len(now)):
        reach = np.sqrt(best) + moved[since[:, j], j]
        near = np.flatnonzero((measured[:, j] * (1 - SLACK) <= reach) & (cluster != j))
        exact = squared_distances(points[near], now[j])
        measured[near, j], since[near, j] = np.sqrt(exact), latest
        wins = (exact < best[near]) | ((exact == best[near]) & (j < cluster[near]))
        best[near[wins]], cluster[near[wins]] = exact[wins], j
        count += len(near)
    return best, count


def _assigner(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    _, k, dimension = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = _matrix(batch["point"], dimension)
            if "cluster" in batch.schema.names:
                cluster = batch["cluster"].to_numpy(zero_copy_only=False).copy()
                measured, since = _matrix(batch["measured"], k).copy(), _matrix(batch["since"], k).copy()
            else:
                # A distance of nothing to every centroid is a bound that always holds.
                cluster = np.zeros(n, dtype=np.int32)
                measured, since = np.zeros((n, k), dtype=np.float32), np.zeros((n, k), dtype=np.int16)
            distance, _ = assign(points, cluster, measured, since, history)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["point"], pa.array(cluster), pa.array(distance), _lists(measured), _lists(since)],
                names=["id", "point", "cluster", "distance", "measured", "since"])

    return run


def _means(members: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the floor of its members' mean; those without members stay."""
    sums = [F.sum(F.col("point")[i].cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *total in members.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [t // n for t in total]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, dimension: int = 64,
                    seed: int = 2, id_column: str = "vec_id", vector_column: str = "embedding") -> Clusters:
    """Assigns every vector to the nearest of ``clusters`` centroids after ``rounds`` moves of these.

    Components count as whole numbers, floor(``scale`` * x), so all sums and distances are exact and
    the result doesn't depend on how rows are dealt out. Centroids start at the vectors whose
    ``<seed>:<id>`` has the smallest SHA-256 (rows without an id come last; ties by vector).
    Vectors take no part if they are null, have another length than ``dimension``, or hold a null, a
    non-finite component or one of ``LARGEST`` / ``scale`` or more. Repeated rows and ids count each for
    itself, and other columns are ignored. With fewer vectors than clusters each vector starts one;
    an empty table gives empty results. Memory holds all centroids of all rounds, and one distance
    per centroid for each vector of a batch.
    """
    members = StagedTable.write(whole_vectors(vectors, scale, dimension, id_column, vector_column), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = members.rows.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    spark = vectors.sparkSession
    if not first:
        return Clusters(members.rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
                        spark.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long"))
    history = np.array([[r.point for r in first]], dtype=np.int64)
    for i in range(rounds + 1):
        before = members
        members = StagedTable.write(before.rows.mapInArrow(_assigner(history), _MEMBERS), "members")
        before.delete()
        if i < rounds:
            history = np.concatenate([history, _means(members.rows, history[-1])[None]])
    totals = {r.cluster: r for r in members.rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia")).collect()}
    rows = [(j, c.tolist(), totals[j].size if j in totals else 0, totals[j].inertia if j in totals else 0)
            for j, c in enumerate(history[-1])]
    return Clusters(members.rows.select("id", "cluster", "distance"),
                    spark.createDataFrame(rows, "cluster int, centroid array<long>, size long, inertia long"))


def with_centroid_digests(found: Clusters, id_name: str = "vec_id") -> DataFrame:
    """One row per vector with its cluster's and the whole inertia and a checksum of its centroid."""
    text: Column = F.array_join(F.col("centroid").cast("array<string>"), ",")
    total = found.centroids.agg(F.sum("inertia")).first()[0]
    each = found.centroids.select("cluster", F.col("inertia").alias("cluster_inertia"),
                                  F.lit(total).cast("long").alias("inertia"), F.sha2(text, 256).alias("centroid_sha256"))
    # One row per centroid, so its size is bounded by a parameter.
    return found.members.join(F.broadcast(each), "cluster") \
        .select(F.col("id").alias(id_name), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
