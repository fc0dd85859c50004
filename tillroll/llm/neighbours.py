"""Finds the nearest vectors of many queries with one graph per shard.

Vectors are dealt to shards of bounded size at random, each shard becomes one index row (its
vectors and a robust-pruned graph), and one task per shard beam-searches it for all queries, which
stream past in blocks, so an index is sent once however many queries there are. The
best of all shards are each query's result, with exact distances. Copies of a vector are one
point of a graph, which carries the smallest of their ids: more than a result holds are never
needed, so a vector that a third of all rows share does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.neighbour_graph import beam_search, build_graph
from tillroll.llm.tables import staged

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
SEARCH_BEAM = 96

_INDEX = "shard long, start int, dimension int, vectors binary, graph binary, ids array<array<long>>"


def _usable(vector: Column) -> Column:
    """True for vectors of finite components that aren't all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _index_shard(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    x = _matrix(table["vector"].chunk(0))
    graph, start = build_graph(x.astype(np.float32))
    row = {"shard": table["shard"][0].as_py(), "start": start, "dimension": x.shape[1], "vectors": x.tobytes(),
           "graph": graph.astype(np.int32).tobytes(), "ids": table["ids"].to_pylist()}
    return pa.Table.from_pylist([row], pa.schema([
        ("shard", pa.int64()), ("start", pa.int32()), ("dimension", pa.int32()), ("vectors", pa.binary()),
        ("graph", pa.binary()), ("ids", pa.list_(pa.list_(pa.int64())))]))


def _search(shard: dict, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The ``k`` nearest points of one shard for a block of queries."""
    x = np.frombuffer(shard["vectors"], dtype=np.float64).reshape(-1, shard["dimension"])
    graph = np.frombuffer(shard["graph"], dtype=np.int32).reshape(len(x), -1).astype(np.int64)
    q, found = _matrix(queries["vector"]), []
    near, _ = beam_search(x.astype(np.float32), graph, q.astype(np.float32), shard["start"], max(SEARCH_BEAM, 2 * k))
    exact = np.sqrt(((x[near] - q[:, None, :]) ** 2).sum(axis=2))
    for query, points, scores in zip(queries["query_id"].to_pylist(), near, exact, strict=True):
        own = [(s, i) for p, s in zip(points.tolist(), scores.tolist(), strict=True) if p >= 0
               for i in shard["ids"][p] if i != query]
        found += [(query, i, s) for s, i in sorted(own)[:k]]
    columns = list(zip(*found, strict=True)) or [[], [], []]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                           names=["query_id", "vec_id", "score"])


def _search_shards(k: int):
    """Searches rows in which each shard's index comes right before its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict = {}
        for batch in batches:
            opens = np.flatnonzero(batch["query_id"].is_null().to_numpy(zero_copy_only=False)).tolist()
            for begin, end in zip([-1, *opens], [*opens, batch.num_rows], strict=True):
                if begin >= 0:
                    shard = batch.slice(begin, 1).select(["start", "dimension", "vectors", "graph", "ids"]).to_pylist()[0]
                for at in range(begin + 1, end, BLOCK_QUERIES):
                    yield _search(shard, batch.slice(at, min(BLOCK_QUERIES, end - at)), k)

    return run


def build_index(vectors: DataFrame, k: int) -> tuple[DataFrame, int]:
    """One index row per shard, staged, and the number of shards; ``vectors`` has ``id`` and ``vector``."""
    copies = Window.partitionBy("vector").orderBy("id")
    points = vectors.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1) \
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    points = staged(points, "points")
    shards = -(-points.count() // SHARD_VECTORS)
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(max(shards, 1))))
    return staged(dealt.groupBy("shard").applyInArrow(_index_shard, _INDEX), "index"), shards


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every row for which ``queries`` holds.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: the Euclidean distance in double
    precision, nearest first, ties by smaller id. A query never finds its own id. Vectors that
    are null, zero, or hold a null or a non-finite component take no part, nor do those whose
    length isn't the most common one, or rows without an id. Of rows that repeat an id and a vector one counts.
    Other columns are ignored. With no more than ``k`` candidates, or an empty table, there are fewer rows.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    known = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"),
                           F.coalesce(queries, F.lit(False)).alias("asks")) \
        .where(F.col("id").isNotNull() & _usable(F.col("vector")))
    length = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    known = known.where(F.size("vector") == (length[0] if length else 0))
    index, shards = build_index(known.select("id", "vector").distinct(), k)
    asked = known.where("asks").select(F.col("id").alias("query_id"), "vector").dropDuplicates(["query_id"])
    sent = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(shards, 1) - 1).cast("long"))))
    found = index.unionByName(sent, allowMissingColumns=True).repartitionById(max(shards, 1), F.col("shard").cast("int")) \
        .sortWithinPartitions("shard", F.col("query_id").asc_nulls_first()) \
        .mapInArrow(_search_shards(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
