"""Connected components of large graphs, as a loop of DataFrame joins and aggregations.

The alternating large-star / small-star method (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014) rewires edges towards the
smallest node of each neighbourhood until every component is a star around its smallest node;
it needs a logarithmic number of rounds. Each round is one aggregation per node plus a join, so a
node of very high degree is combined map-side and split by adaptive skew handling, never
gathered in one task. Edges are written to the shared working folder after every round, which
cuts the lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import job_folder


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    low = d.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return d.join(low, on="u").where(F.col("v") > F.col("u")) \
        .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(low, on="u")
    spokes = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to its component's single, smallest centre."""
    centres = edges.select(F.col("b").alias("n")).distinct()
    leaves = edges.select(F.col("a").alias("n")).distinct()
    if centres.join(leaves, on="n", how="left_semi").limit(1).count():
        return False
    return edges.groupBy("a").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).limit(1).count() == 0


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = 64,
                         workdir: str | None = None) -> DataFrame:
    """Labels every node that has an edge with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one comparable type (self-loops are ignored).
    Returns ``node, component``.
    """
    folder = workdir or job_folder(spark, "components", uuid.uuid4().hex)
    current = edges.select("a", "b").where(F.col("a") != F.col("b")) \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for i in range(max_rounds):
        path = f"{folder}/round={i:04d}"
        _small_star(_large_star(current)).write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(centres)


def link_to_group_first(df: DataFrame, node: str, key: str) -> DataFrame:
    """Edges from each row to the smallest node sharing its ``key``: ``a, b``.

    One edge per row instead of one per pair, yet the same components. Rows with a null key
    get no edge.
    """
    keyed = df.where(F.col(key).isNotNull())
    first = keyed.groupBy(key).agg(F.min(node).alias("_first"))
    return keyed.join(first, on=key).where(F.col(node) != F.col("_first")) \
        .select(F.col(node).alias("a"), F.col("_first").alias("b"))
