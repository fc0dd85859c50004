"""Estimates that trade a bounded error for one cheap pass: sketches and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.sales import dated_sales, enrich
from tillroll.plans.warehouse import Star


def approx_distinct_users_by_month(star: Star, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buying users per (year, month) of sale, from HyperLogLog++ sketches.

    Sketches are merged map-side, so a month's users are never gathered in one place.
    """
    facts = dated_sales(star, product=()).where(F.col("user_uuid").isNotNull())
    return facts.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.approx_count_distinct("user_uuid", rsd=relative_sd).cast("long").alias("est_users"))


def approx_quantity_quantiles_by_store_type(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile units per order row for each store type.

    The quantile sketch's rank error is at most ``1 / accuracy`` of the group's rows.
    """
    facts = enrich(star, store=["store_type"]).where(F.col("product_quantity").isNotNull())
    q = F.percentile_approx("product_quantity", [0.5, 0.9, 0.99], accuracy)
    g = facts.groupBy("store_type").agg(q.alias("q"))
    return g.select("store_type", *[F.col("q")[i].cast("long").alias(n)
                                    for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_products(orders: DataFrame, k: int = 20, tracked: int = 10000) -> DataFrame:
    """The ``k`` most ordered product codes with estimated row counts, from one frequent-items sketch.

    The sketch keeps ``tracked`` counters per task and merges them, so memory stays fixed however
    many products there are.
    """
    top = orders.where(F.col("product_code").isNotNull()) \
        .agg(F.expr(f"approx_top_k(product_code, {int(k)}, {int(tracked)})").alias("top"))
    items = top.select(F.explode("top").alias("t"))
    return items.select(F.col("t.item").alias("product_code"), F.col("t.count").cast("long").alias("est_rows"))


def sample_orders_by_store_type(star: Star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible stratified sample: each fact row kept with probability ``fraction``.

    The draw is a hash of the seed and the row's own label, so it is independent of the row's
    values, repeatable for the same seed, and the same whatever the partitioning; every store
    type is sampled at the same rate.
    """
    facts = enrich(star, store=["store_type"])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.col("level_0")), 11) / F.lit(float(1 << 53))
    return facts.where(draw < F.lit(float(fraction))).select(
        "level_0", "store_type", "date_uuid", "user_uuid", "card_number", "store_code", "product_code",
        "product_quantity")
