"""Sketches within their error bounds, samples at their rate, and models against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F
from tillroll.plans import estimates, jobs
from tillroll.plans.cleaning import Cleaned
from tillroll.plans.sales import dated_sales
from tillroll.plans.warehouse import Star
from tillroll.sources.raw import RawSources


def star_of(spark, folder):
    return Star.derive(Cleaned(RawSources(spark, folder)), with_index=False)


def test_distinct_users_within_bound(spark, medium):
    star = star_of(spark, medium)
    est = {(r["year"], r["month"]): r["est_users"] for r in estimates.approx_distinct_users_by_month(star).collect()}
    exact = dated_sales(star, product=()).where(F.col("user_uuid").isNotNull()).groupBy(
        F.year("sale_date").alias("y"), F.month("sale_date").alias("m")).agg(F.count_distinct("user_uuid").alias("n"))
    exact = {(r["y"], r["m"]): r["n"] for r in exact.collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= 0.05 * n + 2 for k, n in exact.items())


def test_quantiles_rank_error(spark, medium):
    star = star_of(spark, medium)
    got = {r["store_type"]: r for r in estimates.approx_quantity_quantiles_by_store_type(star).collect()}
    from tillroll.plans.sales import enrich
    values = {}
    for r in enrich(star, store=["store_type"]).where("product_quantity is not null").collect():
        values.setdefault(r["store_type"], []).append(r["product_quantity"])
    assert got.keys() == values.keys()
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][col]
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_products_bounds(spark, medium):
    orders = jobs.clean_orders(spark, medium)
    n = orders.count()
    counts = {r["product_code"]: r["count"] for r in
              orders.where("product_code is not null").groupBy("product_code").count().collect()}
    got = {r["product_code"]: r["est_rows"] for r in estimates.approx_top_products(orders).collect()}
    assert len(got) <= 20
    twentieth = sorted(counts.values(), reverse=True)[19]
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)
    assert all(p in got for p, c in counts.items() if c > twentieth + 0.001 * n)
    assert all(counts[p] >= twentieth - 0.002 * n for p in got)


def test_sample_rate_and_repeatability(spark, medium):
    star = star_of(spark, medium)
    s1 = estimates.sample_orders_by_store_type(star, fraction=0.1, seed=3)
    s2 = estimates.sample_orders_by_store_type(star, fraction=0.1, seed=3)
    assert sorted(r[0] for r in s1.select("level_0").collect()) == sorted(r[0] for r in s2.select("level_0").collect())
    sizes = {r["store_type"]: r["count"] for r in s1.groupBy("store_type").count().collect()}
    totals = {r["store_type"]: r["count"] for r in star.orders.join(
        star.lookup("dim_store_details").select("store_code", "store_type"), "store_code", "left")
        .groupBy("store_type").count().collect()}
    for t, n in totals.items():
        assert abs(sizes.get(t, 0) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert s1.select("level_0").distinct().count() == s1.count()
