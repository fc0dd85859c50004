"""Pairs of products against brute force, very active users included, and recommendations on hidden purchases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.plans import baskets


def test_partners_equal_brute_force_with_users_who_bought_everything(spark, monkeypatch):
    monkeypatch.setattr(baskets, "CHUNK_PRODUCTS", 7)
    rnd = random.Random(1)
    products = [f"p{i:03d}" for i in range(60)]
    orders = [(f"u{rnd.randrange(40)}", rnd.choice(products)) for _ in range(300)] + [("all", p) for p in products] * 2
    orders += [("lone", "rare"), (None, "p001"), ("u1", None), ("", "p001"), ("", "P001")]
    bought = defaultdict(set)
    for user, product in orders:
        if user is not None and product is not None:
            bought[user].add(product)
    counts = Counter(pair for owned in bought.values() for a, b in combinations(owned, 2) for pair in ((a, b), (b, a)))
    expected = set()
    for product in {a for a, _ in counts}:
        partners = sorted((-n, b) for (a, b), n in counts.items() if a == product)[:10]
        expected |= {(product, rank, b, -n) for rank, (n, b) in enumerate(partners, start=1)}
    table = spark.createDataFrame(orders, "user_uuid string, product_code string")
    got = baskets.products_bought_together(baskets.purchases(table)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_recommendations_are_new_available_and_better_than_chance(spark):
    rnd = random.Random(2)
    # Made-up buyers with a taste: each buys mostly from one of four ranges of products.
    orders = [(f"u{u}", f"p{20 * (u % 4) + rnd.randrange(20):02d}") for u in range(200) for _ in range(8)]
    orders += [("all", f"p{i:02d}") for i in range(80)] + [("most", f"p{i:02d}") for i in range(77)]
    bought = baskets.purchases(spark.createDataFrame(orders, "user_uuid string, product_code string")).cache()
    available = spark.createDataFrame([(f"p{i:02d}",) for i in range(80) if i % 10] + [("new",)], "product_code string")
    owned, offered = defaultdict(set), {r[0] for r in available.collect()}
    for user, product in orders:
        owned[user].add(product)
    got = defaultdict(list)
    for r in sorted(baskets.recommend_products(bought, available).collect(), key=lambda r: (r.user_uuid, r.rank)):
        got[r.user_uuid].append((r["rank"], r.product_code))
    assert set(got) == set(owned)
    for user, rows in got.items():
        candidates = offered - owned[user]
        assert [rank for rank, _ in rows] == list(range(1, min(5, len(candidates)) + 1))
        assert len({p for _, p in rows} & candidates) == len(rows)
    quality = baskets.recommendation_quality(bought, available).first()
    assert quality.found > 2 * quality.by_chance > 0
    assert baskets.recommend_products(bought, available.limit(0)).count() == 0


def test_candidates_are_ranked_where_they_arise(spark):
    bought = spark.createDataFrame([("u1", "p1"), ("u1", "p2"), ("u2", "p1")], "user_uuid string, product_code string")
    found = baskets.recommend_products(bought, bought.select("product_code").distinct())
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Candidates are many times the purchases, so they must not be shuffled.
    assert not re.search(r"Exchange hashpartitioning\(user_uuid#\d+, product_code", plan)
    assert [tuple(r) for r in found.collect()] == [("u2", 1, "p2")]


def test_numbered_purchases_lead_to_the_same_recommendations(spark):
    rnd = random.Random(3)
    users = ["", "U", "u" * 40, *[f"{i:08x}-0000-0000-0000-00000000000a" for i in range(60)]]
    orders = spark.createDataFrame([(rnd.choice(users), f"p{rnd.randrange(40)}") for _ in range(400)] + [(None, "p1"), ("U", None)],
                                   "user_uuid string, product_code string").cache()
    available = spark.createDataFrame([(f"p{i}",) for i in range(0, 44, 2)], "product_code string")
    products = baskets.numbered_products(orders, available).cache()
    numbers = [r.product_code for r in products.orderBy("number").collect()]
    assert numbers == sorted(numbers) and [r.number for r in products.orderBy("number").collect()] == list(range(len(numbers)))
    bought = baskets.numbered_purchases(orders, products).cache()
    offered = products.where("available").select(F.col("number").alias("product_code"))
    plain = baskets.purchases(orders).cache()
    got = baskets.named_recommendations(baskets.recommend_products(bought, offered), products)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, baskets.recommend_products(plain, available).collect()))
    measured = [baskets.recommendation_quality(bought, offered, hide=F.col("hidden")).first(), baskets.recommendation_quality(plain, available).first()]
    assert measured[0][:2] == measured[1][:2] and abs(measured[0].by_chance - measured[1].by_chance) < 1e-9
