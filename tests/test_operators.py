"""Table operators checked against brute-force Python on small built inputs with odd rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillroll.operators import graph, keys, ordering, rows
from tillroll.plans.cleaning import clean_date_times


def test_dense_row_index_across_buckets(spark):
    ordinals = [5, 1, 900, 17, 3, 1_000_000, 64, 65, 2]
    df = spark.createDataFrame([(o, f"r{o}") for o in ordinals], "o BIGINT, v STRING")
    out = rows.dense_row_index(df, "o", out_col="index", bucket_width=4).collect()
    expected = {f"r{o}": i for i, o in enumerate(sorted(ordinals))}
    assert {r["v"]: r["index"] for r in out} == expected


def test_keep_first_per_key_null_is_one_group(spark):
    df = spark.createDataFrame([(3, "a"), (1, "a"), (2, None), (0, None), (4, "b")], "o BIGINT, k STRING")
    kept = sorted(r["o"] for r in rows.keep_first_per_key(df, "k", "o").collect())
    assert kept == [0, 1, 4]


def test_dedupe_rows_nulls_equal_keeps_lowest(spark):
    df = spark.createDataFrame([(5, "x", None), (2, "x", None), (7, "y", 1.0), (1, "y", 2.0)],
                               "o BIGINT, a STRING, b DOUBLE")
    kept = sorted((r["o"], r["a"]) for r in rows.dedupe_rows(df, "o").collect())
    assert kept == [(1, "y"), (2, "x"), (7, "y")]


def test_previous_in_order_matches_sort(spark):
    rnd = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    data = [(f"id{i:03d}", base + dt.timedelta(seconds=rnd.choice([0, 5, 7200, 86400 * 3, rnd.randint(0, 10 ** 6)])))
            for i in range(200)]
    df = spark.createDataFrame(data, "id STRING, ts TIMESTAMP_NTZ")
    got = {r["id"]: r["previous_ts"] for r in ordering.previous_in_order(df, "ts", "id", width=600).collect()}
    ordered = sorted(data, key=lambda x: (x[1], x[0]))
    expected = {ordered[0][0]: None}
    for (_, prev_ts), (i, _) in zip(ordered, ordered[1:]):
        expected[i] = prev_ts
    assert got == expected


def test_running_max_before(spark):
    rnd = random.Random(5)
    data = [(i, rnd.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(data, "o BIGINT, v BIGINT")
    got = {r["o"]: r["m"] for r in ordering.running_max_before(df, "o", "v", "m", bucket_width=16).collect()}
    best, expected = None, {}
    for o, v in data:
        expected[o] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_rows_with_valid_key_drops_repeats_and_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", None)], "k STRING, v INT")
    assert sorted(tuple(r) for r in keys.rows_with_valid_key(df, "k").collect()) == [("b", 3), ("c", None)]
    assert sorted(r["v"] for r in keys.rows_with_bad_key(df, "k").collect()) == [1, 2, 4]


def test_stub_rows_and_backfill_idempotent(spark):
    # Three orders share one unknown key and a fourth has a null key: exactly one stub.
    fact = spark.createDataFrame([("X",), ("X",), ("X",), (None,), ("A",)], "k STRING")
    dim = spark.createDataFrame([("A", 1)], "k STRING, v INT")
    stubs = keys.stub_rows(fact, "k", dim, "k").collect()
    assert [tuple(s) for s in stubs] == [("X", None)]
    filled = keys.with_stubs(fact, "k", dim, "k")
    assert keys.with_stubs(fact, "k", filled, "k").count() == filled.count() == 2
    assert keys.orphan_keys(fact, "k", filled, "k").count() == 0


def test_dimension_with_stubs_is_computed_once(spark):
    fact = spark.createDataFrame([(k,) for k in ("a", "b", "b", "", None, "A", "c", "c")], "named string")
    dim = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "c"), (5, "c"), (6, "d")], "v int, k string")
    filled = keys.with_stubs(fact, "named", dim, "k")
    # Repeated and null keys of the dimension stay as they are, and a null fact key gets no stub.
    assert sorted(map(str, map(tuple, filled.collect()))) == sorted(map(str, [
        (1, "a"), (2, None), (3, None), (4, "c"), (5, "c"), (6, "d"), (None, "b"), (None, ""), (None, "A")]))
    assert filled.schema.names == dim.schema.names
    for none in (fact.limit(0), fact.where("named IS NULL")):
        assert keys.with_stubs(none, "named", dim, "k").count() == 6
    assert keys.with_stubs(fact, "named", dim.limit(0), "k").count() == 5
    counted = dim.groupBy("k").agg(F.max("v").alias("v"))
    plan = keys.with_stubs(fact, "named", counted, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max(") == 1


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_connected_components_match_union_find(spark, scratch):
    rnd = random.Random(11)
    edges = [(rnd.randint(0, 400), rnd.randint(0, 400)) for _ in range(300)]
    edges += [(i, i + 1) for i in range(500, 560)]  # a long path
    edges += [(900, j) for j in range(901, 960)]    # a high-degree hub
    df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    got = {r["node"]: r["component"] for r in graph.connected_components(spark, df, workdir=scratch).collect()}
    expected = {n: c for n, c in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == expected


def test_rank_desc_within_matches_brute_force(spark):
    rnd = random.Random(9)
    data = [(i, rnd.choice(["DE", "GB"]), rnd.choice([None, 0, 5, 5, 7, rnd.randint(0, 50)])) for i in range(400)]
    df = spark.createDataFrame(data, "id BIGINT, part STRING, v BIGINT")
    got = {r["id"]: r["rank"] for r in ordering.rank_desc_within(df, "part", "v", "rank", buckets=8).collect()}
    expected = {}
    for i, p, v in data:
        same = [w for _, q, w in data if q == p and w is not None]
        expected[i] = 1 + (sum(1 for w in same if w > v) if v is not None else len(same))
    assert got == expected


def test_unique_rows_after_merging_copies_equals_merge_then_check(spark):
    rnd = random.Random(4)
    data = [(i, rnd.choice(["k1", "k2", "k3", None]), rnd.choice([None, 1, 2]), rnd.choice([None, "a"]))
            for i in range(60)]
    data += [(100, "solo", 5, None), (101, "twin", 1, "a"), (102, "twin", 1, "a")]
    df = spark.createDataFrame(data, "o BIGINT, k STRING, a INT, b STRING")
    fused = sorted(tuple(r) for r in keys.unique_rows_after_merging_copies(df, "k", "o").collect())
    two_step = keys.rows_with_valid_key(rows.dedupe_rows(df, "o"), "k").drop("o")
    assert fused == sorted(tuple(r) for r in two_step.collect())
    assert ("solo", 5, None) in fused and ("twin", 1, "a") in fused


UUID = "0a1b2c3d-0000-4000-8000-00000000000f"


def test_packed_keys_come_back_and_stay_apart(spark):
    texts = [UUID, UUID.upper(), f"{UUID}\n", "", None, "a", "0" * 16, "\x00" * 16, "é"]
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    packed = df.select("k", keys.packed_key(df, "k").alias("p"))
    assert packed.select("p").distinct().count() == len(texts)
    assert all(k == back for k, back in packed.select("k", keys.unpacked_key(packed, "p")).collect())
    assert len(packed.where(F.col("k") == UUID).first()["p"]) == 16


def test_rows_are_not_shuffled_past_a_few_bad_keys(spark, scratch):
    df = spark.createDataFrame([(UUID, 1), ("b", 2), ("b", 3), (None, 4)], "k string, v int")
    keys.bad_primary_keys(df, "k").write.parquet(scratch + "/bad")
    bad = spark.read.parquet(scratch + "/bad")
    good = keys.rows_without_bad_key(df, "k", bad)
    assert [r["v"] for r in good.collect()] == [1]
    assert sorted(r["v"] for r in keys.rows_with_bad_key(df, "k", bad).collect()) == [2, 3, 4]
    assert "Exchange hashpartitioning" not in good._jdf.queryExecution().executedPlan().toString()


def test_key_faults_are_found_in_one_shuffle(spark):
    dim = spark.createDataFrame([(UUID,), ("b",), ("b",), (None,), ("unused",)], "k string")
    fact = spark.createDataFrame([(UUID,), (UUID,), (None,), ("lost",)], "f string")
    faults = keys.key_faults(dim, "k", fact, "f")
    assert {r[0] for r in faults.select(keys.unpacked_key(faults, "key_value")).collect()} == {"b", None, "lost"}
    assert faults._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_sale_times_are_numbered_by_packed_keys(spark):
    columns = "row_label long, timestamp string, month string, year string, day string, time_period string, date_uuid string"
    times = spark.createDataFrame([(7, "10:00:00", "1", "2001", "2", "Midday", UUID), (9, "10:00:00", "1", "2001", "2", "Midday", UUID)], columns)
    cleaned = clean_date_times(times)
    assert [(r["index"], r["date_uuid"]) for r in cleaned.collect()] == [(0, UUID)]
    assert "unhex(" in cleaned._jdf.queryExecution().optimizedPlan().toString()
