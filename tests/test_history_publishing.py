"""Versions of products, typed loads, backfilled dimensions and the pseudonymous copy of the star."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.history import ambiguous_products, first_history, with_delivery
from tillroll.plans.publishing import PERSONAL_COLUMNS, pseudonymous_star
from tillroll.plans.typed import load_typed_table
from tillroll.plans.warehouse import DIMENSION_KEYS, FOREIGN_KEYS, STAR_TABLES

SHEET = "index long, product_code string, product_price double, category string"


def test_versions_start_and_end_with_deliveries(spark):
    first = [(0, "same", 1.0, None), (1, "dearer", 1.0, "a"), (2, "gone", 1.0, "a"), (3, "twice", 1.0, "a"), (4, "twice", 2.0, "a"),
             (5, "blurred", 1.0, "a")]
    second = [(9, "same", 1.0, None), (8, "dearer", 2.0, "a"), (7, "twice", 3.0, "a"), (6, "blurred", 5.0, "a"), (5, "blurred", 6.0, "a"),
              (4, "new", None, None)]
    third = [(1, "same", 1.0, "now known"), (2, "gone", 1.0, "a"), (3, "blurred", 1.0, "a")]
    sheets = [spark.createDataFrame(rows, SHEET) for rows in (first, second, third)]
    assert {r.product_code for r in ambiguous_products(sheets[0]).collect()} == {"twice"}
    history = first_history(sheets[0], 1)
    for delivery in (2, 3):
        history = with_delivery(history, sheets[delivery - 1], delivery)
        again = with_delivery(history, sheets[delivery - 1].orderBy("index"), delivery)
        assert sorted(map(str, again.collect())) == sorted(map(str, history.collect()))
    got = {(r.product_code, r.from_delivery, r.to_delivery, r.product_price, r.category) for r in history.collect()}
    assert got == {("same", 1, 3, 1.0, None), ("same", 3, None, 1.0, "now known"), ("dearer", 1, 2, 1.0, "a"), ("dearer", 2, 3, 2.0, "a"),
                   ("gone", 1, 2, 1.0, "a"), ("gone", 3, None, 1.0, "a"), ("twice", 2, 3, 3.0, "a"), ("blurred", 1, None, 1.0, "a"),
                   ("new", 2, 3, None, None)}


def test_product_history_has_one_current_version(spark, data_root):
    history = jobs.product_history(spark, os.path.join(data_root, "odd")).cache()
    current = history.where("to_delivery IS NULL")
    assert 0 < current.count() == current.select("product_code").distinct().count()
    assert history.where("from_delivery >= to_delivery").count() == 0


def test_typed_load_refuses_whole_rows_and_counts_cuts(spark, scratch):
    # Made-up order rows: a UUID in braces and capitals fits, a short one and a large quantity don't.
    uuid = "0123456789abcdef0123456789ABCDEF"
    rows = [(1, "{" + uuid + "}", uuid, "4" * 30, "s" * 16, "p", 5), (2, uuid, None, None, None, None, None), (2, uuid, None, None, None, None, None),
            (3, uuid[1:], uuid, "4" * 30, "s", "p", 5), (4, uuid, uuid, "4", "é" * 15, "p", 40000), (5, uuid, uuid, "4", "é" * 15, "p" * 15, -5)]
    orders = spark.createDataFrame(rows, "level_0 long, date_uuid string, user_uuid string, card_number string, store_code string, "
                                         "product_code string, product_quantity long")
    assert load_typed_table(orders, "orders_table", f"{scratch}/t", f"{scratch}/q") == ("orders_table", 4, 2, 2)
    loaded = spark.read.parquet(f"{scratch}/t")
    assert dict(loaded.dtypes)["product_quantity"] == "smallint" and loaded.columns == orders.columns
    one = loaded.where("level_0 = 1").first()
    assert (one.date_uuid, len(one.card_number), len(one.store_code)) == ("01234567-89ab-cdef-0123-456789abcdef", 25, 15)
    refused = spark.read.parquet(f"{scratch}/q").collect()
    assert sorted(map(tuple, (r["columns"] for r in refused))) == [("date_uuid",), ("product_quantity",)]
    assert load_typed_table(orders.limit(0), "orders_table", f"{scratch}/t", f"{scratch}/q") == ("orders_table", 0, 0, 0)
    assert spark.read.parquet(f"{scratch}/q").count() == 0


def test_typed_star_and_backfilled_dimensions_are_written(spark, data_root):
    source = os.path.join(data_root, "odd")
    counts = {r["table_name"]: r for r in jobs.load_typed_star(spark, source).collect()}
    assert set(counts) == set(STAR_TABLES)
    for name in STAR_TABLES:
        assert jobs.written_table(spark, source, f"typed_{name}").count() == counts[name]["rows_loaded"]
        assert jobs.written_table(spark, source, f"quarantine_typed_{name}").count() == counts[name]["rows_refused"]
    stubs = jobs.backfill_dimensions(spark, source).count()
    orders, found = jobs.clean_orders(spark, source), 0
    for fk in FOREIGN_KEYS:
        dim = jobs.written_table(spark, source, fk.dimension)
        found += dim.where(F.concat_ws("", *[F.col(c).cast("string") for c in dim.columns if c != fk.dimension_key]) == "").count()
        missing = orders.where(F.col(fk.fact_column).isNotNull()).join(dim, orders[fk.fact_column] == dim[fk.dimension_key], "left_anti")
        assert missing.count() == 0 and dim.groupBy(fk.dimension_key).count().where("count > 1").count() == 0
    assert found >= stubs > 0


def test_pseudonymous_star_keeps_every_lookup(spark, data_root):
    star = jobs._published_star(spark, os.path.join(data_root, "odd"))
    secret = "made up for the test"
    copy = {name: df.cache() for name, df in pseudonymous_star(star, secret).items()}
    assert {n: df.count() for n, df in copy.items()} == {n: star.table(n).count() for n in STAR_TABLES}
    assert not set(PERSONAL_COLUMNS) & set(copy["dim_users"].columns)
    for key, ref, dim in (("user_uuid", "user_ref", "dim_users"), ("card_number", "card_ref", "dim_card_details")):
        assert DIMENSION_KEYS[dim] == key
        both = star.orders.select("level_0", key).join(copy["orders_table"].select("level_0", ref), "level_0")
        pairs = both.select(key, ref).distinct().collect()
        assert len({r[0] for r in pairs}) == len({r[1] for r in pairs}) == len(pairs)
        assert all((r[0] is None) == (r[1] is None) for r in pairs)
        orphans = copy["orders_table"].where(F.col(ref).isNotNull()).join(copy[dim], ref, "left_anti")
        assert orphans.count() == 0
    plan = copy["orders_table"]._jdf.queryExecution().toString()
    assert secret not in plan
    other = pseudonymous_star(star, "another one")["orders_table"]
    assert other.select("user_ref").join(copy["orders_table"].where("user_ref IS NOT NULL"), "user_ref").count() == 0
