"""What differs between two builds: row changes, restated sales and the flat table's months."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.plans import changes, flat_sales, jobs
from tillroll.plans.cleaning import Cleaned
from tillroll.plans.incremental import Delivery
from tillroll.plans.warehouse import STAR_TABLES, Star
from tillroll.sources.raw import RawSources
from tillroll.sources.schemas import RAW_SCHEMAS


def sorted_rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def stars(spark, source):
    return Star.from_sources(spark, source, with_index=False), jobs._star_after(spark, source, jobs.later_delivery(spark, source))


def test_changes_name_rows_and_columns(spark):
    schema = "index long, code string, price double, name string"
    old = spark.createDataFrame([(0, "same", None, "a"), (1, "gone", 1.0, "a"), (2, "stub", None, None), (3, "dear", 1.0, "a")], schema)
    new = spark.createDataFrame([(5, "same", None, "a"), (6, "new", None, None), (7, "stub", 2.0, "b"), (8, "dear", 3.0, "a")], schema)
    got = changes.table_changes(old, new, "code")
    assert {(r.code, r.change, tuple(r.changed_columns)) for r in got.collect()} == {
        ("gone", "deleted", ()), ("new", "inserted", ()), ("stub", "updated", ("name", "price")), ("dear", "updated", ("price",))}
    assert [r.code for r in got.where("row IS NULL").collect()] == ["gone"]
    once = changes.apply_changes(old, got, "code")
    assert sorted_rows(once) == sorted_rows(changes.apply_changes(once, got, "code")) == sorted_rows(new.drop("index"))


def test_changes_lead_from_one_star_to_the_next(spark, data_root):
    old, new = stars(spark, os.path.join(data_root, "odd"))
    for name, found in changes.star_changes(old, new).items():
        found = found.cache()
        assert sorted_rows(changes.apply_changes(old.table(name), found, changes.KEYS[name])) == sorted_rows(new.table(name)), name
    assert all(df.isEmpty() for df in changes.star_changes(new, new).values()) and len(STAR_TABLES) == 6


def test_changes_after_a_delivery_come_from_touched_rows_alone(spark, scratch):
    uuid = "{:08x}-0000-0000-0000-000000000000".format

    def table(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    def order(number, key, product="AA-1b", user=None):
        return {"row_label": number, "old_label": 0, "date_uuid": key, "user_uuid": user, "card_number": key and "4" + key[:8],
                "product_code": product, "product_quantity": 1}

    def time(number, key, month):
        return {"row_label": number, "date_uuid": key, "year": "2020", "month": str(month), "day": "1", "timestamp": "10:00:00"}

    # Made-up sales. Two order rows have number 3; 6 has a sale time twice, 7 has two that differ.
    sources = RawSources(spark, None, {name: table(name, []) for name in RAW_SCHEMAS} | {
        "order_rows": table("order_rows", [order(n, uuid(n)) for n in range(1, 9)] + [order(3, uuid(30)), order(9, None, None), order(10, "", "")]),
        "order_times": table("order_times", [time(n, uuid(n), n) for n in range(1, 7)] + [time(7, uuid(6), 6), time(8, uuid(7), 7), time(9, uuid(7), 8),
                                                                                        time(10, None, 1), time(11, uuid(40), 1)]),
        "product_sheet": table("product_sheet", [{"row_label": 0, "product_code": "AA-1b", "product_name": "a"}])})
    later = Delivery(replaced={"product_sheet": table("product_sheet", [{"row_label": 0, "product_code": "AA-1b", "product_name": "b"},
                                                                        {"row_label": 1, "product_code": "AA-2b"}])},
                     added={"order_rows": table("order_rows", [order(20, uuid(1), "AA-3b", "u"), order(21, uuid(50)), order(2, uuid(2)), order(22, None)]),
                            "order_times": table("order_times", [time(20, uuid(8), 8), time(21, uuid(2), 3), time(22, uuid(4), 4), time(23, None, 1)])})
    old, new = (Star.derive(Cleaned(raw), with_index=False) for raw in (sources, later.applied_to(sources)))
    kept = {}

    def write(name, df):
        df.write.parquet(f"{scratch}/{name}")
        kept[name] = spark.read.parquet(f"{scratch}/{name}")
        return kept[name]

    found = changes.delivered_changes(old, new, sources, later, write)
    for name, expected in changes.star_changes(old, new).items():
        assert sorted_rows(found[name]) == sorted_rows(expected), name
    # Sale times with a delivered key alone are compared, and order rows that are new or whose number isn't unique.
    assert sorted(r.row_label for r in kept["touched_order_times"].collect()) == [1, 2, 4]
    assert {r.level_0 for r in kept["touched_orders"].collect()} == {2, 3, 20, 21, 22}


def made_up_star(spark, orders, dates, products):
    dims = {"dim_date_times": spark.createDataFrame(dates, "date_uuid string, year int, month int"),
            "dim_products": spark.createDataFrame(products, "product_code string, product_price double")}
    return Star(spark.createDataFrame(orders, "level_0 long, date_uuid string, product_code string, product_quantity long"),
                {name: (lambda df=df: df) for name, df in dims.items()})


def test_restated_sales_by_cause(spark):
    old = made_up_star(spark, [(1, "d1", "p", 2), (2, "d2", "p", 1), (3, None, "q", 5), (4, "d1", "q", None), (9, "d1", "p", 1)],
                       [("d1", 2020, 1), ("d2", None, None)], [("p", 1.1), ("q", 3.0)])
    new = made_up_star(spark, [(1, "d1", "p", 2), (2, "d2", "p", 1), (3, None, "q", 5), (4, "d1", "q", None), (5, "d2", "q", 1)],
                       [("d1", 2020, 1), ("d2", 2020, 2)], [("p", 1.3), ("q", 3.0)])
    got = {(r.year, r.month): tuple(r)[2:] for r in changes.explain_sales_changes(old, new).collect()}
    # Order row 9 is gone, 5 is new, 2 gets its date, and product p costs 20 cents more.
    assert got == {(2020, 1): (3.3, -1.1, 0.0, 0.4, 2.6), (None, None): (16.1, 0.0, -1.1, 0.0, 15.0), (2020, 2): (0.0, 3.0, 1.1, 0.2, 4.3)}


def test_restated_sales_add_up(spark, data_root):
    # The smallest tables have too few products for a price to change.
    for folder in ("sf0.01", "odd"):
        rows = changes.explain_sales_changes(*stars(spark, os.path.join(data_root, folder))).collect()
        cents = [[Decimal(str(round(v, 2))) for v in tuple(r)[2:]] for r in rows]
        assert cents and all(sum(c[:4]) == c[4] for c in cents)
        assert sum(c[2] for c in cents) == 0 and any(c[1] for c in cents)
        assert folder == "odd" or any(c[2] for c in cents) and any(c[3] for c in cents)


def test_flat_sales_rewrite_touched_months_alone(spark, data_root, scratch):
    for folder in ("sf0.001", "odd"):
        source, root = os.path.join(data_root, folder), f"{scratch}/{folder}"
        first = flat_sales.flat_sales(Star.from_sources(spark, source, with_index=False))
        assert all(r.rewritten for r in flat_sales.update_flat_sales(spark, first, root).collect())
        before = {r.sale_month: r.folder for r in flat_sales.published_months(spark, root).collect()}
        old_rows = flat_sales.read_flat_sales(spark, root)
        later = Delivery(added=jobs.later_delivery(spark, source).added)
        second = flat_sales.flat_sales(jobs._star_after(spark, source, later)).cache()
        assert second.count() == jobs._star_after(spark, source, later).orders.count()
        result = {r.sale_month: r for r in flat_sales.update_flat_sales(spark, second, root).collect()}
        assert sorted_rows(flat_sales.read_flat_sales(spark, root)) == sorted_rows(second)
        after = {r.sale_month: r.folder for r in flat_sales.published_months(spark, root).collect()}
        changed = {r[0] for r in first.exceptAll(second).unionByName(second.exceptAll(first)).select("sale_month").distinct().collect()}
        assert {m for m, r in result.items() if r.rewritten} == changed == {m for m in after if after[m] != before.get(m)}
        assert 0 < len(changed) < len(after)
        # Who reads the earlier table still can.
        assert sorted_rows(old_rows) == sorted_rows(first)


def test_only_undated_rows_change(spark, scratch):
    def rows(undated):
        return spark.createDataFrame([(1, 1.0, 1, "2020-01-01"), *undated], "level_0 long, product_price double, product_quantity long, m string") \
            .select("level_0", "product_price", "product_quantity", F.col("m").cast("date").alias("sale_month"))

    flat_sales.update_flat_sales(spark, rows([(2, 1.0, 1, None)]), scratch)
    got = flat_sales.update_flat_sales(spark, rows([(2, 1.0, 1, None), (3, None, 1, None)]), scratch).collect()
    assert {(r.sale_month is None, r.order_rows, r.rewritten) for r in got} == {(False, 1, False), (True, 2, True)}
    assert flat_sales.read_flat_sales(spark, scratch).count() == 3


def test_added_rows_are_merged_into_the_table_without_reading_it_anew(spark, scratch, monkeypatch):
    uuid = "{:08x}-0000-0000-0000-000000000000".format

    def orders(rows):
        return spark.createDataFrame([{"row_label": n, "old_label": n, "date_uuid": key, "product_quantity": 1} for n, key in rows],
                                     RAW_SCHEMAS["order_rows"])

    def times(rows):
        return spark.createDataFrame([{"row_label": n, "date_uuid": uuid(d), "year": "2020", "month": str(month), "day": "1", "timestamp": "10:00:00"}
                                      for n, d, month in rows], RAW_SCHEMAS["order_times"])

    # Made-up sales in six months; 7 has no sale time yet, 8 has no key.
    empty = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ("product_sheet", "store_responses")}
    sources = RawSources(spark, None, {**empty, "order_rows": orders([(n, uuid(n)) for n in range(1, 8)] + [(8, None)]),
                                       "order_times": times([(n, n, n) for n in range(1, 7)])})
    # 7 is dated, 2 gets a second time and so loses its month, 4 gets a copy of its time, 9 is new, 10 is new and undated.
    later = Delivery(added={"order_rows": orders([(9, uuid(1)), (10, uuid(10))]), "order_times": times([(7, 7, 6), (8, 2, 3), (9, 4, 4)])})
    first, second = (flat_sales.flat_sales(Star.derive(Cleaned(raw), with_index=False)) for raw in (sources, later.applied_to(sources)))
    flat_sales.update_flat_sales(spark, first, scratch)
    before = {r.sale_month: r.folder for r in flat_sales.published_months(spark, scratch).collect()}
    looked_up, derive = [], flat_sales.flat_sales
    monkeypatch.setattr(flat_sales, "flat_sales", lambda star: looked_up.append(star.orders.count()) or derive(star))
    result = {r.sale_month and r.sale_month.month: (r.order_rows, r.rewritten)
              for r in flat_sales.add_to_flat_sales(spark, sources, later, scratch).collect()}
    # Orders 1, 2, 4, 7, 9 and 10, but not 3, 5, 6 and 8.
    assert looked_up == [6]
    assert result == {1: (2, True), 3: (1, False), 4: (1, False), 5: (1, False), 6: (2, True), None: (3, True)}
    assert sorted_rows(flat_sales.read_flat_sales(spark, scratch)) == sorted_rows(second)
    after = {r.sale_month: r.folder for r in flat_sales.published_months(spark, scratch).collect()}
    assert {m and m.month for m in after if after[m] == before.get(m)} == {3, 4, 5}
