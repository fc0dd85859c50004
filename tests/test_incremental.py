"""An updated star equals a full build over the new sources, and unchanged dimensions aren't rebuilt."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.incremental import Delivery, content_digest, record_sources, update_warehouse
from tillroll.plans.warehouse import STAR_TABLES, Star, build_warehouse
from tillroll.sources import sinks
from tillroll.sources.raw import RawSources


def rows_of(star, name):
    df = star.table(name).drop("index")
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_update_equals_full_build(spark, data_root, scratch):
    for folder in ("sf0.001", "odd"):
        source = os.path.join(data_root, folder)
        sources, delivery = RawSources(spark, source), jobs.later_delivery(spark, source)
        root = f"{scratch}/{folder}"
        build_warehouse(spark, sources, root)
        record_sources(spark, sources, ["product_sheet"], root)
        first = sinks.published_paths(spark, root)
        result = {r["table_name"]: r for r in update_warehouse(spark, sources, delivery, root).collect()}
        assert {n for n, r in result.items() if r["source_changed"]} == {"orders_table", "dim_products", "dim_date_times"}
        build_warehouse(spark, delivery.applied_to(sources), f"{root}-full")
        updated, full = Star.read(spark, root), Star.read(spark, f"{root}-full")
        for name in STAR_TABLES:
            assert rows_of(updated, name) == rows_of(full, name), name
            assert result[name]["row_count"] == full.table(name).count()
        # Unchanged dimensions keep their files and gain stubs alone.
        now = sinks.published_paths(spark, root)
        for name in ("dim_users", "dim_card_details", "dim_store_details"):
            assert set(first[name]) < set(now[name]) and all(p.endswith("/stubs") for p in set(now[name]) - set(first[name]))
        # The same sheet again, with other labels, and no new rows: nothing is written.
        again = Delivery(replaced={"product_sheet": delivery.replaced["product_sheet"].withColumn("row_label", -F.col("row_label"))},
                         added={"order_rows": delivery.added["order_rows"].limit(0)})
        second = update_warehouse(spark, delivery.applied_to(sources), again, root).collect()
        assert not any(r["source_changed"] for r in second) and sinks.published_paths(spark, root) == now
        assert [r["row_count"] for r in second] == [result[r["table_name"]]["row_count"] for r in second]


def test_digest_tells_altered_rows_from_moved_ones(spark):
    rows = [(1, "a", None), (2, None, "a"), (3, "b", "c"), (4, "b", "c")]

    def digest(data):
        return content_digest(spark.createDataFrame(data, "row_label long, x string, y string"))

    assert digest(rows) == digest([(9 - i, x, y) for i, x, y in reversed(rows)])
    assert len({digest(rows), digest(rows[:3]), digest([(1, None, "a"), *rows[1:]]), digest(rows[:0])}) == 4
