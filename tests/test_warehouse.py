"""The warehouse build publishes a keyed star, and an interrupted build resumes to the same tables."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.warehouse import (DIMENSION_KEYS, FOREIGN_KEYS, STAR_TABLES, BuildInterrupted, Star,
                                      build_warehouse)
from tillroll.sources import sinks
from tillroll.sources.raw import RawSources
from tillroll.sources.schemas import RAW_SCHEMAS


def table_rows(star: Star, name: str) -> list:
    df = star.table(name)
    rows = [tuple(r) for r in df.select(*sorted(df.columns)).collect()]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_build_publishes_keyed_star(spark, small, scratch):
    counts = {r["table_name"]: r["row_count"] for r in
              build_warehouse(spark, RawSources(spark, small), scratch).collect()}
    assert set(counts) == set(STAR_TABLES)
    star = Star.read(spark, scratch)
    for name, key in DIMENSION_KEYS.items():
        dim = star.dim(name)
        assert dim.count() == counts[name]
        assert dim.where(F.col(key).isNull()).count() == 0
        assert dim.groupBy(key).count().where("count > 1").count() == 0
    for fk in FOREIGN_KEYS:
        orphans = star.orders.where(F.col(fk.fact_column).isNotNull()).join(
            star.dim(fk.dimension).select(F.col(fk.dimension_key).alias(fk.fact_column)),
            on=fk.fact_column, how="left_anti")
        assert orphans.count() == 0
    # The published tables are registered under their star schema names.
    assert spark.table("orders_table").count() == counts["orders_table"]


def test_published_star_equals_derived_star(spark, small, scratch):
    raw = RawSources(spark, small)
    build_warehouse(spark, raw, scratch)
    published = Star.read(spark, scratch)
    derived = Star.from_sources(spark, small)
    for name in STAR_TABLES:
        assert table_rows(published, name) == table_rows(derived, name), name


@pytest.mark.parametrize("stop_after", ["published:dim_users"])
def test_interrupted_build_resumes_to_same_tables(spark, small, scratch, stop_after):
    raw = RawSources(spark, small)
    whole_root, broken_root = f"{scratch}/whole", f"{scratch}/broken"
    build_warehouse(spark, raw, whole_root, build_id="b1")

    def stop(step):
        if step == stop_after:
            raise BuildInterrupted(step)

    with pytest.raises(BuildInterrupted):
        build_warehouse(spark, raw, broken_root, build_id="b1", after_step=stop)
    # Nothing is visible before the build commits.
    assert sinks.latest_manifest(spark, broken_root) is None
    build_warehouse(spark, raw, broken_root, build_id="b1")
    build_warehouse(spark, raw, broken_root, build_id="b1")
    whole, resumed = Star.read(spark, whole_root), Star.read(spark, broken_root)
    for name in STAR_TABLES:
        assert table_rows(whole, name) == table_rows(resumed, name), name


def test_resume_follows_the_sources(spark, small, scratch, monkeypatch):
    source = f"{scratch}/sources"
    os.makedirs(source)
    for name in RAW_SCHEMAS:
        shutil.copy(f"{small}/{name}.parquet", source)

    def stop(step):
        if step == "backfilled":
            raise BuildInterrupted(step)

    with monkeypatch.context() as m:
        m.setattr(jobs, "_build", lambda *a, **k: build_warehouse(*a, **k, after_step=stop))
        with pytest.raises(BuildInterrupted):
            jobs.build_warehouse(spark, source)
    root = jobs.warehouse_root(spark, source)
    from_raw = jobs.sales_by_month(spark, source)
    best_months = from_raw.collect()
    assert not any(root in f for f in from_raw.inputFiles())
    begun = sinks.list_children(spark, f"{root}/_staging")
    counts = {r["table_name"]: r["row_count"] for r in jobs.resume_warehouse_build(spark, source).collect()}
    # The resumed build is the one that stopped, and it is what readers see.
    assert sinks.list_children(spark, f"{root}/_staging") == begun
    assert spark.table("orders_table").count() == counts["orders_table"]
    # Reports now read the published tables, with the same answer.
    from_star = jobs.sales_by_month(spark, source)
    assert all(root in f for f in from_star.inputFiles()) and from_star.collect() == best_months
    # With half of the orders gone, a resume builds anew and readers see the smaller table.
    half = spark.read.parquet(f"{small}/order_rows.parquet").where("row_label % 2 = 0")
    os.remove(f"{source}/order_rows.parquet")
    half.write.parquet(f"{source}/order_rows.parquet")
    assert not any(root in f for f in jobs.sales_by_month(spark, source).inputFiles())
    again = {r["table_name"]: r["row_count"] for r in jobs.resume_warehouse_build(spark, source).collect()}
    assert again["orders_table"] == half.count() < counts["orders_table"]
    assert Star.read(spark, root).orders.count() == spark.table("orders_table").count() == half.count()
