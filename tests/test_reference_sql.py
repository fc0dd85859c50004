"""Every job with reference SQL returns the same rows as DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from compare import differences, duckdb_rows
from tillroll.plans import jobs
from tillroll.plans.oracle import ORACLE_SQL


# The nine business questions and the cleaned tables, also checked on the smallest clean set.
CORE = ("clean_users", "clean_cards", "clean_stores", "clean_products", "clean_date_times", "clean_orders",
        "stores_by_country", "top_localities", "sales_by_month", "sales_by_channel", "sales_by_store_type",
        "top_year_months", "staff_by_country", "country_store_type_sales", "sale_velocity")


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    check(spark, os.path.join(data_root, "odd"), name)


@pytest.mark.parametrize("name", CORE)
def test_matches_reference_sql_on_small_set(spark, small, name):
    check(spark, small, name)


def check(spark, source, name):
    cols, expected = duckdb_rows(source, ORACLE_SQL[name])
    df = getattr(jobs, name)(spark, source)
    assert df.columns == cols
    assert differences([tuple(r) for r in df.collect()], expected) == []
