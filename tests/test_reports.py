"""The nine business questions on a small star, made up for the test, with answers worked out by hand."""

from __future__ import annotations

import pytest

from tillroll.plans import jobs, reports
from tillroll.plans.warehouse import Star

# Five stores; the last is a stub, as is the last product.
STORES = [("WEB-1", None, "GB", "Web Portal", 325), ("DE-1", "Berlin", "DE", "Local", 10),
          ("DE-2", "Berlin", "DE", "Super Store", 20), ("US-1", "Boston", "US", "Local", 5), ("XX-1", None, None, None, None)]
PRODUCTS = [("P1", 2.5), ("P2", 10.0), ("P3", None)]
DATES = [("D1", 2020, 1, 1, "10:00:00"), ("D2", 2020, 1, 1, "10:00:30"), ("D3", 2020, 1, 1, "10:02:00"),
         ("D4", 2021, 3, 1, "00:00:00"), ("D5", 2021, 3, 1, "00:00:10")]
ORDERS = [("D1", "WEB-1", "P1", 2), ("D2", "DE-1", "P2", 1), ("D3", "DE-2", "P2", 3), ("D4", "DE-1", "P1", 4),
          ("D4", "US-1", "P2", 2), ("D5", "XX-1", "P3", 7), (None, "WEB-1", "P1", 1), ("D1", "WEB-1", "P1", 1)]

ANSWERS = {
    "stores_by_country": [("DE", 2), ("GB", 1), ("US", 1), (None, 0)],
    "top_localities": [("Berlin", 2), (None, 2), ("Boston", 1)],
    "sales_by_month": [(47.5, 1), (30.0, 3), (2.5, None)],
    "sales_by_channel": [(4, 10, "Offline"), (4, 11, "Web")],
    "sales_by_store_type": [(None, None, 12.5), ("Local", 40.0, 37.5), ("Super Store", 30.0, 12.5), ("Web Portal", 10.0, 37.5)],
    "top_year_months": [(47.5, 2020, 1), (30.0, 2021, 3), (2.5, None, None)],
    "staff_by_country": [(None, "GB"), (325, "GB"), (30, "DE"), (5, "US")],
    "country_store_type_sales": [(20.0, "Local", "DE"), (30.0, "Super Store", "DE")],
    # 425 days less 10:02:00 from the last sale of 2020, then ten seconds, over two gaps.
    "sale_velocity": [(2021, 18341945.0), (2020, 60.0)],
}


@pytest.fixture(scope="module")
def star(spark) -> Star:
    stores = spark.createDataFrame(STORES, "store_code string, locality string, country_code string, store_type string, staff_numbers int")
    dims = {"dim_store_details": stores, "dim_products": spark.createDataFrame(PRODUCTS, "product_code string, product_price double"),
            "dim_date_times": spark.createDataFrame(DATES, "date_uuid string, year int, month int, day int, timestamp string")}
    orders = spark.createDataFrame(ORDERS, "date_uuid string, store_code string, product_code string, product_quantity long")
    return Star(orders, {name: lambda df=df: df for name, df in dims.items()})


@pytest.mark.parametrize("name", ANSWERS)
def test_report(star, name):
    found = [tuple(r) for r in getattr(reports, name)(star).collect()]
    # Channels come in no order.
    assert (sorted(found) if name == "sales_by_channel" else found) == ANSWERS[name]


def test_earlier_result_outlives_a_second_run(spark, small):
    first = jobs.clean_stores(spark, small)
    second = jobs.clean_stores(spark, small)
    assert sorted(first.collect()) == sorted(second.collect())
