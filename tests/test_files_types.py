"""CSV, JSON and database readers round-trip the raw tables; warehouse types cast or refuse."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from compare import differences
from tillroll.plans.typed import canonical_uuid, conform_table, type_violations
from tillroll.plans.warehouse import STAR_TABLES, Star
from tillroll.sources import sinks
from tillroll.sources.files import read_csv_table, read_json_table
from tillroll.sources.raw import read_database_table, read_parquet_table
from tillroll.sources.schemas import LEGACY_USERS, ORDER_TIMES, PRODUCT_SHEET


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_product_sheet_csv_round_trip(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    table = pq.read_table(f"{source}/product_sheet.parquet").to_pandas()
    path = os.path.join(scratch, "products.csv")
    header = [""] + list(table.columns[1:])  # the first header cell is blank, as the sheet has it
    table.to_csv(path, index=False, header=header)
    got = read_csv_table(spark, path, PRODUCT_SHEET)
    expected = read_parquet_table(spark, source, "product_sheet")
    assert got.columns == expected.columns
    assert differences(rows_of(got), rows_of(expected)) == []


@pytest.mark.parametrize("layout", ["lines", "records", "columns"])
def test_sale_times_json_round_trip(spark, small, scratch, layout):
    records = pq.read_table(f"{small}/order_times.parquet").to_pylist()
    path = os.path.join(scratch, f"times-{layout}.json")
    with open(path, "w") as f:
        if layout == "lines":
            f.write("\n".join(json.dumps(r) for r in records))
        elif layout == "records":
            json.dump(records, f)
        else:
            cols = [c for c in records[0] if c != "row_label"]
            json.dump({c: {str(r["row_label"]): r[c] for r in records} for c in cols}, f)
    got = read_json_table(spark, path, ORDER_TIMES, layout=layout)
    expected = read_parquet_table(spark, small, "order_times")
    assert differences(rows_of(got.select(*expected.columns)), rows_of(expected)) == []


def test_database_table_in_parallel_ranges(spark, small):
    # An in-process, in-memory database: nothing listens on a port.
    url = "jdbc:derby:memory:tillroll_users;create=true"
    users = read_parquet_table(spark, small, "legacy_users")
    sinks.replace_jdbc_table(users, url, "legacy_users")
    got = read_database_table(spark, url, "legacy_users", '"index"', 4, bounds=(0, 200))
    assert got.rdd.getNumPartitions() == 4
    assert got.columns == [f.name for f in LEGACY_USERS.fields]
    assert differences(rows_of(got), rows_of(users)) == []


def test_canonical_uuid(spark):
    vals = ["F6BB3BA0-39F2-468F-8CF2-BD59BDEE6A98", "{f6bb3ba039f2468f8cf2bd59bdee6a98}",
            "f6bb3ba0-39f2468f-8cf2-bd59bdee6a98", "not-a-uuid", None]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    got = [r[0] for r in df.select(canonical_uuid(df.v)).collect()]
    u = "f6bb3ba0-39f2-468f-8cf2-bd59bdee6a98"
    assert got == [u, u, None, None, None]


def test_published_star_takes_warehouse_types(spark, small):
    star = Star.from_sources(spark, small)
    for name in STAR_TABLES:
        typed = conform_table(star.table(name), name)
        assert typed.count() == star.table(name).count()
    stores = conform_table(star.dim("dim_store_details"), "dim_store_details")
    assert dict(stores.dtypes)["staff_numbers"] == "smallint"


def test_strict_conform_refuses_bad_values(spark):
    df = spark.createDataFrame([(0, "x", 40000)], "level_0 BIGINT, user_uuid STRING, product_quantity BIGINT")
    bad = sorted((r["column_name"], r["value"]) for r in type_violations(df, "orders_table", "level_0").collect())
    assert bad == [("product_quantity", "40000"), ("user_uuid", "x")]
    with pytest.raises(Exception):
        conform_table(df, "orders_table").collect()
    lenient = conform_table(df, "orders_table", strict=False).first()
    assert lenient["user_uuid"] is None and lenient["product_quantity"] is None
