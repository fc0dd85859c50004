"""Single-value cases of the cleaning expressions, including awkward inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import dates, labels, numbers, rules, text


def evaluate(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i INT, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def weight_of(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, weight STRING")
    out = numbers.with_weight_in_kg(df).orderBy("i")
    return [r["weight"] for r in out.collect()], [r["unit"] for r in out.collect()]


def test_weights_ordinary(spark):
    got, _ = weight_of(spark, ["1.6kg", "590g", "500ml", "16oz", "12 x 100g", "77g .", None])
    assert got == [1.6, 0.59, 0.5, 0.454, 1.2, 0.077, None]


def test_weights_odd(spark):
    got, units = weight_of(spark, ["12x100g", "6 x 330ml", "500 g", "0.125kg", "2-3kg", "3 x 0g", "A1B2C3",
                                   "1,200g", "ABC", "3 x g"])
    assert got == [1200.0, 1980.0, 500.0, 0.12, 6.0, 0.003, 123.0, None, None, None]
    assert units[2] == " g" and units[5] == "g"


def test_phone(spark):
    got = evaluate(spark, ["(030) 123-456", "+44 20 7946 0123", "+44(0)20 7946 0441", None], text.normalize_phone)
    assert got == ["030123456", "02079460123", "00207946001", None]


def test_user_address(spark):
    assert evaluate(spark, ["1/2 Hofstraße\nUlm, BW"], text.normalize_user_address) == ["12 HOFSTRASSE ULM, BW"]


def test_store_address(spark):
    got = evaluate(spark, ["1/2 Mill Rd,\nLeeds", "N/A", "", None], text.normalize_store_address)
    assert got == ["1/2 MILL RD LEEDS", None, "", None]


def test_continent(spark):
    got = evaluate(spark, ["eeEurope", "America Europe", "europe", "America", None],
                   lambda c: text.canonicalize_contains(c, rules.CONTINENTS))
    assert got == ["Europe", "Europe", None, "America", None]


def test_staff(spark):
    got = evaluate(spark, ["J78", "3n9", "3.9", "3.96", "ABC"],
                   lambda c: numbers.truncate_to_long(numbers.parse_rounded(text.remove_ascii_letters(c), 1)))
    assert got == [78, 39, 3, 4, None]


def test_price(spark):
    got = evaluate(spark, ["£9.99", "9.99£", "£1.015", "£1,200.00", "1d", "NaN", "£-2.5", None], numbers.parse_price)
    assert got == [9.99, 9.99, 1.01, None, None, None, -2.5, None]


def test_strict_date(spark):
    got = evaluate(spark, ["2005-09-05", "2005-9-5", "2005/09/05", "5 September 2005", "2005-02-30",
                           "2005-09-05\n", None], dates.parse_ymd)
    assert got == [dt.date(2005, 9, 5), dt.date(2005, 9, 5), None, None, None, None, None]


def test_payment_date_forms(spark):
    got = evaluate(spark, ["2005-09-05", "2005/9/5", "5 september 2005", "2005 SEPTEMBER 05",
                           "September 2005 5", "NULL", "2005-02-30", "Sept 2005 5"], dates.parse_date_forms)
    d = dt.date(2005, 9, 5)
    assert got == [d, d, d, d, d, None, None, None]


def test_clock_time(spark):
    got = evaluate(spark, ["9:5:7", "24:00:00", "NULL", "23:59:59", "12:60:00", "07:08:09 "], dates.parse_clock_time)
    assert got == ["09:05:07", None, None, "23:59:59", None, None]


def test_whole_in_range(spark):
    got = evaluate(spark, ["07", "7.0", "7.5", "13", "x", "-1"], lambda c: numbers.keep_whole_in_range(c, 1, 12))
    assert got == [7, 7, None, None, None, None]
    years = evaluate(spark, ["1979", "1980", "2022", "2023"], lambda c: numbers.keep_whole_in_range(c, 1980, 2022))
    assert years == [None, 1980, 2022, None]


@pytest.mark.parametrize("pattern,values,expected", [
    (rules.STORE_CODE_PATTERN, ["WEB-0000000A", "gb-00000001", "GB-0000001", "GB-00000001\n"],
     ["WEB-0000000A", None, None, None]),
    (rules.PRODUCT_CODE_PATTERN, ["A1-00001a", "A1-0001a", "A1-000011"], ["A1-00001a", None, None]),
    (rules.EAN_PATTERN, ["012345678905", "12345678901"], ["012345678905", None]),
    (rules.UUID_PATTERN, ["f6bb3ba0-39f2-468f-8cf2-bd59bdee6a98", "F6BB3BA0-39F2-468F-8CF2-BD59BDEE6A98"],
     ["f6bb3ba0-39f2-468f-8cf2-bd59bdee6a98", None]),
])
def test_patterns(spark, pattern, values, expected):
    assert evaluate(spark, values, lambda c: text.keep_matching(c, pattern)) == expected


def test_availability(spark):
    removed = evaluate(spark, ["Still_avaliable", "Removed", "Still_available"],
                       lambda c: text.remap_values(text.keep_allowed(c, rules.AVAILABILITY), rules.AVAILABILITY_FIX))
    assert removed == ["Still_available", "Removed", None]
    flags = evaluate(spark, ["Still_available", "Still available", "Removed", "x", None], labels.availability_flag)
    assert flags == [True, True, False, None, None]


def test_weight_class(spark):
    got = evaluate(spark, [2.999, 3.0, 40.0, 40.5, 41.0, 140.0, 140.001, None], labels.weight_class, "double")
    assert got == ["Light", "Mid_Sized", "Mid_Sized", "Truck_Required", "Heavy", "Heavy", "Truck_Required",
                   "Truck_Required"]


def test_sale_instant(spark):
    df = spark.createDataFrame([(2020, 2, 30, "10:00:00"), (2020, 2, 29, "23:59:59"), (None, 1, 1, "00:00:00")],
                               "y INT, m INT, d INT, t STRING")
    got = [r[0] for r in df.select(dates.assemble_timestamp("y", "m", "d", "t")).collect()]
    assert got == [None, dt.datetime(2020, 2, 29, 23, 59, 59), None]


def test_expiry(spark):
    got = evaluate(spark, ["02/24", "13/24", "2/24", None], dates.expiry_month_end)
    assert got == [dt.date(2024, 2, 29), None, None, None]
