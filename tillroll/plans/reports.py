"""The nine business questions, answered from the published star.

Each report is a function of a :class:`Star`; limits and the country are parameters. Rankings
put null totals first (a null sales total ranks above every number) and break ties by the
grouping keys, ascending with nulls last, so top-k cuts are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import labels
from tillroll.operators.ordering import top_k
from tillroll.plans.sales import enrich, sale_ts, total_sales
from tillroll.plans.warehouse import Star


def stores_by_country(star: Star) -> DataFrame:
    """Stores per country code, largest first; the null-country group counts 0."""
    stores = star.dim("dim_store_details")
    out = stores.groupBy("country_code").agg(F.count("country_code").alias("total_no_stores"))
    return out.select(F.col("country_code").alias("country"), "total_no_stores") \
        .orderBy(F.col("total_no_stores").desc(), F.col("country").asc_nulls_last())


def top_localities(star: Star, k: int = 7) -> DataFrame:
    """The ``k`` localities with the most stores; stubs count under the null locality."""
    stores = star.dim("dim_store_details")
    out = stores.groupBy("locality").agg(F.count("store_code").alias("total_no_stores"))
    return top_k(out, k, F.col("total_no_stores").desc(), F.col("locality").asc_nulls_last())


def sales_by_month(star: Star, k: int = 6) -> DataFrame:
    """The ``k`` calendar months with the highest sales, all years pooled."""
    facts = enrich(star, date=["month"], product=["product_price"])
    out = facts.groupBy("month").agg(total_sales().alias("total_sales"))
    return top_k(out.select("total_sales", "month"), k,
                 F.col("total_sales").desc_nulls_first(), F.col("month").asc_nulls_last())


def sales_by_channel(star: Star) -> DataFrame:
    """Order rows and units through the web channel versus physical stores."""
    facts = enrich(star, store=["store_type"])
    out = facts.groupBy(labels.sales_channel("store_type").alias("location")).agg(
        F.count(F.lit(1)).alias("number_of_sales"),
        F.sum("product_quantity").alias("product_quantity_count"))
    return out.select("number_of_sales", "product_quantity_count", "location")


def _share_of_rows(n: str, total: str) -> F.Column:
    """100 * n / total rounded half up to 2 places, computed exactly in integers."""
    return (F.expr(f"(20000 * {n} + {total}) div (2 * {total})") / F.lit(100.0)).cast("double")


def sales_by_store_type(star: Star) -> DataFrame:
    """Sales per store type and each type's share of all order rows (not of sales)."""
    facts = enrich(star, store=["store_type"], product=["product_price"])
    groups = facts.groupBy("store_type").agg(total_sales().alias("total_sales"),
                                            F.count(F.lit(1)).alias("_rows"))
    # One row per store type, so the unpartitioned window runs over a handful of rows.
    groups = groups.withColumn("_all", F.sum("_rows").over(Window.partitionBy()))
    out = groups.select("store_type", "total_sales",
                        _share_of_rows("_rows", "_all").alias("percentage_total"))
    return out.orderBy(F.col("total_sales").desc_nulls_first(), F.col("store_type").asc_nulls_last())


def top_year_months(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` year-and-month pairs with the highest sales across all years."""
    facts = enrich(star, date=["year", "month"], product=["product_price"])
    out = facts.groupBy("year", "month").agg(total_sales().alias("total_sales"))
    return top_k(out.select("total_sales", "year", "month"), k,
                 F.col("total_sales").desc_nulls_first(), F.col("year").asc_nulls_last(),
                 F.col("month").asc_nulls_last())


def staff_by_country(star: Star) -> DataFrame:
    """Staff per stored country code; every code but DE and US is then labelled GB.

    Grouping happens on the stored code, so null-country staff form a second GB row.
    """
    stores = star.dim("dim_store_details")
    out = stores.groupBy("country_code").agg(F.sum("staff_numbers").alias("total_staff_numbers"))
    out = out.select("total_staff_numbers", labels.label_country("country_code").alias("label"),
                     F.col("country_code").alias("_stored"))
    return out.orderBy(F.col("total_staff_numbers").desc_nulls_first(), F.col("label"),
                       F.col("_stored").asc_nulls_last()) \
        .select("total_staff_numbers", F.col("label").alias("country_code"))


def country_store_type_sales(star: Star, country: str = "DE") -> DataFrame:
    """Sales per store type for the stores of one country, smallest first."""
    stores = star.lookup("dim_store_details").where(F.col("country_code") == F.lit(country)) \
        .select("store_code", "store_type")
    facts = star.orders.join(stores, on="store_code", how="inner")
    facts = enrich(star, product=["product_price"], orders=facts)
    out = facts.groupBy("store_type").agg(total_sales().alias("total_sales"))
    return out.select("total_sales", "store_type", F.lit(country).alias("country_code")) \
        .orderBy(F.col("total_sales").asc_nulls_last(), F.col("store_type").asc_nulls_last())


def sale_velocity(star: Star) -> DataFrame:
    """Per year, the mean time in seconds between consecutive recorded sales, slowest first.

    Sales are ordered globally, but each year's instants lie inside that year, so a year's gaps
    telescope: their sum is the year's last instant minus the last instant of the previous year
    present (or minus its own first instant for the earliest year). Only one row per year is
    ever ordered, never the sales themselves. Stub rows have no instant, so the lookup form of
    the dimension, without stubs, gives the same answer.
    """
    dates = star.lookup("dim_date_times").select("year", sale_ts().alias("ts")).where(F.col("ts").isNotNull())
    years = dates.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"),
                                      F.max("ts").alias("last"))
    previous_last = F.lag("last").over(Window.orderBy("year"))
    years = years.withColumn("prev_last", previous_last)
    span = F.when(F.col("prev_last").isNull(), F.timestamp_diff("SECOND", F.col("first"), F.col("last"))) \
        .otherwise(F.timestamp_diff("SECOND", F.col("prev_last"), F.col("last")))
    gaps = F.when(F.col("prev_last").isNull(), F.col("n") - 1).otherwise(F.col("n"))
    out = years.select("year", F.when(gaps > 0, span / gaps).cast("double").alias("actual_time_taken"))
    return out.orderBy(F.col("actual_time_taken").desc_nulls_first(), F.col("year"))
