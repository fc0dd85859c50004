"""Sales, time, customer and catalog analytics over the star.

Sales reports aggregate the fact to one row per group and product before they look up prices:
``sum(price * quantity) = price * sum(quantity)`` per product, so the product lookup sees one
row per (group, product) instead of one per order row, and the fact is shuffled once, already
combined. Windows only ever run over pre-aggregated rows (days, months or years per key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import labels, rules
from tillroll.functions.dates import clock_hour, expiry_month_end
from tillroll.operators.ordering import previous_in_order, rank_desc_within, running_max_before, top_k
from tillroll.plans.sales import PRICE_TYPE, dated_sales, enrich, rounded_sales, sale_ts
from tillroll.plans.warehouse import Star

# ---------------------------------------------------------------- grouped sales


def grouped_sales(star: Star, facts: DataFrame, keys: Sequence[str],
                  product: Sequence[str] = ()) -> DataFrame:
    """Per group of ``keys``: ``order_rows``, ``units`` and the exact ``sales`` sum.

    ``facts`` must carry ``keys``, ``product_code`` and ``product_quantity``. Rows are first
    combined per (group, product); prices are looked up on the combined rows. ``product`` names
    product columns to add to the keys (they are functions of the product, so grouping by them
    after the lookup is exact).
    """
    keys = list(keys)
    by_product = keys if "product_code" in keys else [*keys, "product_code"]
    per_product = facts.groupBy(*by_product).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_units"))
    prices = star.lookup("dim_products").select("product_code", "product_price", *product)
    priced = per_product.join(prices, on="product_code", how="left")
    line = F.col("product_price").cast(PRICE_TYPE) * F.col("_units")
    return priced.groupBy(*keys, *product).agg(
        F.sum("_rows").alias("order_rows"), F.sum("_units").alias("units"), F.sum(line).alias("sales"))


def sales_by_store(star: Star) -> DataFrame:
    """Order rows, units and sales for every store code the orders name (null included)."""
    g = grouped_sales(star, star.orders, ["store_code"])
    stores = star.lookup("dim_store_details").select("store_code", "store_type", "country_code")
    out = g.join(stores, on="store_code", how="left")
    return out.select("store_code", "store_type", "country_code", "order_rows", "units",
                      rounded_sales(F.col("sales")).alias("total_sales"))


def sales_by_category(star: Star) -> DataFrame:
    """Order rows, units and sales per product category (null included)."""
    g = grouped_sales(star, star.orders, [], product=["category"])
    return g.select("category", "order_rows", "units", rounded_sales(F.col("sales")).alias("total_sales"))


def top_products_by_revenue(star: Star, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest sales, ranked, ties to the smaller product code."""
    facts = star.orders.where(F.col("product_code").isNotNull())
    g = grouped_sales(star, facts, ["product_code"], product=["product_name", "category"])
    g = g.where(F.col("sales").isNotNull()).withColumn("total_sales", rounded_sales(F.col("sales")))
    best = top_k(g, k, F.col("sales").desc(), F.col("product_code").asc())
    rank = F.row_number().over(Window.orderBy(F.col("sales").desc(), F.col("product_code").asc()))
    return best.select(rank.cast("int").alias("rank"), "product_code", "product_name", "category",
                       "total_sales").orderBy("rank")


def country_monthly_sales(star: Star) -> DataFrame:
    """Sales and order rows per store country and calendar month of sale."""
    facts = enrich(star, store=["country_code"], date=["year", "month"])
    g = grouped_sales(star, facts, ["country_code", "year", "month"])
    return g.select("country_code", "year", "month", "order_rows",
                    rounded_sales(F.col("sales")).alias("total_sales"))


def sales_by_time_period(star: Star) -> DataFrame:
    """Order rows, units and sales per time-of-day period of the sale."""
    facts = enrich(star, date=["time_period"])
    g = grouped_sales(star, facts, ["time_period"])
    return g.select("time_period", "order_rows", "units", rounded_sales(F.col("sales")).alias("total_sales"))


def channel_share_by_month(star: Star) -> DataFrame:
    """Per month of sale, order rows through the web channel versus stores."""
    facts = enrich(star, store=["store_type"], date=["year", "month"])
    facts = facts.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    web = labels.sales_channel("store_type") == F.lit(rules.CHANNEL_WEB)
    g = facts.groupBy("year", "month").agg(
        F.count(F.when(web, F.lit(1))).alias("web_rows"),
        F.count(F.when(~web, F.lit(1))).alias("offline_rows"))
    share = (F.col("web_rows") / (F.col("web_rows") + F.col("offline_rows"))).cast("double")
    return g.select("year", "month", "web_rows", "offline_rows", share.alias("web_share"))


def sales_per_staff(star: Star) -> DataFrame:
    """Each staffed store's sales per member of staff."""
    stores = star.lookup("dim_store_details").where(F.col("staff_numbers") > 0) \
        .select("store_code", "store_type", "staff_numbers")
    g = grouped_sales(star, star.orders.where(F.col("store_code").isNotNull()), ["store_code"])
    out = stores.join(g.select("store_code", "sales"), on="store_code", how="left")
    per_staff = F.col("sales").cast("double") / F.col("staff_numbers")
    return out.select("store_code", "store_type", "staff_numbers",
                      rounded_sales(F.col("sales")).alias("total_sales"), per_staff.alias("sales_per_staff"))


def sales_by_card_provider(star: Star) -> DataFrame:
    """Order rows and sales per card provider of the paying card."""
    facts = enrich(star, card=["card_provider"])
    g = grouped_sales(star, facts, ["card_provider"])
    return g.select("card_provider", "order_rows", rounded_sales(F.col("sales")).alias("total_sales"))


def units_by_weight_class(star: Star) -> DataFrame:
    """Units and shipped kilograms per product weight class."""
    per_product = star.orders.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_units"))
    products = star.lookup("dim_products").select("product_code", "weight", "weight_class")
    out = per_product.join(products, on="product_code", how="left")
    return out.groupBy("weight_class").agg(
        F.sum("_rows").alias("order_rows"), F.sum("_units").alias("units"),
        F.sum(F.col("weight") * F.col("_units")).alias("shipped_kg"))


def sales_rollup_country_type_year(star: Star) -> DataFrame:
    """Sales at every rollup level of store country, store type and year of sale.

    Level 0 groups all three keys, level 1 rolls up the year, level 2 the store type as well
    and level 3 is the grand total; the level tells a rolled-up null from a genuine one.
    """
    facts = enrich(star, store=["country_code", "store_type"], date=["year"])
    g = grouped_sales(star, facts, ["country_code", "store_type", "year"])
    r = g.rollup("country_code", "store_type", "year").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.sum("order_rows").alias("order_rows"), F.sum("sales").alias("sales"))
    return r.select("level", "country_code", "store_type", "year", "order_rows",
                    rounded_sales(F.col("sales")).alias("total_sales"))


def sales_pivot_store_type_by_year(star: Star) -> DataFrame:
    """Yearly sales with one column per store type, and one for unknown or other types."""
    facts = enrich(star, store=["store_type"], date=["year"])
    g = grouped_sales(star, facts, ["year", "store_type"])
    names = {"Local": "local_sales", "Super Store": "super_store_sales",
             "Mall Kiosk": "mall_kiosk_sales", "Outlet": "outlet_sales",
             "Web Portal": "web_portal_sales"}
    known = F.col("store_type").isin(list(names))
    cols = [rounded_sales(F.sum(F.when(F.col("store_type") == F.lit(t), F.col("sales")))).alias(n)
            for t, n in names.items()]
    cols.append(rounded_sales(F.sum(F.when(F.col("store_type").isNull() | ~known, F.col("sales"))))
                .alias("other_sales"))
    return g.groupBy("year").agg(*cols)


def sales_by_locality(star: Star) -> DataFrame:
    """Store counts and sales per country and locality of the store dimension, stubs included."""
    stores = star.dim("dim_store_details").select("store_code", "country_code", "locality")
    g = grouped_sales(star, star.orders.where(F.col("store_code").isNotNull()), ["store_code"])
    per_store = stores.join(g.select("store_code", "sales"), on="store_code", how="left")
    out = per_store.groupBy("country_code", "locality").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("sales").alias("sales"))
    return out.select("country_code", "locality", "stores", rounded_sales(F.col("sales")).alias("total_sales"))


def average_quantity_by_store_type(star: Star) -> DataFrame:
    """Order rows and mean units per order row, per store type of the row's store."""
    facts = enrich(star, store=["store_type"])
    return facts.groupBy("store_type").agg(F.count(F.lit(1)).alias("order_rows"),
                                           F.avg("product_quantity").cast("double").alias("avg_quantity"))


def store_rank_within_country(star: Star) -> DataFrame:
    """Stores of each country ranked by sales; stores without sales share the last rank."""
    stores = star.lookup("dim_store_details").where(F.col("country_code").isNotNull()) \
        .select("country_code", "store_code", "store_type")
    g = grouped_sales(star, star.orders.where(F.col("store_code").isNotNull()), ["store_code"])
    out = stores.join(g.select("store_code", "sales"), on="store_code", how="left")
    ranked = rank_desc_within(out, "country_code", "sales", "rank_in_country")
    return ranked.select("country_code", "store_code", "store_type",
                         rounded_sales(F.col("sales")).alias("total_sales"), "rank_in_country")


def top_product_per_category(star: Star) -> DataFrame:
    """The best-selling product of each category, ties to the smallest product code."""
    g = grouped_sales(star, star.orders.where(F.col("product_code").isNotNull()), ["product_code"],
                      product=["category", "product_name"])
    g = g.where(F.col("category").isNotNull() & F.col("sales").isNotNull())
    best = g.groupBy("category").agg(
        F.min(F.struct((-F.col("sales")).alias("neg"), "product_code", "product_name")).alias("b"))
    return best.select("category", F.col("b.product_code").alias("product_code"),
                       F.col("b.product_name").alias("product_name"),
                       rounded_sales(-F.col("b.neg")).alias("total_sales"))


def user_lifetime_sales(star: Star) -> DataFrame:
    """Each buying user's order rows, units and sales over all time."""
    g = grouped_sales(star, star.orders.where(F.col("user_uuid").isNotNull()), ["user_uuid"])
    return g.select("user_uuid", "order_rows", "units", rounded_sales(F.col("sales")).alias("total_sales"))


# ---------------------------------------------------------------- time


def sale_timestamps(star: Star) -> DataFrame:
    """Every row of the published date dimension with its zone-free sale instant."""
    return star.dim("dim_date_times").select("date_uuid", sale_ts().alias("sale_ts"))


def sale_gaps(star: Star) -> DataFrame:
    """Every recorded sale instant with the previous instant in time order and the gap."""
    ts = star.lookup("dim_date_times").select("date_uuid", sale_ts().alias("sale_ts")) \
        .where(F.col("sale_ts").isNotNull())
    out = previous_in_order(ts, "sale_ts", "date_uuid")
    gap = F.timestamp_diff("SECOND", F.col("previous_ts"), F.col("sale_ts"))
    return out.select("date_uuid", "sale_ts", "previous_ts", gap.alias("gap_seconds"))


def daily_sales(star: Star) -> DataFrame:
    """Order rows, units and sales per calendar day of sale."""
    g = grouped_sales(star, dated_sales(star, product=()), ["sale_date"])
    return g.select("sale_date", "order_rows", "units", rounded_sales(F.col("sales")).alias("total_sales"))


def rolling_28_day_store_sales(star: Star, days: int = 28) -> DataFrame:
    """Each store's sales over the ``days`` calendar days ending on each day it sold something."""
    g = grouped_sales(star, dated_sales(star, product=()), ["store_code", "sale_date"])
    day_no = F.datediff(F.col("sale_date"), F.lit("1970-01-01").cast("date"))
    g = g.withColumn("_day", day_no)
    window = Window.partitionBy("store_code").orderBy("_day").rangeBetween(-(days - 1), 0)
    return g.select("store_code", "sale_date", rounded_sales(F.sum("sales").over(window)).alias("sales_28d"))


def monthly_sales(star: Star) -> DataFrame:
    """Exact sales per (year, month) of sale date, one row per month with a fact row."""
    facts = dated_sales(star, product=()).withColumns(
        {"_y": F.year("sale_date"), "_m": F.month("sale_date")})
    g = grouped_sales(star, facts, ["_y", "_m"])
    return g.select(F.col("_y").alias("year"), F.col("_m").alias("month"), "sales")


def _compare_months(star: Star, shift_months: int, prev_name: str) -> DataFrame:
    m = monthly_sales(star).withColumns({"_idx": F.col("year") * 12 + F.col("month") - 1,
                                         "total_sales": rounded_sales(F.col("sales"))})
    prev = m.select((F.col("_idx") + shift_months).alias("_idx"), F.col("total_sales").alias(prev_name))
    out = m.join(prev, on="_idx", how="left")
    growth = F.when(F.col(prev_name) != 0, (F.col("total_sales") - F.col(prev_name)) / F.col(prev_name))
    return out.select("year", "month", "total_sales", prev_name, growth.alias("growth"))


def month_over_month_growth(star: Star) -> DataFrame:
    """Each month's sales against the calendar month before it."""
    return _compare_months(star, 1, "previous_sales")


def year_over_year_growth(star: Star) -> DataFrame:
    """Each month's sales against the same month one year earlier."""
    return _compare_months(star, 12, "last_year_sales")


def cumulative_sales_by_year(star: Star) -> DataFrame:
    """Running year-to-date sales at the end of each month with sales."""
    m = monthly_sales(star)
    ytd = F.sum("sales").over(Window.partitionBy("year").orderBy("month")
                              .rowsBetween(Window.unboundedPreceding, 0))
    return m.select("year", "month", rounded_sales(F.col("sales")).alias("month_sales"),
                    rounded_sales(ytd).alias("ytd_sales"))


def hourly_sales_profile(star: Star) -> DataFrame:
    """Order rows and sales per hour of the day of the sale time."""
    facts = enrich(star, date=["timestamp"]).withColumn("hour", clock_hour("timestamp")) \
        .where(F.col("hour").isNotNull())
    g = grouped_sales(star, facts, ["hour"])
    return g.select("hour", "order_rows", rounded_sales(F.col("sales")).alias("total_sales"))


def weekday_sales(star: Star) -> DataFrame:
    """Order rows and sales per ISO day of the week (1 is Monday)."""
    facts = dated_sales(star, product=()).withColumn("weekday", (F.weekday("sale_date") + 1).cast("int"))
    g = grouped_sales(star, facts, ["weekday"])
    return g.select("weekday", "order_rows", rounded_sales(F.col("sales")).alias("total_sales"))


def late_sale_records(date_times: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """Sale-time records whose instant lies more than the threshold before an earlier record's.

    ``date_times`` is the cleaned date-time table, whose ``index`` is source order.
    """
    ts = date_times.select("index", "date_uuid", sale_ts().alias("sale_ts")).where(F.col("sale_ts").isNotNull())
    out = running_max_before(ts, "index", "sale_ts", "earlier_max")
    lateness = F.timestamp_diff("SECOND", F.col("sale_ts"), F.col("earlier_max"))
    return out.where(lateness > threshold_seconds).select("index", "date_uuid", "sale_ts",
                                                          lateness.alias("lateness_seconds"))


def expired_cards_used(star: Star) -> DataFrame:
    """Order rows paid with a card whose expiry month had ended before the sale date."""
    facts = dated_sales(star, product=())
    cards = star.lookup("dim_card_details").select("card_number", "expiry_date")
    facts = facts.join(cards, on="card_number", how="inner")
    return facts.where(F.col("sale_date") > expiry_month_end("expiry_date")) \
        .select("level_0", "card_number", "expiry_date", "sale_date")


# ---------------------------------------------------------------- customers


def _dated_users(star: Star) -> DataFrame:
    return dated_sales(star, product=()).where(F.col("user_uuid").isNotNull())


def first_and_last_purchase_per_user(star: Star) -> DataFrame:
    """Each buying user's first and last sale instants and number of active days."""
    per_day = _dated_users(star).groupBy("user_uuid", "sale_date").agg(
        F.min("sale_ts").alias("_first"), F.max("sale_ts").alias("_last"))
    return per_day.groupBy("user_uuid").agg(
        F.min("_first").alias("first_sale_ts"), F.max("_last").alias("last_sale_ts"),
        F.count(F.lit(1)).alias("active_days"))


def user_purchase_gaps(star: Star) -> DataFrame:
    """Each repeat buyer's mean time between consecutive purchases, in seconds.

    Consecutive gaps telescope, so the mean is (last - first) / (purchases - 1); no per-user
    ordering is needed.
    """
    g = _dated_users(star).groupBy("user_uuid").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("sale_ts").alias("_first"), F.max("sale_ts").alias("_last"))
    mean = F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")) / (F.col("purchases") - 1)
    return g.where(F.col("purchases") >= 2).select("user_uuid", "purchases", mean.cast("double").alias("mean_gap_seconds"))


def cohort_retention(star: Star) -> DataFrame:
    """Users of each first-purchase month who buy again in each later month."""
    months = _dated_users(star).select("user_uuid", F.trunc("sale_date", "month").alias("_month")).distinct()
    cohorts = months.groupBy("user_uuid").agg(F.min("_month").alias("cohort_month"))
    joined = months.join(cohorts, on="user_uuid", how="inner")
    since = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    active = joined.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, on="cohort_month", how="inner") \
        .select("cohort_month", "months_since", "active_users", "cohort_users")


def users_by_join_month(users: DataFrame) -> DataFrame:
    """New users per calendar month of joining."""
    return users.groupBy(F.year("join_date").alias("year"), F.month("join_date").alias("month")) \
        .agg(F.count(F.lit(1)).alias("new_users"))


def users_by_country(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users and buying users per user country code."""
    buyers = orders.where(F.col("user_uuid").isNotNull()).select("user_uuid").distinct() \
        .withColumn("_buys", F.lit(1))
    joined = users.select("country_code", "user_uuid").join(buyers, on="user_uuid", how="left")
    return joined.groupBy("country_code").agg(F.count(F.lit(1)).alias("users"),
                                              F.count("_buys").alias("buyers"))


def inactive_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned users who never appear in any order (null user ids included)."""
    buyers = orders.select("user_uuid").where(F.col("user_uuid").isNotNull()).distinct()
    return users.join(buyers, on="user_uuid", how="left_anti") \
        .select("index", "user_uuid", "country_code", "join_date")


def unused_cards(cards: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct cleaned card records whose card number no order uses."""
    used = orders.select("card_number").where(F.col("card_number").isNotNull()).distinct()
    return cards.distinct().join(used, on="card_number", how="left_anti") \
        .select("card_number", "expiry_date", "card_provider", "date_payment_confirmed")


def duplicate_user_emails(legacy_users: DataFrame) -> DataFrame:
    """E-mail addresses on several raw user rows, with the row cleaning keeps."""
    g = legacy_users.where(F.col("email_address").isNotNull()).groupBy("email_address").agg(
        F.count(F.lit(1)).alias("rows"), F.min("index").alias("kept_index"),
        F.count_distinct("user_uuid").alias("distinct_uuids"))
    return g.where(F.col("rows") >= 2)


# ---------------------------------------------------------------- catalog and stores


def category_price_stats(products: DataFrame) -> DataFrame:
    """Product counts and price range per category of the conformed products."""
    p = F.col("product_price")
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.count(p).alias("priced"),
        F.min(p).alias("min_price"), F.max(p).alias("max_price"), F.avg(p).cast("double").alias("avg_price"),
        F.count(F.when(F.col("still_available"), F.lit(1))).alias("available"))


def removed_products_still_sold(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Conformed products marked removed whose code still appears in orders."""
    removed = products.where(F.col("still_available") == F.lit(False)) \
        .select("index", "product_code", "product_name")
    sold = orders.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum("product_quantity").alias("units"))
    return removed.join(sold, on="product_code", how="inner") \
        .select("index", "product_code", "product_name", "order_rows", "units")


def conflicting_product_codes(products: DataFrame) -> DataFrame:
    """Product codes carried by several cleaned rows, with their distinct prices and indexes."""
    g = products.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("product_price")).alias("prices"),
        F.array_sort(F.collect_list("index")).alias("indexes"))
    return g.where(F.col("rows") >= 2)


def store_openings_by_year(stores: DataFrame) -> DataFrame:
    """Store openings and staff per opening year and store type."""
    return stores.groupBy(F.year("opening_date").alias("year"), "store_type").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("staff_numbers").alias("staff"))


def stores_without_sales(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned stores whose code no order names."""
    used = orders.select("store_code").where(F.col("store_code").isNotNull()).distinct()
    return stores.join(used, on="store_code", how="left_anti") \
        .select("index", "store_code", "store_type", "country_code", "opening_date")
