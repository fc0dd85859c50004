"""Shared building blocks of the sales reports: lookups into the star and exact sales sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import assemble_timestamp
from tillroll.plans.warehouse import Star

# Prices carry two decimals, so sales are summed exactly as decimals; a float sum would depend
# on the order in which partitions are combined.
PRICE_TYPE = "decimal(18,2)"


def line_sales(price: str = "product_price", quantity: str = "product_quantity") -> Column:
    """Exact price times quantity of one order row; null when either is null."""
    return F.col(price).cast(PRICE_TYPE) * F.col(quantity)


def exact_sales(price: str = "product_price", quantity: str = "product_quantity") -> Column:
    """Exact sum of price times quantity over rows where both are known; null when none are."""
    return F.sum(line_sales(price, quantity))


def rounded_sales(exact: Column) -> Column:
    """An exact sales sum rounded half away from zero to 2 places, as a double."""
    return F.round(exact, 2).cast("double")


def total_sales(price: str = "product_price", quantity: str = "product_quantity") -> Column:
    """Sales of a group: exact sum, rounded half away from zero to 2 places."""
    return rounded_sales(exact_sales(price, quantity))


def enrich(star: Star, date: Sequence[str] = (), product: Sequence[str] = (),
           store: Sequence[str] = (), card: Sequence[str] = (), user: Sequence[str] = (),
           orders: DataFrame | None = None) -> DataFrame:
    """Fact rows with the named columns of their dimension rows; missing rows give nulls.

    Dimension keys are unique, so every lookup keeps the fact's row count. Join strategies are
    left to adaptive execution: small dimensions are broadcast once measured, large ones are
    sort-merge joined with skewed keys split.
    """
    df = orders if orders is not None else star.orders
    for dim, key, cols in (("dim_date_times", "date_uuid", date),
                           ("dim_products", "product_code", product),
                           ("dim_store_details", "store_code", store),
                           ("dim_card_details", "card_number", card),
                           ("dim_users", "user_uuid", user)):
        if cols:
            df = df.join(star.lookup(dim).select(key, *cols), on=key, how="left")
    return df


def sale_ts() -> Column:
    """Zone-free sale instant of a date row; null when its parts do not form a real instant."""
    return assemble_timestamp("year", "month", "day", "timestamp")


def dated_sales(star: Star, product: Sequence[str] = ("product_price",), store: Sequence[str] = (),
                extra_date: Sequence[str] = ()) -> DataFrame:
    """Fact rows with ``sale_ts`` and ``sale_date``; rows without a real instant are left out."""
    cols = ["year", "month", "day", "timestamp", *[c for c in extra_date
                                                   if c not in ("year", "month", "day", "timestamp")]]
    df = enrich(star, date=cols, product=product, store=store)
    df = df.withColumn("sale_ts", sale_ts()).where(F.col("sale_ts").isNotNull())
    return df.withColumn("sale_date", F.col("sale_ts").cast("date"))
