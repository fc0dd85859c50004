"""Keeps every version of a product across deliveries of the product sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import rows_with_bad_key

KEY = "product_code"
PERIOD = ("from_delivery", "to_delivery")


def first_history(products: DataFrame, delivery: int) -> DataFrame:
    """The history after the first delivery: one current version per product whose code is unambiguous."""
    empty = products.drop("index").limit(0).select(KEY, F.lit(0).alias(PERIOD[0]), F.lit(0).alias(PERIOD[1]), *_values(products))
    return with_delivery(empty, products, delivery)


def _values(products: DataFrame) -> list[str]:
    return [c for c in products.columns if c not in ("index", KEY, *PERIOD)]


def ambiguous_products(products: DataFrame) -> DataFrame:
    """Rows whose code several rows of the delivery carry; they belong in quarantine."""
    return rows_with_bad_key(products, KEY)


def with_delivery(history: DataFrame, products: DataFrame, delivery: int) -> DataFrame:
    """``history`` after one more delivery of conformed ``products``.

    A changed or new product starts a version, a changed or missing one ends its current version.
    Nulls compare equal, and the order of rows doesn't matter. Codes on several rows are ambiguous and
    leave their history as it was. Applying the latest delivery again changes nothing.
    """
    values = _values(products)
    arrived = products.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.any_value(F.struct(*values)).alias("new"))
    known = history.select(KEY, *PERIOD, F.struct(*values).alias("old"))
    current = known.where(F.col(PERIOD[1]).isNull()).join(arrived, KEY, "full")
    same = (F.col("rows") > 1) | F.coalesce(F.col("old") == F.col("new"), F.lit(False))
    ended = F.struct(F.col(PERIOD[0]), F.when(F.coalesce(same, F.lit(False)), F.lit(None)).otherwise(F.lit(delivery)).cast("int").alias(PERIOD[1]),
                     F.col("old").alias("values"))
    started = F.struct(F.lit(delivery).alias(PERIOD[0]), F.lit(None).cast("int").alias(PERIOD[1]), F.col("new").alias("values"))
    # Up to two versions come out of a product: the one it had and the one that starts.
    versions = F.array_compact(F.array(F.when(F.col(PERIOD[0]).isNotNull(), ended),
                                       F.when((F.col("rows") == 1) & ~same, started)))
    moved = current.select(KEY, F.explode(versions).alias("version"))
    return known.where(F.col(PERIOD[1]).isNotNull()).select(KEY, *PERIOD, "old.*") \
        .unionByName(moved.select(KEY, "version.from_delivery", "version.to_delivery", "version.values.*"))
