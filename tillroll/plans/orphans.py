"""Tells where the dimension rows were lost that order keys name in vain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import ForeignKey, fact_key_counts, key_counts
from tillroll.operators.rows import union_by_name
from tillroll.plans.cleaning import Cleaned
from tillroll.plans.quality import key_columns
from tillroll.plans.warehouse import FOREIGN_KEYS


def _source_keys(cleaned: Cleaned) -> dict[str, tuple[str, DataFrame]]:
    """Dimension -> its source's name, and every source row's ``ordinal``, ``line_no`` and ``source_key``."""
    raw, none = cleaned.raw, F.lit(None).cast("int")

    def rows(df: DataFrame, ordinal: str, key: str, line: Column = none) -> DataFrame:
        return df.select(F.col(ordinal).alias("ordinal"), line.cast("int").alias("line_no"), F.col(key).alias("source_key")) \
            .where("source_key IS NOT NULL")

    return {
        "dim_users": ("legacy_users", rows(raw.legacy_users, "index", "user_uuid")),
        "dim_card_details": ("card_pages", rows(cleaned.card_rows, "page_id", "card_number", F.col("line_no"))),
        "dim_store_details": ("store_responses", rows(cleaned.landed_stores, "index", "store_code")),
        "dim_products": ("product_sheet", rows(raw.product_sheet, "row_label", "product_code")),
        "dim_date_times": ("order_times", rows(raw.order_times, "row_label", "date_uuid")),
    }


def plain_spelling(key: Column) -> Column:
    """Lower case, without white space at both ends, then without leading question marks."""
    return F.regexp_replace(F.regexp_replace(F.lower(key), r"(?U)^\s+|\s+\z", ""), r"^\?+", "")


def _explained(fk: ForeignKey, orders: DataFrame, dim: DataFrame, source: DataFrame, rejected: DataFrame) -> DataFrame:
    key = F.col(fk.fact_column)
    known = key_counts(dim, fk.dimension_key).withColumnRenamed(fk.dimension_key, fk.fact_column)
    orphans = fact_key_counts(orders, fk.fact_column).join(known, fk.fact_column, "left") \
        .where("rows IS NULL OR rows > 1") \
        .select(key.alias("key_value"), "fact_rows", F.col("rows").isNotNull().alias("ambiguous"), plain_spelling(key).alias("plain"))
    # Of the source only rows are looked up whose key some orphan has, in this spelling or another.
    exact = source.join(orphans.select(F.col("key_value").alias("source_key")), "source_key", "left_semi")
    same_row = (exact["ordinal"] == rejected["ordinal"]) & exact["line_no"].eqNullSafe(rejected["line_no"])
    lost = exact.join(rejected, same_row).groupBy(F.col("source_key").alias("key_value")) \
        .agg(F.array_sort(F.collect_set("reason")).alias("why"))
    spelt = source.groupBy(plain_spelling(F.col("source_key")).alias("plain")).agg(F.min("source_key").alias("other"))
    cause = F.when(F.col("ambiguous"), "ambiguous").when(F.col("why").isNotNull(), "rejected") \
        .when(F.col("other").isNotNull(), "misspelt").otherwise("missing")
    return orphans.join(lost, "key_value", "left").join(spelt, "plain", "left").withColumn("cause", cause).select(
        F.lit(fk.fact_column).alias("fact_column"), "key_value", "fact_rows", "cause",
        F.when(F.col("cause") == "rejected", F.col("why")).otherwise(F.array().cast("array<string>")).alias("reasons"),
        F.when(F.col("cause") == "misspelt", F.col("other")).alias("source_key"))


def explain_orphan_keys(cleaned: Cleaned, rejected: DataFrame) -> DataFrame:
    """One row per order key that gets a stub: how many order rows carry it and why its real row isn't there.

    ``rejected`` lists the source rows that cleaning left out. The first cause that holds counts:
    ``ambiguous`` (several cleaned rows have the key), ``rejected`` (cleaning left its rows out, for
    ``reasons``), ``misspelt`` (the source writes it as ``source_key``), ``missing``.
    """
    dims, sources = key_columns(cleaned), _source_keys(cleaned)
    return union_by_name(*[
        _explained(fk, cleaned.orders, dims[fk.dimension], sources[fk.dimension][1],
                   rejected.where(F.col("source") == sources[fk.dimension][0])) for fk in FOREIGN_KEYS])
