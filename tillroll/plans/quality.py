"""Data-quality jobs: key checks, coverage, type conformance, cleaning audit and raw landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import within_smallint
from tillroll.functions.text import full_match
from tillroll.operators.keys import key_coverage
from tillroll.operators.rows import union_by_name
from tillroll.plans.cleaning import Cleaned
from tillroll.plans.warehouse import FOREIGN_KEYS, backfill_stubs, fact_key_violations, primary_key_violations
from tillroll.sources import documents, sinks
from tillroll.plans.typed import UUID_TEXT
from tillroll.sources.raw import RawSources
from tillroll.sources.schemas import RAW_SCHEMAS


def key_columns(cleaned: Cleaned) -> dict[str, DataFrame]:
    """Cleaned dimensions with only their key columns (renumbering is not needed for keys)."""
    return {
        "dim_users": cleaned.kept_users.select("user_uuid"),
        "dim_card_details": cleaned.cards.select("card_number"),
        "dim_store_details": cleaned.kept_stores.select("store_code"),
        "dim_products": cleaned.kept_products.select("product_code"),
        "dim_date_times": cleaned.kept_date_times.select("date_uuid"),
    }


def check_primary_keys(cleaned: Cleaned) -> DataFrame:
    """Dimension keys of the cleaned tables that are null or carried by several rows."""
    return primary_key_violations(key_columns(cleaned))


def check_foreign_keys(cleaned: Cleaned) -> DataFrame:
    """Fact keys that name no row of their cleaned dimension."""
    return fact_key_violations(cleaned.orders, key_columns(cleaned))


def backfill_dimensions(cleaned: Cleaned) -> DataFrame:
    """The key-only stubs a backfill adds: ``table_name, key_value``."""
    return backfill_stubs(cleaned.orders, key_columns(cleaned))


def dimension_coverage(cleaned: Cleaned) -> DataFrame:
    """Per fact key column: order rows with no key, a known key or an unknown key."""
    dims = key_columns(cleaned)
    parts = [key_coverage(cleaned.orders, fk.fact_column, dims[fk.dimension], fk.dimension_key)
             for fk in FOREIGN_KEYS]
    return union_by_name(*parts)


def conform_type_violations(cleaned: Cleaned) -> DataFrame:
    """Cleaned values that cannot take their warehouse type: UUIDs and 16-bit integers."""

    def bad(df: DataFrame, table: str, column: str, ref: str, ok) -> DataFrame:
        c = F.col(column)
        return df.where(c.isNotNull() & ~ok(c)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(ref).alias("row_ref"), c.cast("string").alias("value"))

    def uuid_ok(c):
        return full_match(c, UUID_TEXT)

    return union_by_name(
        bad(cleaned.users, "dim_users", "user_uuid", "index", uuid_ok),
        bad(cleaned.products, "dim_products", "uuid", "index", uuid_ok),
        bad(cleaned.date_times, "dim_date_times", "date_uuid", "index", uuid_ok),
        bad(cleaned.stores, "dim_store_details", "staff_numbers", "index", within_smallint),
        bad(cleaned.orders, "orders_table", "product_quantity", "level_0", within_smallint),
    )


def cleaning_audit(cleaned: Cleaned) -> DataFrame:
    """Rows entering and surviving cleaning, per raw source."""
    raw = cleaned.raw

    def count(df: DataFrame, name: str, alias: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(alias)).select(F.lit(name).alias("source"), alias)

    pairs = [
        ("legacy_users", raw.legacy_users, cleaned.kept_users),
        ("card_pages", documents.card_lines(raw.card_pages), cleaned.cards),
        ("store_responses", raw.store_responses.select("store_number").distinct(), cleaned.kept_stores),
        ("product_sheet", raw.product_sheet, cleaned.kept_products),
        ("order_times", raw.order_times, cleaned.kept_date_times),
        ("order_rows", raw.order_rows, cleaned.orders),
    ]
    parts = []
    for name, rows_in, rows_out in pairs:
        both = count(rows_in, name, "rows_in").join(count(rows_out, name, "rows_out"), on="source")
        parts.append(both.select("source", "rows_in", "rows_out",
                                 (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped")))
    return union_by_name(*parts)


def quarantine_rejected_rows(cleaned: Cleaned) -> DataFrame:
    """Every source row a cleaning job leaves out, with the first rule that removed it."""
    return cleaned.rejected()


def land_raw_sources(spark: SparkSession, sources: RawSources, root: str) -> DataFrame:
    """Lands each raw source unchanged as a raw table under ``root``; returns row counts.

    Sources are read with their declared schemas; values and awkward names stay as they are.
    """
    rows = []
    for name in RAW_SCHEMAS:
        path = f"{root.rstrip('/')}/{name}"
        sinks.replace_table(sources.table(name), path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "source STRING, rows BIGINT")


def card_number_checksums(cards: DataFrame) -> DataFrame:
    """Every card number with whether it fails the Luhn check, and how many of its provider's do.

    ``card_provider, card_number, fails, provider_numbers, provider_failures``. Anything but digits fails.
    """
    digits = F.reverse(F.filter(F.split("card_number", ""), lambda c: c != ""))

    def worth(digit: Column, place: Column) -> Column:
        doubled = 2 * digit.cast("int")
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    total = F.aggregate(F.transform(digits, worth), F.lit(0), lambda a, b: a + b)
    passes = F.when(full_match(F.col("card_number"), "[0-9]+"), total % 10 == 0)
    numbers = cards.select("card_provider", "card_number").distinct() \
        .withColumn("fails", ~F.coalesce(passes, F.lit(False)))
    # Counted by aggregation and joined back, so a provider with most cards isn't gathered in one task.
    providers = numbers.groupBy(F.col("card_provider").alias("provider")).agg(
        F.count(F.lit(1)).alias("provider_numbers"), F.count_if("fails").alias("provider_failures"))
    return numbers.join(providers, F.col("card_provider").eqNullSafe(F.col("provider"))) \
        .select("card_provider", "card_number", "fails", "provider_numbers", "provider_failures")
