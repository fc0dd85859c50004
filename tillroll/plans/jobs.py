"""Jobs over a folder of raw source tables: each takes ``(spark, source_dir)``.

Reports read the published star if it was built from the sources as they are now, and only the
columns they need of it. Before such a build they derive the same star lazily from the raw
sources. Jobs that write
(landing, the warehouse build, the report run) keep their tables under the shared working folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.rows import union_by_name
from tillroll.plans import (analytics, baskets, changes, estimates, flat_sales, history, linkage, models, orphans, quality, reports,
                            returning, travel)
from tillroll.plans.cleaning import Cleaned, convert_weights as _convert_weights, kept_products, rejected_cards
from tillroll.plans.incremental import Delivery, record_sources, update_warehouse
from tillroll.plans.publishing import pseudonymous_star
from tillroll.plans.typed import load_typed_table
from tillroll.plans.warehouse import FACT, FOREIGN_KEYS, Star, cleaned_dimensions, new_build_id, publish_dimension
from tillroll.plans.warehouse import build_warehouse as _build, conform_products as _conform
from tillroll.session import job_folder
from tillroll.sources import documents, sinks, store_api
from tillroll.sources.raw import RawSources
from tillroll.sources.schemas import ORDER_ROWS, ORDER_TIMES, RAW_SCHEMAS, STORE_RESPONSES
from tillroll.streaming import jobs as streams
from tillroll.streaming.tables import read_stream


def _cleaned(spark: SparkSession, source_dir: str) -> Cleaned:
    return Cleaned(RawSources(spark, source_dir))


def _star(spark: SparkSession, source_dir: str) -> Star:
    """The star published from the sources as they are now, or else the one a build would publish."""
    root, build = warehouse_root(spark, source_dir), "-" + _source_fingerprint(spark, source_dir)
    if sinks.latest_manifest(spark, root, build) is not None:
        return Star.read(spark, root, build)
    return Star.derive(_cleaned(spark, source_dir), with_index=False)


def _published_star(spark: SparkSession, source_dir: str) -> Star:
    """The star as published from the present sources, built first if it isn't."""
    root, build = warehouse_root(spark, source_dir), "-" + _source_fingerprint(spark, source_dir)
    if sinks.latest_manifest(spark, root, build) is None:
        build_warehouse(spark, source_dir)
    return Star.read(spark, root, build)


def source_key(source_dir: str) -> str:
    """A short stable name for a source folder, used to keep its jobs' tables apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]


def tables_root(spark: SparkSession, source_dir: str) -> str:
    """Where the cleaning jobs of ``source_dir`` write their tables and quarantines."""
    return job_folder(spark, "tables", source_key(source_dir))


# Sorts after every build id.
STREAMED = "streamed"
LANDED_STORES = "landed_stores"


def _written(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Writes ``df`` as a new version of table ``name`` and returns the written rows.

    Earlier versions stay, since results returned before may still read them.
    """
    path = f"{tables_root(spark, source_dir)}/{name}/version={new_build_id()}"
    sinks.replace_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- landing and cleaning

def land_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_folder(spark, "raw", source_key(source_dir))
    return quality.land_raw_sources(spark, RawSources(spark, source_dir), root)


def extract_card_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card lines of every page; lines without four fields go to a quarantine table."""
    pages = RawSources(spark, source_dir).card_pages
    _written(spark, source_dir, "quarantine_card_lines", documents.malformed_card_lines(pages))
    return documents.extract_card_rows(pages)


def ingest_store_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages the raw responses once, quarantines non-object answers, lands one row per store."""
    staged = _written(spark, source_dir, "raw_store_responses", RawSources(spark, source_dir).store_responses)
    _written(spark, source_dir, "quarantine_store_answers", store_api.rejected_successes(staged))
    return _written(spark, source_dir, LANDED_STORES, store_api.land_store_rows(staged))


def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "dim_users", _cleaned(spark, source_dir).users)


def clean_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The card dimension; rows with an unreadable payment date go to a quarantine table."""
    pages = RawSources(spark, source_dir).card_pages
    _written(spark, source_dir, "quarantine_card_rows", rejected_cards(pages))
    return _written(spark, source_dir, "dim_card_details", _cleaned(spark, source_dir).cards)


def clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "dim_store_details", _cleaned(spark, source_dir).stores)


def convert_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return _convert_weights(RawSources(spark, source_dir).product_sheet)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "dim_products", _cleaned(spark, source_dir).products)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "orders_table", _cleaned(spark, source_dir).orders)


def clean_date_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "dim_date_times", _cleaned(spark, source_dir).date_times)


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "quarantine_rows", quality.quarantine_rejected_rows(_cleaned(spark, source_dir)))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cleaning_audit(_cleaned(spark, source_dir))


def conform_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _conform(_cleaned(spark, source_dir).products)


def conform_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.conform_type_violations(_cleaned(spark, source_dir))


# ---------------------------------------------------------------- keys and the warehouse

def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_keys(_cleaned(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_cleaned(spark, source_dir))


def backfill_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the five dimensions with a stub for every orphan fact key; returns the stubs."""
    cleaned = _cleaned(spark, source_dir)
    parts = []
    for fk in FOREIGN_KEYS:
        table = f"{tables_root(spark, source_dir)}/{fk.dimension}/version={new_build_id()}"
        folders = publish_dimension(spark, fk, cleaned_dimensions(cleaned)[fk.dimension], cleaned.orders, table)
        parts.append(spark.read.parquet(folders[1]).select(F.lit(fk.dimension).alias("table_name"),
                                                           F.col(fk.dimension_key).alias("key_value")))
    return union_by_name(*parts)


def written_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The newest complete version of a table that the jobs over ``source_dir`` wrote."""
    folder = f"{tables_root(spark, source_dir)}/{name}"
    versions = [v for v in sinks.list_children(spark, folder) if v.startswith("version=")]
    for version in sorted(versions, reverse=True):
        path = f"{folder}/{version}"
        # Spark's file sink keeps its own log of finished batches instead of a marker.
        if sinks.is_complete(spark, path) or sinks.path_exists(spark, f"{path}/_spark_metadata"):
            return spark.read.parquet(path)
        # The stubs of a backfilled dimension are written last.
        if sinks.is_complete(spark, f"{path}/stubs"):
            return spark.read.parquet(f"{path}/rows", f"{path}/stubs")
    raise FileNotFoundError(f"no job has written {name}")


def load_typed_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the six cleaned tables in their warehouse types; rows that don't fit go to quarantine tables."""
    cleaned, version = _cleaned(spark, source_dir), new_build_id()
    tables = {FACT: cleaned.orders, **cleaned_dimensions(cleaned)}
    root = tables_root(spark, source_dir)
    rows = [load_typed_table(df, name, f"{root}/typed_{name}/version={version}", f"{root}/quarantine_typed_{name}/version={version}")
            for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name STRING, rows_loaded BIGINT, rows_refused BIGINT, values_cut BIGINT")


def card_number_checksums(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.card_number_checksums(_cleaned(spark, source_dir).cards)


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of every product over both deliveries of the sheet; ambiguous rows go to a quarantine table."""
    sheets = [RawSources(spark, source_dir).product_sheet, later_delivery(spark, source_dir).replaced["product_sheet"]]
    versions, refused = None, []
    for delivery, sheet in enumerate(sheets, start=1):
        products = _conform(kept_products(sheet))
        refused.append(history.ambiguous_products(products).withColumn("delivery", F.lit(delivery)))
        versions = history.first_history(products, delivery) if versions is None else \
            history.with_delivery(versions, products, delivery)
    _written(spark, source_dir, "quarantine_products", union_by_name(*refused))
    return _written(spark, source_dir, "product_history", versions)


def publish_pseudonymous_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes a copy of the published star without personal data; returns its fact table.

    Set the secret as ``spark.tillroll.referenceSecret`` to get the same references in every run; without
    it each run uses a new random one.
    """
    star = _published_star(spark, source_dir)
    secret = spark.conf.get("spark.tillroll.referenceSecret", None) or secrets.token_hex(32)
    tables = {name: _written(spark, source_dir, f"pseudonymous_{name}", df)
              for name, df in pseudonymous_star(star, secret).items()}
    return tables[FACT]


def explain_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why order keys lack a dimension row, from the rows that cleaning rejects."""
    return orphans.explain_orphan_keys(_cleaned(spark, source_dir), quarantine_rejected_rows(spark, source_dir))


def dimension_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dimension_coverage(_cleaned(spark, source_dir))


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Where the warehouse built from ``source_dir`` is published."""
    return job_folder(spark, "warehouse", source_key(source_dir))


def _source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever a file of the six raw tables does."""
    return sinks.fingerprint(spark, [f"{source_dir.rstrip('/')}/{name}.parquet" for name in RAW_SCHEMAS])


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and publishes the star anew; the build's id ends in the fingerprint of its sources."""
    build_id = f"{new_build_id()}-{_source_fingerprint(spark, source_dir)}"
    return _build(spark, RawSources(spark, source_dir), warehouse_root(spark, source_dir), build_id=build_id)


def resume_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finishes the newest build that stopped half-way, if its sources haven't changed; else builds anew."""
    root = warehouse_root(spark, source_dir)
    stopped = sinks.unfinished_build(spark, root, "-" + _source_fingerprint(spark, source_dir))
    if stopped is None:
        return build_warehouse(spark, source_dir)
    return _build(spark, RawSources(spark, source_dir), root, build_id=stopped)


# Later deliveries: the table that brings them, and what they do to which source.
REPLACED_BY = {"product_sheet": "product_sheet_later"}
ADDED_BY = {"order_times": "order_times_later", "order_rows": "order_rows_later"}


def later_delivery(spark: SparkSession, source_dir: str) -> Delivery:
    """The deliveries that lie beside the first ones in ``source_dir``."""
    def read(names: dict[str, str]) -> dict[str, DataFrame]:
        return {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{later}.parquet")
                for name, later in names.items()}

    return Delivery(replaced=read(REPLACED_BY), added=read(ADDED_BY))


def warehouse_incremental_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the star over the first deliveries, then brings it up to date with the later ones.

    The updated star has a place of its own, so reports over the first deliveries stay as they are.
    """
    sources, root = RawSources(spark, source_dir), f"{warehouse_root(spark, source_dir)}/updated"
    build = f"-{_source_fingerprint(spark, source_dir)}"
    if sinks.latest_manifest(spark, root, build) is None:
        _build(spark, sources, root, build_id=new_build_id() + build)
    record_sources(spark, sources, list(REPLACED_BY), root, build)
    return update_warehouse(spark, sources, later_delivery(spark, source_dir), root, suffix=build)


def _star_after(spark: SparkSession, source_dir: str, delivery: Delivery) -> Star:
    """The star that a build after ``delivery`` would publish."""
    return Star.derive(Cleaned(delivery.applied_to(RawSources(spark, source_dir))), with_index=False)


def publish_star_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes what the later deliveries change in each table as ``changes_<table>``; returns the changed keys."""
    delivery, parts = later_delivery(spark, source_dir), []
    found = changes.delivered_changes(_star(spark, source_dir), _star_after(spark, source_dir, delivery), RawSources(spark, source_dir),
                                      delivery, lambda name, df: _written(spark, source_dir, name, df))
    for name, df in found.items():
        written = _written(spark, source_dir, f"changes_{name}", df)
        parts.append(written.select(F.lit(name).alias("table_name"), F.col(changes.KEYS[name]).cast("string").alias("key_value"),
                                    "change", "changed_columns"))
    return union_by_name(*parts)


def explain_sales_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each month's sales differ before and after the later deliveries."""
    return changes.explain_sales_changes(_star(spark, source_dir), _star_after(spark, source_dir, later_delivery(spark, source_dir)))


def publish_flat_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the flat sales table, then adds the later orders and sale times to it; returns its months."""
    root = f"{tables_root(spark, source_dir)}/flat_sales"
    flat_sales.update_flat_sales(spark, flat_sales.flat_sales(_star(spark, source_dir)), root)
    later = Delivery(added=later_delivery(spark, source_dir).added)
    return flat_sales.add_to_flat_sales(spark, RawSources(spark, source_dir), later, root)


# ---------------------------------------------------------------- the nine questions

REPORTS = {
    "stores_by_country": reports.stores_by_country,
    "top_localities": reports.top_localities,
    "sales_by_month": reports.sales_by_month,
    "sales_by_channel": reports.sales_by_channel,
    "sales_by_store_type": reports.sales_by_store_type,
    "top_year_months": reports.top_year_months,
    "staff_by_country": reports.staff_by_country,
    "country_store_type_sales": reports.country_store_type_sales,
    "sale_velocity": reports.sale_velocity,
}


def run_business_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the warehouse, answers the nine questions from it and writes each answer."""
    root = warehouse_root(spark, source_dir)
    build_warehouse(spark, source_dir)
    star = Star.read(spark, root)
    manifest = sinks.latest_manifest(spark, root)
    build_id = manifest.select("build_id").first()["build_id"]
    rows = []
    for name, report in REPORTS.items():
        path = f"{root}/_reports/build={build_id}/{name}"
        sinks.replace_table(report(star), path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report STRING, path STRING, rows BIGINT")


def stores_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stores_by_country(_star(spark, source_dir))


def top_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_localities(_star(spark, source_dir))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_month(_star(spark, source_dir))


def sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_channel(_star(spark, source_dir))


def sales_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_store_type(_star(spark, source_dir))


def top_year_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_year_months(_star(spark, source_dir))


def staff_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.staff_by_country(_star(spark, source_dir))


def country_store_type_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_store_type_sales(_star(spark, source_dir))


def sale_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sale_velocity(_star(spark, source_dir))


# ---------------------------------------------------------------- further analytics

def _star_report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_star(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


sales_by_store = _star_report(analytics.sales_by_store)
sales_by_category = _star_report(analytics.sales_by_category)
top_products_by_revenue = _star_report(analytics.top_products_by_revenue)
country_monthly_sales = _star_report(analytics.country_monthly_sales)
sales_by_time_period = _star_report(analytics.sales_by_time_period)
channel_share_by_month = _star_report(analytics.channel_share_by_month)
sales_per_staff = _star_report(analytics.sales_per_staff)
sales_by_card_provider = _star_report(analytics.sales_by_card_provider)
units_by_weight_class = _star_report(analytics.units_by_weight_class)
sales_rollup_country_type_year = _star_report(analytics.sales_rollup_country_type_year)
sale_timestamps = _star_report(analytics.sale_timestamps)
sale_gaps = _star_report(analytics.sale_gaps)
daily_sales = _star_report(analytics.daily_sales)
rolling_28_day_store_sales = _star_report(analytics.rolling_28_day_store_sales)
month_over_month_growth = _star_report(analytics.month_over_month_growth)
year_over_year_growth = _star_report(analytics.year_over_year_growth)
cumulative_sales_by_year = _star_report(analytics.cumulative_sales_by_year)
hourly_sales_profile = _star_report(analytics.hourly_sales_profile)
weekday_sales = _star_report(analytics.weekday_sales)
expired_cards_used = _star_report(analytics.expired_cards_used)
user_lifetime_sales = _star_report(analytics.user_lifetime_sales)
first_and_last_purchase_per_user = _star_report(analytics.first_and_last_purchase_per_user)
user_purchase_gaps = _star_report(analytics.user_purchase_gaps)
cohort_retention = _star_report(analytics.cohort_retention)
store_rank_within_country = _star_report(analytics.store_rank_within_country)
top_product_per_category = _star_report(analytics.top_product_per_category)
sales_pivot_store_type_by_year = _star_report(analytics.sales_pivot_store_type_by_year)
sales_by_locality = _star_report(analytics.sales_by_locality)
average_quantity_by_store_type = _star_report(analytics.average_quantity_by_store_type)


def late_sale_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_sale_records(_cleaned(spark, source_dir).date_times)


def users_by_join_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.users_by_join_month(_cleaned(spark, source_dir).kept_users)


def users_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cleaned(spark, source_dir)
    return analytics.users_by_country(c.kept_users, c.orders)


def inactive_users(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cleaned(spark, source_dir)
    return analytics.inactive_users(c.users, c.orders)


def unused_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cleaned(spark, source_dir)
    return analytics.unused_cards(c.cards, c.orders)


def duplicate_user_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.duplicate_user_emails(RawSources(spark, source_dir).legacy_users)


def category_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_price_stats(_conform(_cleaned(spark, source_dir).kept_products))


def removed_products_still_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cleaned(spark, source_dir)
    return analytics.removed_products_still_sold(_conform(c.products), c.orders)


def conflicting_product_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.conflicting_product_codes(_cleaned(spark, source_dir).products)


def store_openings_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_openings_by_year(_cleaned(spark, source_dir).kept_stores)


def stores_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _cleaned(spark, source_dir)
    return analytics.stores_without_sales(c.stores, c.orders)


# ---------------------------------------------------------------- cross-selling

def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(baskets.purchases(_cleaned(spark, source_dir).orders))


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products per buying user; how well they foretell hidden purchases goes to a table of its own."""
    star = _star(spark, source_dir)
    offered = star.lookup("dim_products").where("still_available").select("product_code")
    products = _written(spark, source_dir, "numbered_products", baskets.numbered_products(star.orders, offered))
    bought = _written(spark, source_dir, "numbered_purchases", baskets.numbered_purchases(star.orders, products))
    available = products.where("available").select(F.col("number").alias("product_code"))
    _written(spark, source_dir, "recommendation_quality", baskets.recommendation_quality(bought, available, hide=F.col("hidden")))
    return baskets.named_recommendations(baskets.recommend_products(bought, available), products)


# ---------------------------------------------------------------- streams

# Version of the stream jobs' state layout; a new layout starts from fresh folders.
STREAM_STATE_VERSION = "v2"


def _stream_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    return job_folder(spark, "streams", STREAM_STATE_VERSION, source_key(source_dir), name)


def stream_orders_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends order rows to the fact table; from the first run on, the streamed version is the one that counts."""
    folder = _stream_folder(spark, source_dir, "orders_to_fact")
    rows = read_stream(spark, source_dir, "order_rows", ORDER_ROWS)
    table = f"{tables_root(spark, source_dir)}/{FACT}/version={STREAMED}-{STREAM_STATE_VERSION}"
    return streams.run_orders_to_fact(spark, rows, table, f"{folder}/checkpoint")


def stream_match_orders_to_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with their sale instants, both streamed in."""
    folder = _stream_folder(spark, source_dir, "dated_orders")
    rows = read_stream(spark, source_dir, "order_rows", ORDER_ROWS)
    times = read_stream(spark, source_dir, "order_times", ORDER_TIMES)
    return streams.run_match_orders_to_times(spark, rows, times, folder, f"{folder}/checkpoint")


def stream_sales_by_store_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = _stream_folder(spark, source_dir, "sales_by_store_hour")
    rows = read_stream(spark, source_dir, "order_rows", ORDER_ROWS)
    return streams.run_sales_by_store_hour(spark, rows, _star(spark, source_dir), folder, f"{folder}/checkpoint")


def stream_channel_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = _stream_folder(spark, source_dir, "channel_totals")
    rows = read_stream(spark, source_dir, "order_rows", ORDER_ROWS)
    return streams.run_channel_totals(spark, rows, _star(spark, source_dir), folder, f"{folder}/checkpoint")


def stream_orphan_key_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = _stream_folder(spark, source_dir, "orphan_key_alerts")
    rows = read_stream(spark, source_dir, "order_rows", ORDER_ROWS)
    dims = quality.key_columns(_cleaned(spark, source_dir))
    return streams.run_orphan_key_alerts(spark, rows, dims, folder, f"{folder}/checkpoint")


def stream_store_responses_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings the landed store table up to date with the answers that arrived since the last run."""
    folder = _stream_folder(spark, source_dir, "store_responses_upsert")
    responses = read_stream(spark, source_dir, "store_responses", STORE_RESPONSES)
    rows = streams.run_store_responses_upsert(spark, responses, folder, f"{folder}/checkpoint")
    return _written(spark, source_dir, LANDED_STORES, rows)


def stream_user_sale_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = _stream_folder(spark, source_dir, "user_sale_sessions")
    rows = read_stream(spark, source_dir, "order_rows", ORDER_ROWS)
    return streams.run_user_sale_sessions(spark, rows, _star(spark, source_dir), folder, f"{folder}/checkpoint")


# ---------------------------------------------------------------- linkage, estimates and models

def shared_card_user_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return linkage.shared_card_user_groups(spark, _cleaned(spark, source_dir).orders)


def user_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return linkage.user_identity_clusters(spark, RawSources(spark, source_dir).legacy_users)


approx_distinct_users_by_month = _star_report(estimates.approx_distinct_users_by_month)
approx_quantity_quantiles_by_store_type = _star_report(estimates.approx_quantity_quantiles_by_store_type)
sample_orders_by_store_type = _star_report(estimates.sample_orders_by_store_type)
forecast_store_monthly_sales = _star_report(models.forecast_store_monthly_sales)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_top_products(_cleaned(spark, source_dir).orders)


def impossible_card_travel(spark: SparkSession, source_dir: str) -> DataFrame:
    return travel.impossible_card_travel(_written(spark, source_dir, "card_uses", travel.card_uses(_star(spark, source_dir))))


def predict_returning_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's chance to buy within a year; how well the last year was foretold goes to a table of its own."""
    days = _written(spark, source_dir, "active_days", returning.active_days(_star(spark, source_dir)))
    _written(spark, source_dir, "returning_user_quality", returning.prediction_quality(days))
    return returning.predict_returning_users(days)


def classify_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.classify_product_category(_conform(_cleaned(spark, source_dir).products))


def store_location_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.store_location_clusters(_cleaned(spark, source_dir).stores)
