"""A flat sales table for reporting tools, split by month of sale.

Rows lie under ``<root>/rows/build=<id>/sale_month=<month>``. A small table of months, written last,
names the folder of each month, so readers see either the table before an update or the one after
it. An update writes only months whose rows have changed; all others keep their files. Added orders and
sale times are merged into the rows that lie there, so only orders that they touch are looked up again.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.rows import union_by_name
from tillroll.plans.cleaning import Cleaned
from tillroll.plans.incremental import Delivery, content_sums
from tillroll.plans.sales import enrich, sale_ts, total_sales
from tillroll.plans.warehouse import Star, new_build_id
from tillroll.sources import sinks
from tillroll.sources.raw import RawSources

_MONTHS = "sale_month DATE, folder STRING, order_rows BIGINT, total_sales DOUBLE, digest STRING, rewritten BOOLEAN"

# The folder name Spark gives to rows without a partition value.
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def flat_sales(star: Star) -> DataFrame:
    """Every order row with its sale instant, store and product; what isn't known is null."""
    rows = enrich(star, date=("year", "month", "day", "timestamp"), store=("store_type", "country_code"),
                  product=("category", "product_price")).withColumn("sale_ts", sale_ts())
    return rows.select(*star.orders.columns, "sale_ts", "store_type", "country_code", "category", "product_price",
                       F.trunc("sale_ts", "month").alias("sale_month"))


def published_months(spark: SparkSession, root: str) -> DataFrame | None:
    """The months of the table under ``root`` and their folders, or None before the first update."""
    for build in sorted(sinks.list_children(spark, f"{root}/months"), reverse=True):
        if sinks.is_complete(spark, f"{root}/months/{build}"):
            return spark.read.schema(_MONTHS).parquet(f"{root}/months/{build}")
    return None


def read_flat_sales(spark: SparkSession, root: str) -> DataFrame:
    """The table as last updated; an error if no rows have been published."""
    months = published_months(spark, root)
    # One short path per month.
    folders = [r["folder"] for r in months.select("folder").collect()] if months is not None else []
    if not folders:
        raise FileNotFoundError(f"no flat sales rows under {root}")
    return spark.read.option("basePath", f"{root}/rows").parquet(*folders) \
        .withColumn("sale_month", F.col("sale_month").cast("date")).drop("build")


def _described(rows: DataFrame) -> dict[date | None, Row]:
    """Size, sales and a digest of the rows of each month."""
    return {r["sale_month"]: r for r in rows.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("order_rows"), total_sales().alias("total_sales"),
        F.concat_ws("-", *content_sums(rows.columns)).alias("digest")).collect()}


def _in_months(months: Iterable[date | None]) -> Column:
    return F.when(F.col("sale_month").isNull(), F.lit(None in months)).otherwise(F.col("sale_month").isin([m for m in months if m]))


def _by_month(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out so that a month has few files."""
    return rows.hint("rebalance", F.col("sale_month"))


def _written_months(spark: SparkSession, rows: DataFrame, root: str, build: str) -> dict[date | None, Row]:
    """Writes ``rows`` split by month and describes the months from what was written."""
    path = f"{root}/rows/build={build}"
    # Keys are hexadecimal text, which zstd packs to about half.
    rows.write.option("compression", "zstd").partitionBy("sale_month").parquet(path)
    return _described(spark.read.schema(rows.schema).parquet(path).select(*rows.columns))


def _published(spark: SparkSession, root: str, build: str, written: dict[date | None, Row], kept: Iterable[Row] = ()) -> DataFrame:
    """Publishes the ``written`` months of ``build`` beside those ``kept`` from before."""
    state = [(m, f"{root}/rows/build={build}/sale_month={m or _NO_MONTH}", r["order_rows"], r["total_sales"], r["digest"], True)
             for m, r in written.items()]
    state += [(r["sale_month"], r["folder"], r["order_rows"], r["total_sales"], r["digest"], False) for r in kept]
    spark.createDataFrame(state, _MONTHS).coalesce(1).write.parquet(f"{root}/months/build={build}")
    return spark.read.schema(_MONTHS).parquet(f"{root}/months/build={build}") \
        .select("sale_month", "order_rows", "total_sales", "rewritten")


def update_flat_sales(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Makes the table under ``root`` hold ``rows`` (of :func:`flat_sales`).

    Returns ``sale_month, order_rows, total_sales, rewritten``. If there is a table, a first pass sums row
    hashes per month to find those that differ from what is published; only these are then written.
    """
    build, last = new_build_id(), published_months(spark, root)
    if last is None:
        return _published(spark, root, build, _written_months(spark, _by_month(rows), root, build))
    known, months = {r["sale_month"]: r for r in last.collect()}, _described(rows)
    touched = {m for m, r in months.items() if m not in known or known[m]["digest"] != r["digest"]}
    written = _written_months(spark, _by_month(rows.where(_in_months(touched))), root, build) if touched else {}
    return _published(spark, root, build, written, [known[m] for m in months if m not in touched])


def add_to_flat_sales(spark: SparkSession, sources: RawSources, delivery: Delivery, root: str) -> DataFrame:
    """Brings the table under ``root``, written from ``sources``, up to date with order rows and sale times added to them.

    Returns what :func:`update_flat_sales` does. Only order rows that are new or share a date key with the delivery can
    have changed; these alone are looked up again. All others are copied within their month if it has changed.
    After a delivery of other sources the whole table is compared.
    """
    last = published_months(spark, root)
    known = {r["sale_month"]: r for r in last.collect()} if last is not None else {}
    after = delivery.applied_to(sources)
    if not known or delivery.replaced or delivery.added.keys() - {"order_rows", "order_times"}:
        return update_flat_sales(spark, flat_sales(Star.derive(Cleaned(after), with_index=False)), root)
    # Hashes of the date keys go to every task, so that the table's rows stay where they are. Two keys with one hash
    # merely have more rows looked up.
    keys = F.broadcast(union_by_name(*[df.select("date_uuid") for df in delivery.added.values()]).where("date_uuid IS NOT NULL")
                       .select(F.xxhash64("date_uuid").alias("hashed")).distinct())

    def dated_anew(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(keys, F.xxhash64("date_uuid") == F.col("hashed"), how)

    orders = dated_anew(sources.order_rows)
    if "order_rows" in delivery.added:
        orders = orders.unionByName(delivery.added["order_rows"])
    looked_up = {**after.overrides, "order_rows": orders, "order_times": dated_anew(after.order_times)}
    rows = flat_sales(Star.derive(Cleaned(RawSources(spark, after.folder, looked_up)), with_index=False))
    table = read_flat_sales(spark, root).select(*rows.columns)
    old, new = _described(dated_anew(table)), _described(rows)
    touched = {m for m in old.keys() | new.keys() if m not in old or m not in new or old[m]["digest"] != new[m]["digest"]}
    build, written = new_build_id(), {}
    if touched:
        others = dated_anew(table.where(_in_months(touched)), "left_anti")
        written = _written_months(spark, others.unionByName(_by_month(rows.where(_in_months(touched)))), root, build)
    return _published(spark, root, build, written, [r for m, r in known.items() if m not in touched])
