"""The star schema: conforming, key checks, backfill and publishing.

``Star`` bundles the fact table and the five dimensions as DataFrames. It is either derived
lazily from raw sources (:meth:`Star.derive`), which lets Catalyst prune everything a report does
not need, or read from a published build (:meth:`Star.read`), which is how reports run after
:func:`build_warehouse` has published the tables.

Published dimensions are the cleaned tables minus every row whose key is null or repeated (those
rows are quarantined; no winner is picked), plus one key-only stub per fact key the dimension
lacks, so every non-null fact key finds exactly one row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import labels
from tillroll.functions.text import bounded_text
from tillroll.operators.keys import (ForeignKey, bad_primary_keys, foreign_key_violations, key_faults,
                                     rows_with_bad_key, rows_with_valid_key, rows_without_bad_key, stub_rows,
                                     unique_rows_after_merging_copies, with_stubs)
from tillroll.operators.rows import union_by_name
from tillroll.plans.cleaning import Cleaned
from tillroll.sources import sinks
from tillroll.sources.raw import RawSources

FACT = "orders_table"

# Dimension -> its primary key column.
DIMENSION_KEYS = {
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
}

# Fact columns and the dimension each must name.
FOREIGN_KEYS = (
    ForeignKey("date_uuid", "dim_date_times", "date_uuid"),
    ForeignKey("user_uuid", "dim_users", "user_uuid"),
    ForeignKey("card_number", "dim_card_details", "card_number"),
    ForeignKey("store_code", "dim_store_details", "store_code"),
    ForeignKey("product_code", "dim_products", "product_code"),
)

# Cleaned table -> its key column, for the tables whose exact copies are merged.
KEY_OF = {"stores": "store_code", "products": "product_code", "date_times": "date_uuid"}

STAR_TABLES = (FACT, "dim_users", "dim_card_details", "dim_store_details", "dim_products",
               "dim_date_times")


def conform_products(products: DataFrame) -> DataFrame:
    """Warehouse form of the cleaned products: weight class, boolean availability, bounded codes.

    A frame without ``index`` gives one without it.
    """
    index = ["index"] if "index" in products.columns else []
    return products.select(
        *index, "product_name", "product_price", "weight", "category",
        bounded_text("ean", 20).alias("ean"),
        "date_added", "uuid",
        labels.availability_flag("removed").alias("still_available"),
        bounded_text("product_code", 15).alias("product_code"),
        labels.weight_class("weight").alias("weight_class"),
    )


def cleaned_dimensions(cleaned: Cleaned) -> dict[str, DataFrame]:
    """The cleaned dimensions in warehouse form, before key checks."""
    return {
        "dim_users": cleaned.users,
        "dim_card_details": cleaned.cards,
        "dim_store_details": cleaned.stores,
        "dim_products": conform_products(cleaned.products),
        "dim_date_times": cleaned.date_times,
    }


class Star:
    """The fact table and five dimensions.

    Dimensions are built on first use, so a report pays only for the tables it reads.
    ``lookup`` may return a dimension without its stubs: a stub carries nothing but its key, so
    a left lookup by key gives the same row attributes (all null) whether or not the stub is
    there, and the stub derivation can be skipped for lookups.
    """

    def __init__(self, orders: DataFrame, dims: dict[str, Callable[[], DataFrame]],
                 lookups: dict[str, Callable[[], DataFrame]] | None = None):
        self.orders = orders
        self._dims = dims
        self._lookups = lookups or {}
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def _get(self, kind: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        if (kind, name) not in self._cache:
            self._cache[(kind, name)] = make()
        return self._cache[(kind, name)]

    def dim(self, name: str) -> DataFrame:
        """A published dimension, stubs included."""
        return self._get("dim", name, self._dims[name])

    def lookup(self, name: str) -> DataFrame:
        """A dimension for left lookups by key."""
        if name in self._lookups:
            return self._get("lookup", name, self._lookups[name])
        return self.dim(name)

    def table(self, name: str) -> DataFrame:
        return self.orders if name == FACT else self.dim(name)

    @classmethod
    def derive(cls, cleaned: Cleaned, with_index: bool = True) -> "Star":
        """The star an uninterrupted build would publish, as lazy DataFrames.

        Without ``with_index`` the dimensions lack their ``index`` column, which saves the
        renumbering for jobs that never read it.
        """
        orders = cleaned.orders
        if with_index:
            sources = {
                "dim_users": lambda: cleaned.users,
                "dim_card_details": lambda: cleaned.cards,
                "dim_store_details": lambda: cleaned.stores,
                "dim_products": lambda: conform_products(cleaned.products),
                "dim_date_times": lambda: cleaned.date_times,
            }
        else:
            sources = {
                "dim_users": lambda: cleaned.kept_users.drop("index"),
                "dim_card_details": lambda: cleaned.cards,
            }
        star: Star

        def valid(name: str) -> Callable[[], DataFrame]:
            return lambda: rows_with_valid_key(sources[name](), DIMENSION_KEYS[name])

        def merged(table: str, ordinal: str, conform=lambda df: df) -> Callable[[], DataFrame]:
            # Merging exact copies and dropping repeated keys in a single aggregation.
            return lambda: conform(unique_rows_after_merging_copies(cleaned.candidates(table),
                                                                    KEY_OF[table], ordinal))

        lookups = {name: valid(name) for name in sources}
        if not with_index:
            lookups.update({
                "dim_store_details": merged("stores", "index"),
                "dim_products": merged("products", "row_label", conform_products),
                "dim_date_times": merged("date_times", "row_label"),
            })

        def published(fk: ForeignKey) -> Callable[[], DataFrame]:
            return lambda: with_stubs(orders, fk.fact_column, star.lookup(fk.dimension), fk.dimension_key)

        star = cls(orders=orders, dims={fk.dimension: published(fk) for fk in FOREIGN_KEYS}, lookups=lookups)
        return star

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, with_index: bool = True) -> "Star":
        return cls.derive(Cleaned(RawSources(spark, source_dir)), with_index=with_index)

    @classmethod
    def read(cls, spark: SparkSession, root: str, suffix: str = "") -> "Star":
        """The newest published build under ``root`` whose id ends in ``suffix``."""
        paths = sinks.published_paths(spark, root, suffix)

        def reader(name: str) -> Callable[[], DataFrame]:
            return lambda: spark.read.parquet(*paths[name])

        return cls(orders=spark.read.parquet(*paths[FACT]),
                   dims={name: reader(name) for name in DIMENSION_KEYS})

    def register_views(self) -> None:
        """Registers the six tables as temporary views under their star schema names."""
        self.orders.createOrReplaceTempView(FACT)
        for name in DIMENSION_KEYS:
            self.dim(name).createOrReplaceTempView(name)


# ---------------------------------------------------------------- key checks

def primary_key_violations(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension keys that are null or repeated: ``table_name, key_value, rows``."""
    parts = []
    for name, key in DIMENSION_KEYS.items():
        bad = bad_primary_keys(dims[name], key)
        parts.append(bad.select(F.lit(name).alias("table_name"),
                                F.col(key).cast("string").alias("key_value"), "rows"))
    return union_by_name(*parts)


def fact_key_violations(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keys that name no dimension row: ``fact_column, key_value, fact_rows``."""
    return foreign_key_violations(orders, dims, FOREIGN_KEYS)


def backfill_stubs(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The stubs a backfill adds, one per dimension and missing key: ``table_name, key_value``."""
    parts = []
    for fk in FOREIGN_KEYS:
        valid = rows_with_valid_key(dims[fk.dimension], fk.dimension_key)
        stubs = stub_rows(orders, fk.fact_column, valid, fk.dimension_key)
        parts.append(stubs.select(F.lit(fk.dimension).alias("table_name"),
                                  F.col(fk.dimension_key).alias("key_value")))
    return union_by_name(*parts)


# ---------------------------------------------------------------- building and publishing

class BuildInterrupted(RuntimeError):
    """Raised by a test hook to stop a build between two steps."""


@dataclass
class BuildPlan:
    """Where a build keeps its staged work and publishes its tables."""

    root: str
    build_id: str

    def staged(self, name: str) -> str:
        return f"{self.root}/_staging/build={self.build_id}/{name}"

    def published(self, name: str) -> str:
        return f"{self.root}/{name}/build={self.build_id}"


def new_build_id() -> str:
    """A build id that sorts after every earlier one."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def stage_bad_keys(spark: SparkSession, plan: BuildPlan, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Writes the null and repeated keys of each cleaned dimension, which later steps sort its rows by."""
    return {name: sinks.stage(spark, bad_primary_keys(df, DIMENSION_KEYS[name]), plan.staged(f"bad_keys/{name}"))
            for name, df in staged.items()}


def quarantined_keys(staged: dict[str, DataFrame], bad: dict[str, DataFrame]) -> DataFrame:
    """Rows of the cleaned dimensions whose key is null or repeated, as JSON."""
    return union_by_name(*[
        rows_with_bad_key(df, DIMENSION_KEYS[name], bad[name]).select(
            F.lit(name).alias("table_name"), F.col(DIMENSION_KEYS[name]).cast("string").alias("key_value"),
            F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in staged.items()])


def publish_dimension(spark: SparkSession, fk: ForeignKey, cleaned: DataFrame, orders: DataFrame, path: str,
                      bad: DataFrame | None = None) -> list[str]:
    """Writes a dimension's valid rows, then the stubs that ``orders`` need beside them; returns both folders.

    ``bad`` has the dimension's null and repeated keys if they are known.
    """
    valid = rows_with_valid_key(cleaned, fk.dimension_key) if bad is None else rows_without_bad_key(cleaned, fk.dimension_key, bad)
    rows = sinks.stage(spark, valid, f"{path}/rows")
    sinks.stage(spark, stub_rows(orders, fk.fact_column, rows, fk.dimension_key), f"{path}/stubs")
    return [f"{path}/rows", f"{path}/stubs"]


def verify_keys(orders: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Raises an error if a key of ``dims`` is null or repeated, or ``orders`` name a key they lack."""
    faults = [key_faults(dims[fk.dimension], fk.dimension_key, orders, fk.fact_column).select(F.lit(fk.dimension).alias("table_name"))
              for fk in FOREIGN_KEYS if fk.dimension in dims]
    if union_by_name(*faults).limit(1).count():
        raise ValueError("key checks failed; nothing was published")


def commit_build(spark: SparkSession, plan: BuildPlan, paths: dict[str, list[str]],
                 known_counts: dict[str, int] | None = None) -> dict[str, int]:
    """Makes the written folders the published star, registers it and returns the rows per table.

    Folders of an earlier build come with their ``known_counts`` and aren't read again.
    """
    known = known_counts or {}
    entries = [(name, path, known[path] if path in known else spark.read.parquet(path).count())
               for name in STAR_TABLES for path in paths[name]]
    # A committed manifest is never written again, so readers always find one.
    if not sinks.is_complete(spark, f"{plan.root}/_manifests/build={plan.build_id}"):
        sinks.write_manifest(spark, plan.root, plan.build_id, entries)
    Star.read(spark, plan.root).register_views()
    return {name: sum(n for table, _, n in entries if table == name) for name in STAR_TABLES}


def build_warehouse(spark: SparkSession, sources: RawSources, root: str,
                    build_id: str | None = None,
                    after_step: Callable[[str], None] | None = None) -> DataFrame:
    """Ingests, cleans, conforms, key-checks and backfills all six sources, then publishes.

    Steps, each written once and reused when the build is run again with the same ``build_id``:
    stage every cleaned table (the fact straight into its published folder, so it is written
    once); quarantine dimension rows with null or repeated keys; write each dimension's valid rows
    and then, beside them, a stub for every orphan fact key; verify primary and foreign keys on the
    written tables; commit with a manifest. A stopped build resumes from its last completed step,
    and since stubs have a folder of their own, no stub is ever appended twice. Returns
    ``table_name, row_count`` per published table and registers the tables as temporary views.
    """
    plan = BuildPlan(root.rstrip("/"), build_id or new_build_id())
    hook = after_step or (lambda step: None)
    cleaned = Cleaned(sources)

    # The fact is most of the data and needs no key rewrite, so it is written once, in its published place.
    orders = sinks.stage(spark, cleaned.orders, plan.published(FACT))
    staged = {name: sinks.stage(spark, df, plan.staged(name)) for name, df in cleaned_dimensions(cleaned).items()}
    hook("staged")
    bad = stage_bad_keys(spark, plan, staged)
    sinks.stage(spark, quarantined_keys(staged, bad), plan.staged("quarantine_keys"))
    hook("quarantined")

    paths = {FACT: [plan.published(FACT)]}
    for fk in FOREIGN_KEYS:
        paths[fk.dimension] = publish_dimension(spark, fk, staged[fk.dimension], orders, plan.published(fk.dimension),
                                                bad[fk.dimension])
        hook(f"published:{fk.dimension}")
    hook("backfilled")
    verify_keys(orders, {name: spark.read.parquet(*paths[name]) for name in DIMENSION_KEYS})
    hook("verified")
    counts = commit_build(spark, plan, paths)
    hook("committed")
    return spark.createDataFrame(list(counts.items()), "table_name STRING, row_count BIGINT")
