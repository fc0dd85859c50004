"""Brings the published star up to date after new deliveries without building it anew.

A delivery either replaces a source whole or adds rows to it. Only dimensions whose source has
changed are rebuilt; the others keep their published files and gain a folder of stubs for the
keys that new order rows bring. The fact table gains a folder with the new order rows. The last build
stays readable until the new manifest is committed, and shares its unchanged files with it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keys import stub_rows
from tillroll.plans.cleaning import Cleaned, clean_orders
from tillroll.plans.warehouse import (DIMENSION_KEYS, FACT, FOREIGN_KEYS, STAR_TABLES, BuildPlan, cleaned_dimensions,
                                      commit_build, new_build_id, publish_dimension, quarantined_keys, stage_bad_keys,
                                      verify_keys)
from tillroll.sources import sinks
from tillroll.sources.raw import RawSources

# Published table -> the raw source it is made from.
SOURCE_OF = {FACT: "order_rows", "dim_users": "legacy_users", "dim_card_details": "card_pages",
             "dim_store_details": "store_responses", "dim_products": "product_sheet", "dim_date_times": "order_times"}

# Row labels say where a row stood in its source, not what it holds.
ROW_LABELS = ("index", "row_label")

_DIGESTS = "source STRING, digest STRING"


@dataclass(frozen=True)
class Delivery:
    """What arrived since the last build: whole new sources, and rows added to others."""

    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    added: Mapping[str, DataFrame] = field(default_factory=dict)

    def applied_to(self, sources: RawSources) -> RawSources:
        """The sources as they are after the delivery."""
        grown = {name: sources.table(name).unionByName(rows) for name, rows in self.added.items()}
        return RawSources(sources.spark, sources.folder, {**sources.overrides, **self.replaced, **grown})


def content_sums(columns: list[str]) -> list[Column]:
    """Aggregates that together tell what a group of rows holds in ``columns``: its size and two sums of row hashes."""
    values = [c for name in columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    return [F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]]


def content_digest(rows: DataFrame) -> str:
    """Changes if any row is added, removed or altered, but not with the order or the labels of rows.

    Two sums over 64-bit row hashes, so every task sends one row.
    """
    return "-".join(str(v) for v in rows.agg(*content_sums([c for c in rows.columns if c not in ROW_LABELS])).first())


def _digests_path(root: str, build_id: str) -> str:
    return f"{root.rstrip('/')}/_sources/build={build_id}"


def record_sources(spark: SparkSession, sources: RawSources, names: list[str], root: str, suffix: str = "") -> None:
    """Notes what the named sources held when the newest build was made from them."""
    path = _digests_path(root, sinks.latest_manifest(spark, root, suffix).first()["build_id"])
    if not sinks.is_complete(spark, path):
        rows = [(name, content_digest(sources.table(name))) for name in names]
        sinks.replace_table(spark.createDataFrame(rows, _DIGESTS), path)


def update_warehouse(spark: SparkSession, sources: RawSources, delivery: Delivery, root: str,
                     build_id: str | None = None, suffix: str = "") -> DataFrame:
    """Publishes the star over ``sources`` (those of the last build) and ``delivery``.

    A replaced source counts as changed unless its content equals what :func:`record_sources` noted.
    Apart from ``index``, all tables equal those of a full build over the new sources. Stubs give way
    once their real rows arrive, since that changes the source. Without any change nothing is written.
    Returns ``table_name, source_changed, row_count``.
    """
    manifest = sinks.latest_manifest(spark, root, suffix)
    if manifest is None:
        raise FileNotFoundError(f"no published build under {root}")
    last = manifest.collect()
    noted = _digests_path(root, last[0]["build_id"])
    before = {r["source"]: r["digest"] for r in spark.read.schema(_DIGESTS).parquet(noted).collect()} \
        if sinks.is_complete(spark, noted) else {}
    digests = {name: content_digest(rows) for name, rows in delivery.replaced.items()}
    changed = {name for name, digest in digests.items() if before.get(name) != digest}
    changed |= {name for name, rows in delivery.added.items() if not rows.isEmpty()}
    known = {r["path"]: r["row_count"] for r in last}
    paths = {name: [r["path"] for r in last if r["table_name"] == name] for name in STAR_TABLES}
    counts = {name: sum(known[path] for path in paths[name]) for name in STAR_TABLES}
    if changed:
        plan = BuildPlan(root.rstrip("/"), build_id or new_build_id())
        _publish_changes(spark, plan, delivery, Cleaned(delivery.applied_to(sources)), changed, paths)
        if digests or before:
            sinks.replace_table(spark.createDataFrame(list({**before, **digests}.items()), _DIGESTS),
                                _digests_path(plan.root, plan.build_id))
        counts = commit_build(spark, plan, paths, known)
    return spark.createDataFrame([(name, SOURCE_OF[name] in changed, counts[name]) for name in STAR_TABLES],
                                 "table_name STRING, source_changed BOOLEAN, row_count BIGINT")


def _publish_changes(spark: SparkSession, plan: BuildPlan, delivery: Delivery, cleaned: Cleaned, changed: set[str],
                     paths: dict[str, list[str]]) -> None:
    """Writes what has changed and brings ``paths``, the folders of every table, up to date."""
    new_orders = spark.read.parquet(*paths[FACT]).limit(0)
    if "order_rows" in changed:
        added = delivery.added.get("order_rows")
        new_orders = sinks.stage(spark, cleaned.orders if added is None else clean_orders(added), plan.published(FACT))
        paths[FACT] = [*(paths[FACT] if added is not None else []), plan.published(FACT)]
    orders = spark.read.parquet(*paths[FACT])
    rebuilt = {name: sinks.stage(spark, df, plan.staged(name)) for name, df in cleaned_dimensions(cleaned).items()
               if SOURCE_OF[name] in changed}
    bad = stage_bad_keys(spark, plan, rebuilt)
    if rebuilt:
        sinks.stage(spark, quarantined_keys(rebuilt, bad), plan.staged("quarantine_keys"))
    for fk in FOREIGN_KEYS:
        folder = plan.published(fk.dimension)
        if fk.dimension in rebuilt:
            paths[fk.dimension] = publish_dimension(spark, fk, rebuilt[fk.dimension], orders, folder, bad[fk.dimension])
        elif "order_rows" in changed:
            kept = spark.read.parquet(*paths[fk.dimension])
            sinks.stage(spark, stub_rows(new_orders, fk.fact_column, kept, fk.dimension_key), f"{folder}/stubs")
            paths[fk.dimension] = [*paths[fk.dimension], f"{folder}/stubs"]
    dims = {name: spark.read.parquet(*paths[name]) for name in DIMENSION_KEYS}
    # Earlier order rows were checked against the dimensions that have only grown.
    if rebuilt:
        verify_keys(orders, {name: dims[name] for name in rebuilt})
    kept_dims = {name: df for name, df in dims.items() if name not in rebuilt}
    if kept_dims:
        verify_keys(new_orders, kept_dims)
