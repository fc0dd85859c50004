"""Key integrity operators for a star schema: primary keys, foreign keys and backfill.

Every check is an aggregation or an anti-join and returns the violations as a DataFrame, so it
runs distributed and an empty result means the rule holds. Keys compare exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.rows import conform_to_schema, union_by_name


@dataclass(frozen=True)
class ForeignKey:
    """A fact column that must name a row of a dimension by its key."""

    fact_column: str
    dimension: str
    dimension_key: str


_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# Longer than a UUID's bytes, so no other text can look like one.
_OTHER = "X'" + "00" * 17 + "'"


def packed_key(df: DataFrame, key: str) -> Column:
    """The key in a form that takes less room in a shuffle: a UUID as its 16 bytes.

    Different keys stay different, null stays null, and :func:`unpacked_key` gives the key back. Keys that are
    no text stay as they are.
    """
    if not isinstance(df.schema[key].dataType, T.StringType):
        return F.col(key)
    text = F.col(key)
    return F.when(text.rlike(_UUID), F.unhex(F.translate(text, "-", ""))) \
        .otherwise(F.concat(F.expr(_OTHER), text.cast("binary")))


def unpacked_key(df: DataFrame, key: str) -> Column:
    """The key that :func:`packed_key` packed."""
    if not isinstance(df.schema[key].dataType, T.BinaryType):
        return F.col(key)
    uuid = F.regexp_replace(F.lower(F.hex(key)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(F.octet_length(key) == 16, uuid).otherwise(F.expr(f"substring(`{key}`, 18)").cast("string"))


def key_counts(dim: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null included), combined map-side so hot values stay cheap."""
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def bad_primary_keys(dim: DataFrame, key: str) -> DataFrame:
    """Key values that are null or carried by two or more rows, with their row counts."""
    counts = key_counts(dim.select(packed_key(dim, key).alias(key)), key)
    bad = counts.where(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.select(unpacked_key(bad, key).alias(key), "rows")


def rows_with_valid_key(dim: DataFrame, key: str) -> DataFrame:
    """Rows whose key is non-null and carried by no other row; no winner is picked for repeats.

    One aggregation per key does it: a key seen once has exactly one row, whose values are the
    group's only values. Partial aggregation keeps a repeated hot key cheap, and the dimension
    is read once, with no join back.
    """
    others = [c for c in dim.columns if c != key]
    grouped = dim.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.any_value(c).alias(c) for c in others])
    return grouped.where(F.col("_rows") == 1).select(*dim.columns)


def unique_rows_after_merging_copies(rows: DataFrame, key: str, ordinal: str) -> DataFrame:
    """The rows that keep a unique, non-null key once exact copies are merged, without ``ordinal``.

    Equivalent to merging rows equal in every column but ``ordinal`` and then keeping the rows
    whose key is carried once, but done in one aggregation per key: a key survives exactly when
    all its rows agree, that is when the least and greatest of their values are the same row.
    Nulls compare equal, as they do when copies are merged.
    """
    others = [c for c in rows.columns if c not in (key, ordinal)]
    values = F.struct(*others)
    grouped = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    kept = grouped.where(F.col("_lo") == F.col("_hi"))
    return kept.select(*[F.col(key) if c == key else F.col(f"_lo.`{c}`").alias(c)
                         for c in rows.columns if c != ordinal])


def rows_with_bad_key(dim: DataFrame, key: str, bad: DataFrame | None = None) -> DataFrame:
    """Rows whose key is null or repeated: the complement of :func:`rows_with_valid_key`.

    ``bad`` saves finding the keys again: the written result of :func:`bad_primary_keys`.
    """
    return _by_bad_key(dim, key, bad_primary_keys(dim, key) if bad is None else bad, "left_semi")


def rows_without_bad_key(dim: DataFrame, key: str, bad: DataFrame) -> DataFrame:
    """The rows of :func:`rows_with_valid_key`, given the written result of :func:`bad_primary_keys`.

    Such keys are few as a rule, and then the rows aren't shuffled.
    """
    return _by_bad_key(dim, key, bad, "left_anti")


def _by_bad_key(dim: DataFrame, key: str, bad: DataFrame, how: str) -> DataFrame:
    keys = bad.select(F.col(key).alias("_bad"))
    return dim.join(keys, F.col(key).eqNullSafe(F.col("_bad")), how)


def key_faults(dim: DataFrame, key: str, fact: DataFrame, column: str) -> DataFrame:
    """Keys that are null or repeated in ``dim``, and keys of ``fact`` that it lacks, found in one pass.

    ``key_value`` is packed by :func:`packed_key`.
    """
    keys = dim.select(packed_key(dim, key).alias("key_value"), F.lit(1).alias("dim_rows"))
    named = fact.where(F.col(column).isNotNull()).select(packed_key(fact, column).alias("key_value"), F.lit(0).alias("dim_rows"))
    return keys.unionByName(named).groupBy("key_value").agg(F.sum("dim_rows").alias("dim_rows")) \
        .where(F.col("key_value").isNull() | (F.col("dim_rows") != 1))


def fact_key_counts(fact: DataFrame, column: str) -> DataFrame:
    """Fact rows per non-null key value."""
    return (fact.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("fact_rows")))


def orphan_keys(fact: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct non-null fact key values absent from the dimension, with their fact row counts."""
    counts = fact_key_counts(fact, column)
    keys = dim.select(F.col(dim_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    return counts.join(keys, on=column, how="left_anti")


def foreign_key_violations(fact: DataFrame, dims: dict[str, DataFrame],
                           keys: Sequence[ForeignKey]) -> DataFrame:
    """One row per fact column and orphan key value: ``fact_column, key_value, fact_rows``."""
    parts = []
    for fk in keys:
        orphans = orphan_keys(fact, fk.fact_column, dims[fk.dimension], fk.dimension_key)
        parts.append(orphans.select(F.lit(fk.fact_column).alias("fact_column"),
                                    F.col(fk.fact_column).alias("key_value"),
                                    F.col("fact_rows")))
    return union_by_name(*parts)


def stub_rows(fact: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """One key-only row in the dimension's schema for each orphan fact key; other columns null."""
    wanted = fact.where(F.col(column).isNotNull()).select(packed_key(fact, column).alias(dim_key)).distinct()
    orphans = wanted.join(dim.select(packed_key(dim, dim_key).alias(dim_key)), on=dim_key, how="left_anti")
    return conform_to_schema(orphans.select(unpacked_key(orphans, dim_key).alias(dim_key)), dim.schema)


def with_stubs(fact: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """The dimension plus a stub for every orphan fact key, so every lookup finds a row.

    A full join with the stubs of all fact keys computes the dimension once; finding the orphans first would do so twice.
    """
    stubs = stub_rows(fact, column, dim.limit(0), dim_key)
    return dim.join(stubs.select(dim_key), dim_key, "full").select(*dim.columns)


def key_coverage(fact: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows with a null key, a known key and an unknown key, as one row.

    Fact keys are counted per value first, so the join sees one row per distinct key.
    """
    per_key = fact.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    known = dim.select(F.col(dim_key).alias(column)).where(F.col(column).isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    joined = per_key.join(known, on=column, how="left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("n"))), F.lit(0)).alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNotNull() & F.col("_known").isNull(), F.col("n"))),
                   F.lit(0)).alias("orphan_rows"),
    ).select(F.lit(column).alias("fact_column"), "null_rows", "matched_rows", "orphan_rows")
