"""Row-level table operators: required columns, de-duplication, renumbering and stacking.

Source order is carried by an explicit ordinal column (the source's own row label), never by
partition layout. Every operator here is skew-safe: de-duplication is an aggregation, so a
group of copies holding a large share of all rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ordinals per renumbering bucket. Ordinals are unique, so a bucket never holds more rows
# than this, whatever the data's skew.
RENUMBER_BUCKET = 1 << 20


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops a row when any listed column is null."""
    return df.dropna(how="any", subset=list(cols))


def first_ordinals(df: DataFrame, key: str, ordinal: str) -> DataFrame:
    """The lowest ordinal of each key value (null keys form one group), one column.

    Found by an aggregation that is combined before the shuffle, so a hot key costs one partial
    row per task.
    """
    return df.groupBy(key).agg(F.min(ordinal).alias(ordinal)).select(ordinal)


def keep_first_per_key(df: DataFrame, key: str, ordinal: str) -> DataFrame:
    """Keeps the row with the lowest ordinal of each key value; null keys form one group.

    The rows are kept by a semi-join on the unique ordinal.
    """
    return df.join(first_ordinals(df, key, ordinal), on=ordinal, how="left_semi")


def dedupe_rows(df: DataFrame, ordinal: str) -> DataFrame:
    """Drops rows equal in every column but ``ordinal``, keeping the lowest ordinal.

    Nulls compare equal. Column order is preserved.
    """
    data_cols = [c for c in df.columns if c != ordinal]
    kept = df.groupBy(*data_cols).agg(F.min(ordinal).alias(ordinal))
    return kept.select(*df.columns)


def rows_not_in(df: DataFrame, kept: DataFrame, ordinal: str) -> DataFrame:
    """Rows of ``df`` whose ordinal is absent from ``kept``."""
    return df.join(kept.select(ordinal), on=ordinal, how="left_anti")


def dense_row_index(df: DataFrame, ordinal: str, out_col: str = "index",
                    bucket_width: int = RENUMBER_BUCKET) -> DataFrame:
    """Numbers rows ``0..n-1`` in ordinal order without moving all rows to one partition.

    Rows are cut into ordinal ranges of ``bucket_width``; each range is numbered by a window
    partitioned by range, and a per-range running count (one row per range) supplies the offset.
    The ordinal must be unique and non-null. ``out_col`` replaces ``ordinal`` in place.
    """
    bucket = F.expr(f"`{ordinal}` div {int(bucket_width)}")
    staged = df.withColumn("_bucket", bucket)
    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy(ordinal)) - 1
    numbered = staged.withColumn("_pos", in_bucket)
    sizes = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    out = numbered.join(offsets, on="_bucket", how="inner")
    cols = [(F.col("_offset") + F.col("_pos")).cast("long").alias(out_col) if c == ordinal else F.col(c)
            for c in df.columns]
    return out.select(*cols)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stacks frames by column name, filling missing columns with nulls and keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects ``df`` onto ``schema``: named columns cast to its types, the others typed nulls."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def insert_select(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Appends ``rows`` to ``target``; columns ``rows`` lacks are null in the appended rows."""
    return target.unionByName(conform_to_schema(rows, target.schema))


def renamed(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames columns, keeping their positions."""
    return df.withColumnsRenamed(mapping)


def dropped(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drops the listed columns when present."""
    return df.drop(*[c for c in cols if c in df.columns])
