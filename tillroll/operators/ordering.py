"""Global-order operators that avoid a single-partition window.

A window without ``PARTITION BY`` moves every row to one task. Here rows are bucketed by a
monotone function of the sort key, ordered inside each bucket, and the bucket edges are stitched
with a one-row-per-bucket summary. Equal sort keys are collapsed by an aggregation first, so a
key shared by a large share of the rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bucket, in seconds. A bucket holds at most this many distinct instants at
# one-second resolution, and the summary has one row per non-empty hour of the data's span.
TIME_BUCKET_SECONDS = 3600


def _time_bucket(ts: Column, width: int) -> Column:
    """Zone-free bucket number of a zone-free timestamp; monotone in the timestamp."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.floor(F.timestamp_diff("SECOND", epoch, ts) / F.lit(width)).cast("long")


def previous_distinct_instant(instants: DataFrame, ts_col: str,
                              width: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """For a frame of distinct instants, adds ``previous_ts``: the greatest smaller instant.

    The earliest instant gets null.
    """
    staged = instants.withColumn("_b", _time_bucket(F.col(ts_col), width))
    inside = F.lag(ts_col).over(Window.partitionBy("_b").orderBy(ts_col))
    staged = staged.withColumn("_prev_in_bucket", inside)
    tops = staged.groupBy("_b").agg(F.max(ts_col).alias("_top"))
    tops = tops.select("_b", F.lag("_top").over(Window.orderBy("_b")).alias("_prev_bucket_top"))
    out = staged.join(tops, on="_b", how="inner")
    return out.select(*instants.columns,
                      F.coalesce("_prev_in_bucket", "_prev_bucket_top").alias("previous_ts"))


def previous_in_order(df: DataFrame, ts_col: str, id_col: str,
                      width: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Adds ``previous_ts``, the ``ts_col`` of the row just before in global ``ts_col`` order.

    Among rows with equal instants the one with the smallest ``id_col`` comes first and takes the
    previous distinct instant; the others follow it, so their previous instant is their own.
    ``id_col`` must be unique. Rows with null ``ts_col`` must be removed beforehand.
    """
    instants = df.groupBy(ts_col).agg(F.min(id_col).alias("_first_id"))
    linked = previous_distinct_instant(instants, ts_col, width)
    out = df.join(linked, on=ts_col, how="inner")
    prev = F.when(F.col(id_col) == F.col("_first_id"), F.col("previous_ts")).otherwise(F.col(ts_col))
    return out.select(*df.columns, prev.alias("previous_ts"))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in the given order; planned as a partial top-k, no full sort."""
    return df.orderBy(*order).limit(k)


# Order values per bucket of :func:`running_max_before`; the order column is unique, so a bucket
# never holds more rows than this.
ORDER_BUCKET = 1 << 20


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       bucket_width: int = ORDER_BUCKET) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` of all rows earlier in ``order_col`` order.

    The first row gets null. ``order_col`` must be a unique integer. Each range of
    ``bucket_width`` order values is scanned by a window of its own; a one-row-per-range summary
    carries the maximum of all earlier ranges.
    """
    staged = df.withColumn("_b", F.expr(f"`{order_col}` div {int(bucket_width)}"))
    inside = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_in", F.max(value_col).over(inside))
    tops = staged.groupBy("_b").agg(F.max(value_col).alias("_top"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("_b", F.max("_top").over(earlier).alias("_before"))
    out = staged.join(tops, on="_b", how="inner")
    return out.select(*df.columns, F.greatest("_in", "_before").alias(out_col))


def rank_desc_within(df: DataFrame, part_col: str, value_col: str, out_col: str,
                     buckets: int = 256, accuracy: int = 10000) -> DataFrame:
    """Adds ``out_col``: 1 plus the number of rows of the same ``part_col`` with a greater value.

    Rows with a null value rank after all others, sharing 1 plus the number of non-null rows.
    No task ever holds a whole partition: equal values are first counted as one row each, the
    distinct values are cut into ``buckets`` ranges by approximate quantiles per partition, a
    running count over the ranges (a handful of rows per partition) gives each range its offset,
    and a window inside each range ranks its values. Rows meet their value's rank by a join on
    the value, where adaptive execution splits hot values.
    """
    values = df.where(F.col(value_col).isNotNull()).groupBy(part_col, value_col) \
        .agg(F.count(F.lit(1)).alias("_c"))
    cuts = values.groupBy(part_col).agg(
        F.percentile_approx(F.col(value_col).cast("double"),
                            [i / buckets for i in range(1, buckets)], accuracy).alias("_cuts"))
    v = values.join(cuts, on=part_col)
    # Range number, larger values in higher ranges; equal values always share a range.
    v = v.withColumn("_r", F.size(F.filter("_cuts", lambda x: x < F.col(value_col).cast("double"))))
    sizes = v.groupBy(part_col, "_r").agg(F.sum("_c").alias("_n"))
    above = Window.partitionBy(part_col).orderBy(F.col("_r").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(part_col, "_r", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"))
    inside = Window.partitionBy(part_col, "_r").orderBy(F.col(value_col).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    v = v.withColumn("_in", F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    ranked = v.join(sizes, on=[part_col, "_r"]).select(
        part_col, value_col, (F.col("_above") + F.col("_in") + 1).alias("_rank"))
    totals = values.groupBy(part_col).agg(F.sum("_c").alias("_total"))
    out = df.join(ranked, on=[part_col, value_col], how="left").join(totals, on=part_col, how="left")
    rank = F.when(F.col(value_col).isNotNull(), F.col("_rank")).otherwise(F.coalesce("_total", F.lit(0)) + 1)
    return out.select(*df.columns, rank.cast("int").alias(out_col))
