"""What differs between two builds of the star: changed rows for copies that follow it, and restated sales."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import bad_primary_keys, with_stubs
from tillroll.operators.rows import union_by_name
from tillroll.plans.cleaning import Cleaned, clean_orders
from tillroll.plans.incremental import SOURCE_OF, Delivery
from tillroll.plans.sales import enrich, line_sales
from tillroll.plans.warehouse import DIMENSION_KEYS, FACT, FOREIGN_KEYS, STAR_TABLES, Star
from tillroll.sources.raw import RawSources

KEYS = {FACT: "level_0", **DIMENSION_KEYS}

_AMOUNT = "decimal(28,2)"


# ---------------------------------------------------------------- rows

def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that are ``inserted``, ``deleted`` or ``updated`` in ``new``: ``<key>, change, changed_columns, row``.

    ``key`` is unique and never null in both tables. ``row`` is the whole new row, null for deleted
    ones. Two nulls are equal. ``index`` only numbers the rows of one build, so it is left out.
    """
    values = sorted(c for c in new.columns if c not in (key, "index"))
    sides = [df.select(key, F.struct(*values).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    differing = F.array_compact(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted") \
        .when(F.size(differing) > 0, "updated")
    row = F.when(F.col("new").isNotNull(), F.struct(key, *[F.col("new")[c].alias(c) for c in values]))
    return sides[0].join(sides[1], key, "full").withColumn("change", change).where("change IS NOT NULL").select(
        key, "change", F.when(F.col("change") == "updated", differing).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"), row.alias("row"))


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` brought up to date with :func:`table_changes`; applying them again changes nothing."""
    kept = table.drop("index").join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.where("change <> 'deleted'").select("row.*"))


def star_changes(old: Star, new: Star) -> dict[str, DataFrame]:
    """The changes of every table of the star, stubs included."""
    return {name: table_changes(old.table(name), new.table(name), KEYS[name]) for name in STAR_TABLES}


def order_keys(orders: DataFrame) -> DataFrame:
    """The dimension keys that order rows name, each once: ``dimension, key_value``."""
    keys = [F.struct(F.lit(fk.dimension).alias("dimension"), F.col(fk.fact_column).alias("key_value")) for fk in FOREIGN_KEYS]
    return orders.select(F.inline(F.array(*keys))).where("key_value IS NOT NULL").distinct()


def touched_keys(old: Star, new: Star, delivery: Delivery) -> DataFrame:
    """Dimension keys whose row ``delivery`` may have changed, each once: ``dimension, key_value, ordered``.

    ``ordered`` tells whether its order rows name the key. The row of a sale time depends on the records with its key
    alone, so added records touch no other; if another source has changed, all keys of its dimension count.
    """
    parts = []
    if "order_rows" in delivery.added:
        parts.append(order_keys(clean_orders(delivery.added["order_rows"])).withColumn("ordered", F.lit(True)))
    for name, key in DIMENSION_KEYS.items():
        source = SOURCE_OF[name]
        if source == "order_times" and source in delivery.added:
            rows = [delivery.added[source]]
        else:
            rows = [star.lookup(name) for star in (old, new) if source in delivery.replaced or source in delivery.added]
        parts += [df.select(F.lit(name).alias("dimension"), F.col(key).alias("key_value"), F.lit(False).alias("ordered")) for df in rows]
    return union_by_name(*parts).groupBy("dimension", "key_value").agg(F.max("ordered").alias("ordered"))


def delivered_changes(old: Star, new: Star, sources: RawSources, delivery: Delivery,
                      write: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """What :func:`star_changes` finds between the stars before and after ``delivery``, from rows that it may have changed.

    ``old`` is the star over ``sources``. ``write`` keeps a table under a name and returns its written rows; it gets
    what several comparisons need, so that large tables are searched once.
    """
    if "order_rows" in delivery.replaced:
        return star_changes(old, new)
    touched = write("touched_keys", touched_keys(old, new, delivery))
    before = write("touched_order_keys", order_keys(old.orders).join(touched, ["dimension", "key_value"], "left_semi"))
    after = before.unionByName(touched.where("ordered").drop("ordered"))

    def keys_of(name: str) -> DataFrame:
        return touched.where(F.col("dimension") == name).select(F.col("key_value").alias(DIMENSION_KEYS[name]))

    stars = dict.fromkeys(DIMENSION_KEYS, (old, new))
    if "order_times" in delivery.added:
        times = write("touched_order_times", sources.order_times.join(keys_of("dim_date_times"), "date_uuid", "left_semi"))
        narrowed = RawSources(sources.spark, sources.folder, {**sources.overrides, "order_times": times})
        stars["dim_date_times"] = tuple(Star.derive(Cleaned(raw), with_index=False) for raw in (narrowed, delivery.applied_to(narrowed)))

    def dimension_changes(name: str, key: str) -> DataFrame:
        sides = [with_stubs(named.where(F.col("dimension") == name), "key_value", star.lookup(name).join(keys_of(name), key, "left_semi"), key)
                 for star, named in zip(stars[name], (before, after))]
        return table_changes(*sides, key)

    # Order rows whose number isn't unique are compared as well.
    number = KEYS[FACT]
    numbers = [bad_primary_keys(old.orders.select(number), number).select(number)]
    if "order_rows" in delivery.added:
        numbers.append(clean_orders(delivery.added["order_rows"]).select(number))
    compared = write("touched_orders", union_by_name(*numbers)).withColumnRenamed(number, "compared")
    orders = [star.orders.join(compared, F.col(number).eqNullSafe(F.col("compared")), "left_semi") for star in (old, new)]
    return {FACT: table_changes(*orders, number)} | {name: dimension_changes(name, key) for name, key in DIMENSION_KEYS.items()}


# ---------------------------------------------------------------- sales

def _amounts(star: Star, name: str) -> DataFrame:
    """Every order row's month of sale and exact amount, 0 where price or quantity is unknown."""
    rows = enrich(star, date=("year", "month"), product=("product_price",))
    amount = F.coalesce(line_sales().cast(_AMOUNT), F.lit(0).cast(_AMOUNT))
    return rows.select("level_0", F.struct(
        F.struct(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).alias("month"),
        amount.alias("amount")).alias(name))


def explain_sales_changes(old: Star, new: Star) -> DataFrame:
    """Each month's sales in both builds and what makes the difference.

    ``sales_before + new_orders + redated + repriced = sales_after``, to the cent. ``redated`` moves an
    order row's earlier amount from its old month to its new one; ``repriced`` is what its amount then
    changed by. An order row that is gone counts as a negative new one.
    """
    before, after = F.col("old.amount"), F.col("new.amount")
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    moved = had & has & ~F.col("old.month").eqNullSafe(F.col("new.month"))

    def part(month: str, **amounts: Column) -> Column:
        names = ("sales_before", "new_orders", "redated", "repriced", "sales_after")
        return F.struct(F.col(month).alias("month"), *[
            F.coalesce(amounts.get(n, F.lit(None)).cast(_AMOUNT), F.lit(0).cast(_AMOUNT)).alias(n) for n in names])

    leaving = part("old.month", sales_before=before, new_orders=F.when(~has, -before), redated=F.when(moved, -before))
    arriving = part("new.month", new_orders=F.when(~had, after), redated=F.when(moved, before),
                    repriced=F.when(had, after - before), sales_after=after)
    parts = _amounts(old, "old").join(_amounts(new, "new"), "level_0", "full") \
        .select(F.explode(F.array_compact(F.array(F.when(had, leaving), F.when(has, arriving)))).alias("part")).select("part.*")
    sums = [F.sum(c).cast("double").alias(c) for c in parts.columns if c != "month"]
    return parts.groupBy("month").agg(*sums).select("month.year", "month.month", *parts.columns[1:])
