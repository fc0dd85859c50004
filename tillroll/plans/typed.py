"""Warehouse types: casting the published star to its declared column types.

The published star keeps wide types (text, long integers); :func:`conform_table` casts a table to
the bounded types of the warehouse schema, and :func:`type_violations` lists the values that
cannot take them. In strict mode one offending value fails the job, as a typed load would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.text import bounded_text, full_match

# Declared column types of the warehouse tables: ("uuid",), ("varchar", n), ("char", n),
# ("smallint",) or a Spark type name. Columns not named keep their type.
WAREHOUSE_TYPES: dict[str, dict[str, tuple]] = {
    "orders_table": {"date_uuid": ("uuid",), "user_uuid": ("uuid",), "card_number": ("varchar", 25),
                     "store_code": ("varchar", 15), "product_code": ("varchar", 15),
                     "product_quantity": ("smallint",)},
    "dim_users": {"first_name": ("varchar", 255), "last_name": ("varchar", 255), "date_of_birth": ("date",),
                  "country_code": ("varchar", 2), "user_uuid": ("uuid",), "join_date": ("date",)},
    "dim_store_details": {"longitude": ("double",), "locality": ("varchar", 255), "store_code": ("varchar", 15),
                          "staff_numbers": ("smallint",), "opening_date": ("date",),
                          "store_type": ("varchar", 255), "latitude": ("double",),
                          "country_code": ("varchar", 2), "continent": ("varchar", 255)},
    "dim_products": {"product_price": ("double",), "weight": ("double",), "ean": ("varchar", 20),
                     "product_code": ("varchar", 15), "date_added": ("date",), "uuid": ("uuid",),
                     "still_available": ("boolean",), "weight_class": ("varchar", 20)},
    "dim_date_times": {"month": ("char", 2), "year": ("char", 4), "day": ("char", 2),
                       "time_period": ("varchar", 15), "date_uuid": ("uuid",)},
    "dim_card_details": {"card_number": ("varchar", 25), "expiry_date": ("varchar", 5),
                         "date_payment_confirmed": ("date",)},
}

_HEX32 = "[0-9a-f]{32}"
_BARE_UUID = (r"(?:[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
              r"|[0-9a-fA-F]{32})")
# What a UUID column accepts: 32 hex digits in any case, hyphens either absent or in the
# 8-4-4-4-12 places, and braces around all of it or none.
UUID_TEXT = rf"(?:{_BARE_UUID}|\{{{_BARE_UUID}\}})"


def canonical_uuid(c: Column) -> Column:
    """Lower-case hyphenated UUID of text in any accepted form; null when it is not a UUID."""
    hexes = F.regexp_replace(F.lower(c), r"[{}\-]", "")
    grouped = F.regexp_replace(hexes, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(full_match(c, UUID_TEXT) & full_match(hexes, _HEX32), grouped)


def _typed(c: Column, spec: tuple) -> tuple[Column, Column]:
    """The typed value and a flag that is true when a non-null value cannot take the type."""
    kind = spec[0]
    if kind == "uuid":
        v = canonical_uuid(c)
    elif kind in ("varchar", "char"):
        source = c.cast("int").cast("string") if kind == "char" else c.cast("string")
        v = bounded_text(F.coalesce(source, c.cast("string")), spec[1])
    elif kind == "smallint":
        v = c.try_cast("short")
    else:
        v = c.try_cast(kind)
    return v, c.isNotNull() & v.isNull()


def conform_table(df: DataFrame, table: str, strict: bool = True) -> DataFrame:
    """``df`` with its columns cast to the warehouse types of ``table``.

    Strict mode fails on the first value that cannot take its type; otherwise such values
    become null.
    """
    spec = WAREHOUSE_TYPES[table]
    cols = []
    for name in df.columns:
        if name not in spec:
            cols.append(F.col(name))
            continue
        value, bad = _typed(F.col(name), spec[name])
        if strict:
            msg = F.concat(F.lit(f"{table}.{name} cannot take its type: "), F.col(name).cast("string"))
            value = F.when(bad, F.raise_error(msg)).otherwise(value)
        cols.append(value.alias(name))
    return df.select(*cols)


def type_violations(df: DataFrame, table: str, row_ref: str) -> DataFrame:
    """Values of ``df`` that cannot take their warehouse type: ``table_name, column_name, row_ref, value``."""
    parts = []
    for name, spec in WAREHOUSE_TYPES[table].items():
        if name not in df.columns:
            continue
        _, bad = _typed(F.col(name), spec)
        parts.append(df.where(bad).select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                                          F.col(row_ref).alias("row_ref"), F.col(name).cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_rows(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the warehouse types of ``table``, with ``_refused`` and ``_cut``.

    ``_refused`` names the columns whose value doesn't fit, ``_cut`` counts the values that lost characters.
    """
    spec = WAREHOUSE_TYPES[table]
    cols, bad, cut = [], [], []
    for name in df.columns:
        if name not in spec:
            cols.append(F.col(name))
            continue
        value, unfit = _typed(F.col(name), spec[name])
        cols.append(value.alias(name))
        bad.append(F.when(unfit, F.lit(name)))
        if spec[name][0] == "varchar":
            cut.append(F.coalesce((F.length(name) > spec[name][1]).cast("int"), F.lit(0)))
    return df.select(*cols, F.array_compact(F.array(*bad)).alias("_refused"), sum(cut, F.lit(0)).alias("_cut"),
                     F.to_json(F.struct(*df.columns)).alias("_row"))


def load_typed_table(df: DataFrame, table: str, path: str, quarantine: str) -> tuple[str, int, int, int]:
    """Writes the rows that fit to ``path`` and the others, as JSON with the columns at fault, to ``quarantine``.

    Returns the table's name, the rows loaded and refused, and how many values of loaded rows were cut. These are
    counted while the rows are written.
    """
    fits = F.size("_refused") == 0
    seen = Observation()
    rows = typed_rows(df, table).observe(seen, F.count_if(fits).alias("loaded"), F.count_if(~fits).alias("refused"),
                                         F.coalesce(F.sum(F.when(fits, F.col("_cut"))), F.lit(0)).alias("cut"))
    rows.where(fits).drop("_refused", "_cut", "_row").write.mode("overwrite").parquet(path)
    # Most loads refuse nothing; then the quarantine is written empty without another pass.
    refused = typed_rows(df, table).where(~fits) if seen.get["refused"] else rows.limit(0)
    refused.select(F.lit(table).alias("table_name"), F.col("_refused").alias("columns"),
                                              F.col("_row").alias("row")).write.mode("overwrite").parquet(quarantine)
    return table, seen.get["loaded"], seen.get["refused"], seen.get["cut"]
