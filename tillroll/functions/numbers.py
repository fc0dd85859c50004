"""Numeric expressions: guarded parsing, NumPy-style rounding, prices and product weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.text import _col, full_match, remap_values, remove_pattern, strip_chars

# A plain decimal: optional sign, digits with an optional point and fraction, or a bare fraction.
# Spark's own casts also read forms such as ``1d``, ``0x1p3`` or ``NaN``, which must stay null.
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal, else null."""
    c = _col(c)
    return F.when(full_match(c, PLAIN_DECIMAL), c.try_cast("double"))


def round_half_even(c: Column | str, places: int) -> Column:
    """Rounds to ``places`` decimals the way NumPy does: scale, round half to even, unscale.

    This differs from Spark's ``round``/``bround`` on values such as 1.015, whose scaled binary
    value falls below the tie.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def parse_rounded(c: Column | str, places: int) -> Column:
    """Plain decimal text, rounded half to even to ``places`` decimals; else null."""
    return round_half_even(parse_number(c), places)


def parse_price(c: Column | str, currency: str = "£") -> Column:
    """Price text: currency signs trimmed from both ends, parsed, rounded to 2 places.

    Thousands separators make the value unreadable, so ``£1,049.00`` is null.
    """
    return parse_rounded(strip_chars(c, currency), 2)


def whole_in_range(n: Column | str, low: int, high: int) -> Column:
    """A parsed number as an int when it is whole and within ``[low, high]``, else null.

    ``n`` should be a column reference: it is read three times.
    """
    n = _col(n)
    return F.when(n.between(low, high) & (n == F.floor(n)), n.cast("int"))


def keep_whole_in_range(c: Column | str, low: int, high: int) -> Column:
    """Parses a plain decimal and keeps it as an int when whole and within ``[low, high]``.

    ``7.0`` passes as 7, ``7.5`` does not. Jobs that parse many rows should stage
    :func:`parse_number` as a column and apply :func:`whole_in_range` to it.
    """
    return whole_in_range(parse_number(c), low, high)


def truncate_to_long(c: Column | str) -> Column:
    """Double to integer, toward zero."""
    return _col(c).cast("long")


def weight_unit(raw: Column | str) -> Column:
    """The unit text of a free-text weight.

    Digits and ``. , / -`` are removed and spaces stay, so ``500 g`` has unit `` g``; only the
    exact texts `` x g`` and ``g `` fold to ``g``.
    """
    unit = remove_pattern(raw, r"[0-9.,/-]+")
    return remap_values(unit, rules.UNIT_FOLDS)


def with_weight_in_kg(df: DataFrame, raw: str = "weight", out: str = "weight",
                      unit_out: str | None = "unit") -> DataFrame:
    """Adds the kilograms of a free-text weight column (and its unit text).

    The amount: lower-case ``x`` marks a multipack and becomes ``-``; white space, ASCII letters
    and ``$`` are deleted; the first two ``-`` separated parts ``a`` and ``b`` (each rounded half
    to even to 2 places) give ``a * b`` when ``b > 0``, else ``a``, rounded to 2 places. A
    missing ``b`` counts as 0; a present part that is not a plain decimal makes the weight null.
    The amount is divided by the unit's divisor (grams and millilitres by 1000, ounces by
    35.274; any other unit counts as kilograms) and rounded half to even to 3 places.

    Each intermediate value is its own column, so no parsed value is evaluated twice.
    """
    text = F.replace(F.col(raw), F.lit("x"), F.lit("-"))
    text = remove_pattern(remove_pattern(text, r"(?U)\s+"), r"[a-zA-Z$]+")
    parts = F.split(text, "-", -1)
    staged = df.withColumns({"_unit": weight_unit(raw), "_a_text": F.get(parts, 0),
                             "_b_text": F.get(parts, 1)})
    staged = staged.withColumns({
        "_a": parse_rounded("_a_text", 2),
        "_b": parse_rounded("_b_text", 2),
    })
    readable = F.col("_a").isNotNull() & (F.col("_b_text").isNull() | F.col("_b").isNotNull())
    factor = F.when(F.coalesce(F.col("_b"), F.lit(0.0)) > 0, F.col("_b")).otherwise(F.lit(1.0))
    staged = staged.withColumn("_qty", F.when(readable, round_half_even(F.col("_a") * factor, 2)))
    converted = F.col("_qty")
    for name, divisor in rules.UNIT_DIVISORS:
        converted = F.when(F.col("_unit") == F.lit(name), F.col("_qty") / F.lit(divisor)).otherwise(converted)
    staged = staged.withColumn(out, round_half_even(converted, 3))
    if unit_out:
        staged = staged.withColumn(unit_out, F.col("_unit"))
    return staged.drop("_unit", "_a_text", "_b_text", "_a", "_b", "_qty")


def within_smallint(c: Column | str) -> Column:
    """True when the value fits a 16-bit signed integer; null for null."""
    c = _col(c)
    return c.between(-32768, 32767)
