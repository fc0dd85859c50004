"""Labelling expressions: availability flags, weight classes and sales channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import rules
from tillroll.functions.text import _col


def availability_flag(c: Column | str) -> Column:
    """True for the still-available labels, false for ``Removed``, null for anything else."""
    c = _col(c)
    return (F.when(c.isin(list(rules.AVAILABLE_TRUE)), F.lit(True))
            .when(c.isin(list(rules.AVAILABLE_FALSE)), F.lit(False)))


def weight_class(weight_kg: Column | str) -> Column:
    """Delivery band of a weight in kilograms; a null weight needs a truck."""
    w = _col(weight_kg)
    mid_lo, mid_hi = rules.MID_SIZED_RANGE
    heavy_lo, heavy_hi = rules.HEAVY_RANGE
    return (F.when(w < rules.LIGHT_BELOW, F.lit("Light"))
            .when(w.between(mid_lo, mid_hi), F.lit("Mid_Sized"))
            .when(w.between(heavy_lo, heavy_hi), F.lit("Heavy"))
            .otherwise(F.lit(rules.WEIGHT_CLASS_OTHER)))


def sales_channel(store_type: Column | str) -> Column:
    """``Offline`` for a known physical store type, ``Web`` otherwise (unknown stores included)."""
    t = _col(store_type)
    return (F.when(t.isNotNull() & (t != F.lit(rules.WEB_STORE_TYPE)), F.lit(rules.CHANNEL_OFFLINE))
            .otherwise(F.lit(rules.CHANNEL_WEB)))


def label_country(code: Column | str, kept=("DE", "US"), default: str = "GB") -> Column:
    """Keeps the listed country codes and labels every other code, null included, as ``default``."""
    c = _col(code)
    out = F.lit(default)
    for k in reversed(kept):
        out = F.when(c == F.lit(k), F.lit(k)).otherwise(out)
    return out
