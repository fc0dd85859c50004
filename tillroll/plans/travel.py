"""Finds cards used in two stores that nobody could have travelled between in time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.models import EARTH_RADIUS_KM
from tillroll.plans.sales import dated_sales
from tillroll.plans.warehouse import Star

LEAST_KM = 50.0
MOST_KM_PER_HOUR = 900.0


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """The distance of two places on a sphere, given in degrees."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    hav = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(other_longitude - longitude) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(hav)))


def card_uses(star: Star) -> DataFrame:
    """Each card's distinct stores and instants of sale, where the store's place is known."""
    rows = dated_sales(star, product=(), store=("latitude", "longitude"))
    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return rows.where(placed & F.col("card_number").isNotNull()) \
        .select("card_number", "store_code", "sale_ts", "latitude", "longitude").distinct()


def impossible_card_travel(uses: DataFrame, least_km: float = LEAST_KM, km_per_hour: float = MOST_KM_PER_HOUR) -> DataFrame:
    """Pairs of :func:`card_uses` at least ``least_km`` apart that ``km_per_hour`` can't join in the time between.

    No two places are further apart than half the way round the earth, so only uses within the time
    that takes can pair up. Time is cut into spans of that length and a use meets those of its own
    and the next span, which also spreads a card used very often over many tasks.
    """
    # Counted from calendar parts, so the session's time zone has no say.
    second = F.unix_date(F.col("sale_ts").cast("date")).cast("long") * 86400 + F.hour("sale_ts") * 3600 \
        + F.minute("sale_ts") * 60 + F.second("sale_ts")
    span = math.ceil(math.pi * EARTH_RADIUS_KM / km_per_hour * 3600)
    use = F.struct("sale_ts", "store_code", second.alias("second"), "latitude", "longitude")
    spans = uses.select("card_number", F.floor(second / span).alias("span"), use.alias("use"))
    first = spans.select("card_number", F.explode(F.array("span", F.col("span") + 1)).alias("span"), F.col("use").alias("first"))
    second_use = spans.withColumnRenamed("use", "second")
    km = great_circle_km(F.col("first.latitude"), F.col("first.longitude"), F.col("second.latitude"), F.col("second.longitude"))
    seconds = F.col("second.second") - F.col("first.second")
    in_order = (seconds > 0) | ((seconds == 0) & (F.col("first.store_code") < F.col("second.store_code")))
    return first.join(second_use, ["card_number", "span"]).where(in_order & (F.col("first.store_code") != F.col("second.store_code"))) \
        .select("card_number", F.col("first.sale_ts").alias("first_ts"), F.col("first.store_code").alias("first_store"),
                F.col("second.sale_ts").alias("second_ts"), F.col("second.store_code").alias("second_store"),
                km.alias("distance_km"), seconds.alias("seconds")) \
        .where((F.col("distance_km") >= least_km) & (F.col("distance_km") > km_per_hour * F.col("seconds") / 3600))
