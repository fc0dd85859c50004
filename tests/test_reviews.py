"""Lost dimension rows, impossible card travel and returning users."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from tillroll.operators.keys import ForeignKey
from tillroll.plans import orphans, quality, returning, travel
from tillroll.plans.cleaning import Cleaned
from tillroll.plans.warehouse import Star
from tillroll.sources.raw import RawSources


def test_first_cause_of_a_lost_row_counts(spark):
    orders = spark.createDataFrame([(k,) for k in ("fine", "twice", "dropped", "Spelt", "Spelt", "never", "", None)], "k string")
    dim = spark.createDataFrame([("fine",), ("twice",), ("twice",), (None,)], "k string")
    source = spark.createDataFrame([(1, None, "fine"), (2, None, "twice"), (3, None, "twice"), (4, None, "dropped"), (5, 1, "dropped"),
                                    (5, 2, "dropped"), (6, None, "DROPPED"), (7, None, "?? spelt"), (8, None, " ??SPELT\n"), (9, None, "?spelt")],
                                   "ordinal long, line_no int, source_key string")
    rejected = spark.createDataFrame([(4, None, "late"), (5, 1, "blank"), (5, 2, "late"), (2, None, "late")], "ordinal long, line_no int, reason string")
    got = orphans._explained(ForeignKey("k", "dim", "k"), orders, dim, source, rejected).collect()
    assert {(r.key_value, r.fact_rows, r.cause, tuple(r.reasons), r.source_key) for r in got} == {
        ("twice", 1, "ambiguous", (), None), ("dropped", 1, "rejected", ("blank", "late"), None),
        # White space goes before question marks do, so "?? spelt" keeps its blank and differs.
        ("Spelt", 2, "misspelt", (), " ??SPELT\n"), ("never", 1, "missing", (), None), ("", 1, "missing", (), None)}


def test_every_stub_is_explained_once(spark, data_root):
    cleaned = Cleaned(RawSources(spark, os.path.join(data_root, "odd")))
    got = orphans.explain_orphan_keys(cleaned, cleaned.rejected()).cache()
    assert got.count() == got.select("fact_column", "key_value").distinct().count() == quality.backfill_dimensions(cleaned).count() > 0
    assert got.where("(cause = 'rejected') <> (size(reasons) > 0) OR (cause = 'misspelt') <> (source_key IS NOT NULL)").isEmpty()


def test_travel_equals_brute_force(spark):
    rnd = random.Random(3)
    places = {f"s{i}": (round(rnd.uniform(-60, 60), 1), round(rnd.uniform(-180, 180), 1)) for i in range(12)}
    places |= {"near1": (50.0, 8.0), "near2": (50.1, 8.0), "pole": (90.0, 0.0), "antipole": (-90.0, 0.0)}
    start = dt.datetime(2020, 3, 28, 12)
    uses = {(f"c{rnd.randrange(4)}", rnd.choice(list(places)), start + dt.timedelta(seconds=rnd.randrange(4 * 86400))) for _ in range(250)}
    uses |= {("tie", "s1", start), ("tie", "s2", start), ("far", "pole", start), ("far", "antipole", start + dt.timedelta(hours=22.2)),
             ("slow", "pole", start), ("slow", "antipole", start + dt.timedelta(hours=22.3))}
    expected = {}
    for card, store, at in uses:
        for other_card, other, later in uses:
            if card == other_card and (at, store) < (later, other):
                (a, b), (c, d) = [[math.radians(v) for v in places[s]] for s in (store, other)]
                unit = [(math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)) for x, y in ((a, b), (c, d))]
                km = 6371 * math.acos(max(-1.0, min(1.0, sum(p * q for p, q in zip(*unit, strict=True)))))
                seconds = int((later - at).total_seconds())
                if km >= 50 and km > 900 * seconds / 3600:
                    expected[card, at, store, later, other] = (km, seconds)
    table = spark.createDataFrame([(c, s, t, *places[s]) for c, s, t in uses],
                                  "card_number string, store_code string, sale_ts timestamp_ntz, latitude double, longitude double")
    got = travel.impossible_card_travel(table).collect()
    assert len(got) == len(expected) and {c for c, *_ in expected} >= {"tie", "far"} and "slow" not in {c for c, *_ in expected}
    for r in got:
        km, seconds = expected[tuple(r)[:5]]
        assert r.seconds == seconds and math.isclose(r.distance_km, km, rel_tol=1e-6)


def test_returning_users_are_ranked_above_others(spark, medium):
    days = returning.active_days(Star.from_sources(spark, medium, with_index=False)).cache()
    quality_row = returning.prediction_quality(days).first()
    assert 0 < quality_row.returned < quality_row.users and quality_row.ranked_right > 0.65
    cut = dt.date(2015, 6, 1)
    scores = {r.user_uuid: r.score for r in returning.predict_returning_users(days, cut).collect()}
    known = days.where(F.col("sale_date") <= F.lit(cut))
    assert scores == {r.user_uuid: r.score for r in returning.predict_returning_users(known, cut).collect()}
    assert len(scores) == known.select("user_uuid").distinct().count() and all(0 <= s <= 1 for s in scores.values())


def test_scores_without_history(spark):
    days = spark.createDataFrame([("a", dt.date(2020, 1, 1)), ("b", dt.date(2020, 2, 1))], "user_uuid string, sale_date date")
    assert {tuple(r) for r in returning.predict_returning_users(days).collect()} == {("a", 0.5), ("b", 0.5)}
    assert returning.predict_returning_users(days.limit(0)).count() == 0 and returning.prediction_quality(days.limit(0)).count() == 0
    assert returning.prediction_quality(days).first().ranked_right is None
