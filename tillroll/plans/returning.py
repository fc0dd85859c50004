"""Predicts which users buy again within a year, learning from how earlier buyers went on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.sales import dated_sales
from tillroll.plans.warehouse import Star

YEAR = 365
_FEATURES = ["recency", "days", "days_of_year", "age", "rate"]


def active_days(star: Star) -> DataFrame:
    """The distinct days on which each user bought something: ``user_uuid, sale_date``."""
    return dated_sales(star, product=()).where("user_uuid IS NOT NULL").select("user_uuid", "sale_date").distinct()


def _habits(days: DataFrame, at: dt.date) -> DataFrame:
    """What is known on the day ``at`` about everyone who had bought by then."""
    past = days.where(F.col("sale_date") <= F.lit(at)).groupBy("user_uuid").agg(
        F.date_diff(F.lit(at), F.max("sale_date")).alias("since"), F.date_diff(F.lit(at), F.min("sale_date")).alias("known_for"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sale_date") > F.lit(at - dt.timedelta(YEAR))).alias("n_year"))
    return past.select("user_uuid", F.log1p("since").alias("recency"), F.log1p("n").alias("days"), F.log1p("n_year").alias("days_of_year"),
                       F.log1p("known_for").alias("age"), F.log1p(F.col("n") * YEAR / (F.col("known_for") + YEAR)).alias("rate"))


def _outcomes(days: DataFrame, at: dt.date) -> DataFrame:
    """:func:`_habits` with ``label`` 1.0 for users who bought within a year after ``at``, else 0.0."""
    later = days.where((F.col("sale_date") > F.lit(at)) & (F.col("sale_date") <= F.lit(at + dt.timedelta(YEAR))))
    came = later.select("user_uuid").distinct().withColumn("label", F.lit(1.0))
    return _habits(days, at).join(came, "user_uuid", "left").fillna(0.0, ["label"])


def _learned(days: DataFrame, at: dt.date) -> PipelineModel | None:
    """A model of the year after ``at``; None if nobody had bought by then."""
    seen = _outcomes(days, at)
    if seen.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=0.001)]).fit(seen)


def predict_returning_users(days: DataFrame, cut_off: dt.date | None = None) -> DataFrame:
    """``user_uuid, score`` for everyone who had bought by ``cut_off``: the chance to buy in the year after it.

    ``days`` are :func:`active_days`; ``cut_off`` is by default the latest of them. Later days change
    nothing. Without a year of history to learn from every score is 0.5.
    """
    cut_off = cut_off or days.agg(F.max("sale_date")).first()[0]
    if cut_off is None:
        return days.select("user_uuid", F.lit(0.5).alias("score"))
    model = _learned(days, cut_off - dt.timedelta(YEAR))
    users = _habits(days, cut_off)
    if model is None:
        return users.select("user_uuid", F.lit(0.5).alias("score"))
    return model.transform(users).select("user_uuid", vector_to_array("probability")[1].alias("score"))


def prediction_quality(days: DataFrame, cut_off: dt.date | None = None) -> DataFrame:
    """How well the year before ``cut_off`` was foretold from what was known at its start.

    ``from_date, users, returned, ranked_right``: the last is the share of pairs of a user who came back and
    one who didn't in which the former had the higher score; null unless there were both.
    """
    cut_off = cut_off or days.agg(F.max("sale_date")).first()[0]
    schema = "from_date DATE, users BIGINT, returned BIGINT, ranked_right DOUBLE"
    if cut_off is None:
        return days.sparkSession.createDataFrame([], schema)
    start = cut_off - dt.timedelta(YEAR)
    scored = predict_returning_users(days, start).join(_outcomes(days, start).select("user_uuid", "label"), "user_uuid")
    users, returned = scored.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    right = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) if 0 < returned < users else None
    return days.sparkSession.createDataFrame([(start, users, returned, right)], schema)
