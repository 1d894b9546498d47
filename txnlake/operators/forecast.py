"""Forecasting which users will cause a fraud alert within the next hour."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
#: Spans before an hour's end over which payments are counted, in hours.
SPANS = {"week": 168, "day": 24, "hour": 1}
FEATURES = [f"f_{name}" for name in SPANS] + ["f_alerts"]


def _hour(at: Column) -> Column:
    """The UTC clock hour of ``at``, counted from 1970."""
    return F.floor(F.unix_micros(at) / F.lit(HOUR * 1_000_000)).cast("long")


def user_hours(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per user and hour with payments: what was known at its end, and whether an alert starts in the next hour.

    Payments and alerts are first counted per user and hour, so that a user's window
    never holds more rows than there are hours. ``label_end`` is when the first of the
    next hour's alerts is complete, in microseconds since 1970.
    """
    paid = payments.groupBy("user_id", _hour(F.col("transaction_timestamp")).alias("h")).agg(F.count(F.lit(1)).alias("paid"))
    # An alert is known from the end of its window on, and is to be foretold in the hour before its start.
    known = F.struct(_hour(F.col("window_end")).alias("h"), F.lit(1).alias("known"), F.lit(None).cast("long").alias("end"))
    coming = F.struct((_hour(F.col("window_start")) - 1).alias("h"), F.lit(None).cast("int").alias("known"),
                      F.unix_micros("window_end").alias("end"))
    alerted = (alerts.select("user_id", F.inline(F.array(known, coming))).groupBy("user_id", "h")
               .agg(F.count("known").alias("alerts"), F.min("end").alias("label_end")))
    upto = lambda hours, last=0: Window.partitionBy("user_id").orderBy("h").rangeBetween(1 - hours, last)
    count = lambda c, w: F.log1p(F.coalesce(F.sum(c).over(w), F.lit(0)).cast("double"))
    return (paid.join(alerted, ["user_id", "h"], "full")
            .select("*", *[count("paid", upto(hours)).alias(f"f_{name}") for name, hours in SPANS.items()],
                    count("alerts", upto(SPANS["week"], -1)).alias("f_alerts"))
            .where("paid IS NOT NULL")
            .select("user_id", "h", *FEATURES, "label_end", F.col("label_end").isNotNull().alias("alert_next_hour")))


def split_hour(hours: DataFrame, share: float = 0.8) -> float:
    """The time, in hours since 1970, that lies ``share`` of the way from the first hour to the last; 0 for an empty table."""
    first, last = hours.agg(F.min("h"), F.max("h")).first()
    return 0.0 if first is None else first + share * (last - first)


def trained(hours: DataFrame, split: float) -> PipelineModel | None:
    """A model of the hours whose outcome was settled before ``split``; None if they don't have both outcomes.

    Alerts whose window ends after the split count as not yet known.
    """
    label = F.coalesce(F.col("label_end") <= F.lit(int(split * HOUR * 1_000_000)), F.lit(False)).cast("double")
    past = hours.where(F.col("h") + 2 <= split).withColumn("label", label)
    share = past.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return None
    weight = F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    # More payments and more alerts never lower the forecast, which keeps chance in few alerts from turning it round.
    regression = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50,
                                    lowerBoundsOnCoefficients=Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES)))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
                            regression]).fit(past.withColumn("weight", weight))


def forecast(hours: DataFrame, model: PipelineModel | None, split: float) -> DataFrame:
    """Each user's hours with the score of an alert in the next one; without a model, the more payments in a week the higher."""
    if model is None:
        scored, score = hours, 1 - F.exp(-F.col("f_week"))
    else:
        scored, score = model.transform(hours), vector_to_array("probability")[1]
    return scored.select("user_id", F.timestamp_seconds(F.col("h") * HOUR).alias("hour"), "alert_next_hour",
                         (F.col("h") >= F.lit(split)).alias("held_out"), score.alias("score"))


def held_out_quality(forecasts: DataFrame) -> float:
    """How often a held-out hour before an alert scores higher than one before none (area under the ROC curve)."""
    judged = forecasts.where("held_out").select("score", F.col("alert_next_hour").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(judged)
