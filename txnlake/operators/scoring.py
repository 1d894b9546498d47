"""A learned fraud score over the payment features.

Labels are weak: a payment is positive when a rule alert (velocity or
impossible travel) lists it as evidence. A logistic regression (Spark ML,
trained with distributed tree aggregation) learns a smooth score from the
per-payment features, so that payments just under a rule's hard threshold
still rank high. Training uses payments before a time cutoff; the rest are
held out to measure the score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators import fraud

FEATURES = ["f_log_amount", "f_count_600s", "f_log_sum_600s", "f_zscore", "f_zscore_missing",
            "f_log_speed", "f_speed_missing", "f_hour_share", "f_sources_3600s"]


def feature_columns(features: DataFrame) -> DataFrame:
    """Numeric model inputs from the fraud feature table (nulls become 0 plus a flag)."""
    signed_log = lambda c: F.signum(c) * F.log1p(F.abs(F.col(c)))  # orders every deviation, however large
    log1p = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    return features.select(
        "*",
        log1p("amount").alias("f_log_amount"),
        F.col("txn_count_600s").cast("double").alias("f_count_600s"),
        log1p("amount_sum_600s").alias("f_log_sum_600s"),
        F.coalesce(signed_log("amount_zscore"), F.lit(0.0)).alias("f_zscore"),
        F.col("amount_zscore").isNull().cast("double").alias("f_zscore_missing"),
        F.coalesce(log1p("speed_kmh"), F.lit(0.0)).alias("f_log_speed"),
        F.col("speed_kmh").isNull().cast("double").alias("f_speed_missing"),
        F.coalesce("hour_share", F.lit(0.0)).alias("f_hour_share"),
        F.col("sources_3600s").cast("double").alias("f_sources_3600s"))


def rule_labels(deduped: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct transaction ids named as evidence by the velocity or travel rules."""
    ids = ["transaction_ids"]
    alerts = fraud.velocity_alerts(deduped, columns=ids).unionByName(fraud.geo_anomaly_alerts(deduped, cities, columns=ids))
    return (alerts.select(F.explode("transaction_ids").alias("transaction_id")).distinct()
            .withColumn("label", F.lit(1.0)))


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """What the model reads of each payment's features, with its label, 0 if a payment has none."""
    return (features.drop("distance_km").withColumn("amount_sum_600s", F.col("amount_sum_600s").cast("double"))
            .join(labels, "transaction_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


def train_and_score(data: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Fit on payments before the time cutoff, score every payment.

    ``data`` is a stored table of ``labelled`` payments, as training reads it several times.
    Returns ``transaction_id, user_id, transaction_timestamp, fraud_score, label,
    is_holdout``.
    """
    data = feature_columns(data)
    cutoff = data.agg(F.percentile_approx(F.unix_micros("transaction_timestamp"),
                                          1.0 - holdout_share).alias("c")).first()["c"]
    data = data.withColumn("is_holdout", F.unix_micros("transaction_timestamp") > F.lit(cutoff))
    train = data.where(~F.col("is_holdout"))
    pos = train.agg(F.avg("label")).first()[0] or 0.0
    weight = F.when(F.col("label") == 1.0, F.lit(0.5 / max(pos, 1e-6))).otherwise(F.lit(0.5 / max(1 - pos, 1e-6)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", maxIter=40, tol=1e-5,
                           regParam=0.001)])
    model = pipeline.fit(train.withColumn("w", weight))
    scored = model.transform(data.withColumn("w", F.lit(1.0)))
    return scored.select("transaction_id", "user_id", "transaction_timestamp",
                         vector_to_array("probability")[1].alias("fraud_score"), "label", "is_holdout")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on held-out payments."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.where("is_holdout"))
