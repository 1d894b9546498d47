"""Fraud jobs: rule outputs, the Gold alert table, the alert mart and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import cases, fraud
from txnlake.operators.alert_codec import decode_alerts, gold_rows
from txnlake.operators.dedupe import EVENT_COLUMNS, dedupe_payments
from txnlake.plans import models, reports
from txnlake.session import pin_utc, run_folder
from txnlake.sources.sinks import append_table, read_back
from txnlake.sources.tables import GOLD_ALERT_COLUMNS, GOLD_ALERT_SCHEMA, read_table, silver


def gold_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Gold alert rows decoded from the alert topic's landed messages (batch form of
    the alert sink); undecodable messages are left out."""
    pin_utc(spark)
    return gold_rows(decode_alerts(read_table(spark, root, "alert_messages")))


def velocity_windows_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return fraud.velocity_windows(silver(spark, root))


def velocity_alerts_batch_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return fraud.velocity_alerts(silver(spark, root))


def high_amount_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return fraud.high_amount_alerts(silver(spark, root))


def geo_anomaly_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return fraud.geo_anomaly_alerts(silver(spark, root), read_table(spark, root, "city_coords"))


def fraud_alerts_all(spark: SparkSession, root: str, gold_path: str | None = None) -> DataFrame:
    """Run the three rules in batch and append their alerts to the Gold table;
    returns the appended rows read back from the table."""
    pin_utc(spark)
    alerts = fraud.all_fraud_alerts(silver(spark, root), read_table(spark, root, "city_coords"))
    path = gold_path or f"{run_folder(spark, 'gold-alerts')}/fraud_alerts"
    append_table(alerts, path)
    return read_back(spark, path, schema=GOLD_ALERT_SCHEMA)


def mart_fraud_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return models.mart_fraud_alerts(gold_from_messages(spark, root))


def fraud_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_summary(models.alert_rows(gold_from_messages(spark, root)))


def recent_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_alerts(models.alert_rows(gold_from_messages(spark, root)))


def detected_alerts(spark: SparkSession, root: str, columns: list[str] = GOLD_ALERT_COLUMNS,
                    deduped: DataFrame | None = None) -> DataFrame:
    """``columns`` of the three rules' alerts; see ``fraud.all_fraud_alerts``."""
    pin_utc(spark)
    return fraud.all_fraud_alerts(silver(spark, root), read_table(spark, root, "city_coords"), columns=columns, deduped=deduped)


def fraud_cases_job(spark: SparkSession, root: str) -> DataFrame:
    return cases.fraud_cases(detected_alerts(spark, root, ["user_id", "window_start", "window_end", "alert_type", "transaction_ids"]),
                             silver(spark, root))


def merchant_fraud_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    return cases.merchant_exposure(detected_alerts(spark, root, ["transaction_ids"]), silver(spark, root))


def common_purchase_points_job(spark: SparkSession, root: str) -> DataFrame:
    # The travel rule and the visits read the same payments without resends, which are shuffled once for both.
    payments = silver(spark, root)
    alerts = detected_alerts(spark, root, ["user_id", "window_start"], dedupe_payments(payments, cases.VISIT_COLUMNS))
    return cases.common_purchase_points(alerts, payments)


def missed_velocity_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return cases.missed_velocity_alerts(silver(spark, root))


def alert_forecast_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Forecast each user's alerts an hour ahead; ``out_root`` gets the model, the forecasts and their held-out quality."""
    from txnlake.operators import forecast

    out = out_root or run_folder(spark, "forecast")
    # The travel rule reads the same payments without resends, which are shuffled once for both.
    paid = dedupe_payments(silver(spark, root), [*EVENT_COLUMNS[:3], "location_city"])
    alerts = detected_alerts(spark, root, ["user_id", "window_start", "window_end"], paid)
    forecast.user_hours(paid, alerts).write.mode("errorifexists").parquet(f"{out}/hours")
    hours = read_back(spark, f"{out}/hours")
    split = forecast.split_hour(hours)
    model = forecast.trained(hours, split)
    if model is not None:
        model.save(f"{out}/model")
    forecast.forecast(hours, model, split).write.mode("errorifexists").parquet(f"{out}/forecasts")
    found = read_back(spark, f"{out}/forecasts")
    (spark.createDataFrame([(forecast.held_out_quality(found),)], "held_out_quality double")
     .write.mode("errorifexists").parquet(f"{out}/quality"))
    return found
