"""What fraud alerts mean for users and merchants, and which alerts a stream misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators import fraud
from txnlake.operators.dedupe import dedupe_payments, watermarks
from txnlake.sources.tables import TOTAL


def _starts_anew(start: str, end: str, *keys: str) -> Column:
    """Whether a span lies wholly after all that start before it."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return reached.isNull() | (F.col(start) > reached)


def _overlapping(spans: DataFrame, start: str, end: str, name: str, *keys: str) -> DataFrame:
    """``spans`` with column ``name``: the start of the group of overlapping spans each belongs to."""
    marked = spans.withColumn("__new", _starts_anew(start, end, *keys))
    w = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn(name, F.max(F.when(F.col("__new"), F.col(start))).over(w)).drop("__new")


def fraud_cases(alerts: DataFrame, payments: DataFrame) -> DataFrame:
    """Each user's overlapping alerts as one case, with its payments and the amount at risk.

    Alerts are first merged within a user's day, so that a user with very many
    alerts is spread over many tasks; only the merged spans meet per user.
    Each payment counts once, with the amount of its first-ingested copy.
    """
    days = (alerts.select("user_id", "window_start", "window_end", "alert_type", "transaction_ids")
            .withColumn("__day", F.to_date("window_start")))
    spans = (_overlapping(days, "window_start", "window_end", "__start", "user_id", "__day")
             .groupBy("user_id", "__start")
             .agg(F.max("window_end").alias("__end"), F.count(F.lit(1)).alias("alert_count"),
                  F.collect_set("alert_type").alias("alert_types"),
                  F.array_distinct(F.flatten(F.collect_list("transaction_ids"))).alias("transaction_ids")))
    cases = (_overlapping(spans, "__start", "__end", "case_start", "user_id")
             .groupBy("user_id", "case_start")
             .agg(F.max("__end").alias("case_end"), F.sum("alert_count").alias("alert_count"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("alert_types")))).alias("alert_types"),
                  F.array_distinct(F.flatten(F.collect_list("transaction_ids"))).alias("ids")))
    amounts = dedupe_payments(payments.select("transaction_id", "ingested_at", "amount")).drop("ingested_at")
    return (cases.withColumn("transaction_id", F.explode_outer("ids")).drop("ids")
            .join(amounts, "transaction_id", "left")
            .groupBy("user_id", "case_start", "case_end", "alert_count", "alert_types")
            .agg(F.array_sort(F.collect_list("transaction_id")).alias("transaction_ids"),
                 F.count("transaction_id").alias("payment_count"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("amount_at_risk")))


def merchant_name() -> Column:
    """The merchant that a payment names, by its source; null if none."""
    named = (F.when(F.col("source") == "gopay", F.col("gopay_merchant_id"))
             .when(F.col("source") == "ovo", F.col("ovo_merchant_name"))
             .when(F.col("source") == "visa", F.col("merchant_name")))
    return F.when(named != "", named)


def merchant_exposure(alerts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per merchant: payments, users and money, and how much of it is in at least one alert."""
    flagged = (alerts.select(F.explode("transaction_ids").alias("transaction_id")).distinct()
               .withColumn("__flagged", F.lit(True)))
    kept = dedupe_payments(payments.select("transaction_id", "ingested_at", "amount", "user_id", "source",
                                           "gopay_merchant_id", "ovo_merchant_name", "merchant_name"))
    hit = F.col("__flagged").isNotNull()
    return (kept.withColumn("merchant", merchant_name()).where("merchant IS NOT NULL")
            .join(flagged, "transaction_id", "left")
            .groupBy("source", "merchant")
            .agg(F.count(F.lit(1)).alias("payment_count"), F.count_distinct("user_id").alias("user_count"),
                 F.sum("amount").cast(TOTAL).alias("total_amount"), F.count(F.when(hit, 1)).alias("flagged_count"),
                 F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("flagged_amount"))
            .withColumn("flagged_share", F.col("flagged_count") / F.col("payment_count")))


#: What ``common_purchase_points`` and the travel rule read of a payment.
VISIT_COLUMNS = ["transaction_id", "user_id", "transaction_timestamp", "location_city", "source", "bca_terminal_id",
                 "gopay_merchant_id", "ovo_merchant_name", "merchant_name"]


def common_purchase_points(alerts: DataFrame, payments: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant or cash machine: its users, and how many had a fraud alert within ``days`` after they first paid there.

    ``lift`` compares that share with the one of all points of the source; a high one
    hints at the place where cards or accounts were stolen. A user's alerts are first
    reduced to the first and last of each day, so that a busy user's don't multiply.
    """
    point = F.when(F.col("source") == "bca", F.when(F.col("bca_terminal_id") != "", F.col("bca_terminal_id"))).otherwise(merchant_name())
    kept = dedupe_payments(payments, VISIT_COLUMNS)
    visits = (kept.withColumn("point", point).where("point IS NOT NULL").groupBy("source", "point", "user_id")
              .agg(F.min("transaction_timestamp").alias("since")).withColumn("until", F.col("since") + F.expr(f"INTERVAL {days} DAYS")))
    daily = (alerts.groupBy("user_id", F.to_date("window_start").alias("day"))
             .agg(F.min("window_start").alias("first_alert"), F.max("window_start").alias("last_alert")))
    # On a day between, any alert counts; on the outer days the last or the first one decides.
    later = (visits.join(daily, "user_id").where((F.col("last_alert") > F.col("since")) & (F.col("first_alert") <= F.col("until")))
             .where((F.col("first_alert") > F.col("since")) | (F.col("last_alert") <= F.col("until")))
             .select("source", "point", "user_id").distinct().groupBy("source", "point").agg(F.count(F.lit(1)).alias("later")))
    points = (visits.groupBy("source", "point").agg(F.count(F.lit(1)).alias("user_count")).join(later, ["source", "point"], "left")
              .withColumn("later_alert_count", F.coalesce("later", F.lit(0).cast("long")))
              .withColumn("later_alert_share", F.col("later_alert_count") / F.col("user_count")))
    shares = points.groupBy("source").agg((F.sum("later_alert_count") / F.sum("user_count")).alias("share"))
    return (points.join(shares, "source")
            .select("source", "point", "user_count", "later_alert_count", "later_alert_share",
                    F.try_divide("later_alert_share", "share").alias("lift")))


def missed_velocity_alerts(payments: DataFrame, delay_seconds: int = 900,
                           max_count: int = fraud.MAX_TXN_PER_WINDOW) -> DataFrame:
    """Velocity alerts that a stream misses since too many of their payments arrive behind its watermark.

    A payment is too late for a window that ended at or before the watermark at its arrival.
    """
    rows = (payments.select("user_id", "amount", "transaction_timestamp", "ingested_at")
            .join(watermarks(payments, delay_seconds), "ingested_at", "left")
            .select("user_id", "amount", "watermark",
                    F.window("transaction_timestamp", fraud.WINDOW_SIZE, fraud.WINDOW_SLIDE).alias("w")))
    on_time = F.col("watermark").isNull() | (F.col("w.end") > F.col("watermark"))
    return (rows.groupBy("user_id", "w")
            .agg(F.count(F.lit(1)).cast("int").alias("txn_count"),
                 F.count(F.when(on_time, 1)).cast("int").alias("on_time_count"),
                 F.sum("amount").cast(TOTAL).alias("total_amount"))
            .where((F.col("txn_count") > max_count) & (F.col("on_time_count") <= max_count))
            .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "txn_count", "on_time_count", "total_amount"))
