"""Dashboard reports: small result sets over the staging view and the marts.

Top-k reports sort with explicit tie-breakers so that limits are repeatable;
Spark plans ``orderBy(...).limit(n)`` as ``TakeOrderedAndProject``, which keeps
only ``n`` rows per partition before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.plans import models


def overview_stats(stg: DataFrame) -> DataFrame:
    """One row: payments (repeats included), exact distinct users, total volume, exact active sources."""
    return stg.agg(F.count(F.lit(1)).alias("total_transactions"),
                   F.count_distinct("user_id").alias("unique_users"),
                   F.sum("amount").alias("total_volume"),
                   F.size(F.collect_set("source")).cast("bigint").alias("active_sources"))


def overview_stats_approx(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``overview_stats`` but the distinct users come from a HyperLogLog++ sketch
    (relative standard deviation ``rsd``), so no shuffle by user is needed."""
    return stg.agg(F.count(F.lit(1)).alias("total_transactions"),
                   F.approx_count_distinct("user_id", rsd).cast("bigint").alias("unique_users"),
                   F.sum("amount").alias("total_volume"),
                   F.size(F.collect_set("source")).cast("bigint").alias("active_sources"))


def cashflow_trend(cashflow: DataFrame, n: int = 60) -> DataFrame:
    """Latest ``n`` rows of the monthly cashflow mart, not regrouped by source."""
    return (cashflow
            .orderBy(F.col("month").desc(), F.col("source").asc_nulls_last(),
                     F.col("transaction_type").asc_nulls_last())
            .limit(n)
            .select("month", "source", "transaction_count", "total_amount", "avg_amount"))


def top_users(summary: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the largest total amount, with their full summary."""
    return summary.orderBy(F.col("total_amount").desc(), F.col("user_id").asc()).limit(n)


def user_activity(summary: DataFrame) -> DataFrame:
    """Users grouped by the number of sources they use, with count and mean payments."""
    return (summary
            .groupBy(F.col("source_count").alias("sources_used"))
            .agg(F.count(F.lit(1)).alias("user_count"),
                 F.avg("total_transactions").cast("double").alias("avg_transactions"))
            .orderBy("sources_used"))


def fraud_summary(alert_mart: DataFrame, n: int = 30) -> DataFrame:
    """Per UTC detection day: alert count and mean transactions and amount per alert,
    for the latest ``n`` days with alerts."""
    return (alert_mart
            .groupBy(F.date_trunc("day", "detected_at").alias("alert_date"))
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.avg("txn_count").cast("double").alias("avg_txn_per_alert"),
                 F.avg(F.col("total_amount").cast("double")).alias("avg_amount_per_alert"))
            .orderBy(F.col("alert_date").desc())
            .limit(n))


def recent_alerts(alert_mart: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently detected alerts."""
    return (alert_mart
            .orderBy(F.col("detected_at").desc_nulls_last(), F.col("user_id").asc_nulls_last(),
                     F.col("window_start").asc_nulls_last(), F.col("alert_type").asc_nulls_last())
            .limit(n)
            .select("user_id", "alert_type", "txn_count", "total_amount",
                    "window_duration_minutes", "detected_at"))


# ---- entry points --------------------------------------------------------------------

def overview_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return overview_stats(models._stg(spark, root))


def overview_stats_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return overview_stats_approx(models._stg(spark, root))


def cashflow_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return cashflow_trend(models.mart_monthly_cashflow(models._stg(spark, root)))


def top_users_job(spark: SparkSession, root: str) -> DataFrame:
    return top_users(models.mart_user_summary(models._stg(spark, root)))


def user_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return user_activity(models.mart_user_summary(models._stg(spark, root)))


# ---- cross-check SQL (DuckDB) ----------------------------------------------------------

OVERVIEW_STATS_SQL = """
SELECT count(*) AS total_transactions, count(DISTINCT user_id) AS unique_users,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume,
       count(DISTINCT source) AS active_sources
FROM payments
"""

CASHFLOW_TREND_SQL = """
WITH m AS (
  SELECT date_trunc('month', timezone('UTC', transaction_timestamp)) AS month, source,
         transaction_type, count(*) AS transaction_count,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
         CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
  FROM payments GROUP BY 1, 2, 3
)
SELECT month, source, transaction_count, total_amount, avg_amount
FROM m
ORDER BY month DESC, source ASC NULLS LAST, transaction_type ASC NULLS LAST
LIMIT 60
"""

TOP_USERS_SQL = """
SELECT * FROM (""" + models.MART_USER_SUMMARY_SQL + """) s
ORDER BY total_amount DESC, user_id ASC
LIMIT 100
"""

USER_ACTIVITY_SQL = """
SELECT source_count AS sources_used, count(*) AS user_count,
       avg(total_transactions)::DOUBLE AS avg_transactions
FROM (""" + models.MART_USER_SUMMARY_SQL + """) s
GROUP BY source_count
ORDER BY sources_used
"""
