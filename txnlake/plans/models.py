"""Staging view, dimensions and marts over Silver.

Each model is a pure ``DataFrame -> DataFrame`` function; ``materialize``
(``txnlake.sources.sinks``) stores it as a view or a rebuilt table. All
distinct counts are exact. Per-user distinct counts use ``size(collect_set)``:
the sets (sources, cities, calendar days) are small and bounded by their
domains, so the aggregate combines map-side and needs one shuffle instead of
the ``Expand`` + two shuffles that several ``countDistinct`` would plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions import calendar as cal
from txnlake.session import pin_utc
from txnlake.sources.tables import MONEY, SILVER_COLUMNS, silver


def avg_as_double(amount: str = "amount") -> F.Column:
    """Mean of a decimal column as double: exact decimal sum over the row count."""
    return (F.sum(amount).cast("double") / F.count(amount)).alias(f"avg_{amount}")


def stg_transactions(silver_df: DataFrame) -> DataFrame:
    """Staging view of Silver: every row, both amounts as DECIMAL(18,2); no filter, no dedup."""
    cols = []
    for name in SILVER_COLUMNS:
        c = F.col(name)
        if name in ("amount", "cashback_amount"):
            c = c.cast(MONEY)
        cols.append(c.alias(name))
    return silver_df.select(*cols)


def mart_monthly_cashflow(stg: DataFrame) -> DataFrame:
    """Per UTC month, source and transaction type: count, total, mean, min and max amount.
    Refunds add like any other type; a null type is its own group."""
    return (stg
            .groupBy(cal.month_start(F.col("transaction_timestamp")).alias("month"),
                     "source", "transaction_type")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount").alias("total_amount"),
                 (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"),
                 F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount"))
            .orderBy(F.col("month").desc(), F.col("source").asc_nulls_last(),
                     F.col("transaction_type").asc_nulls_last()))


def mart_user_summary(stg: DataFrame) -> DataFrame:
    """One row per user: payments, sources, total and mean amount, first and last
    payment, distinct cities (exact text) and distinct active UTC days."""
    return (stg
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.size(F.collect_set("source")).cast("bigint").alias("source_count"),
                 F.sum("amount").alias("total_amount"),
                 (F.sum("amount").cast("double") / F.count("amount")).alias("avg_amount"),
                 F.min("transaction_timestamp").alias("first_transaction_at"),
                 F.max("transaction_timestamp").alias("last_transaction_at"),
                 F.size(F.collect_set("location_city")).cast("bigint").alias("unique_cities"),
                 F.size(F.collect_set(F.to_date("transaction_timestamp"))).cast("bigint")
                 .alias("active_days")))


def dim_user(stg: DataFrame) -> DataFrame:
    """User dimension: first and last seen, distinct sources and cities."""
    return (stg
            .groupBy("user_id")
            .agg(F.min("transaction_timestamp").alias("first_seen_at"),
                 F.max("transaction_timestamp").alias("last_seen_at"),
                 F.size(F.collect_set("source")).cast("bigint").alias("source_count"),
                 F.size(F.collect_set("location_city")).cast("bigint").alias("city_count")))


def source_category(source: F.Column) -> F.Column:
    """Bank Transfer for bca and mandiri, E-Wallet for gopay and ovo, Credit Card for visa."""
    return (F.when(source.isin("bca", "mandiri"), "Bank Transfer")
            .when(source.isin("gopay", "ovo"), "E-Wallet")
            .when(source == "visa", "Credit Card")
            .otherwise("Unknown"))


def dim_source(stg: DataFrame) -> DataFrame:
    """Source dimension: one row per source seen, with category, first and last payment and count."""
    return (stg
            .groupBy("source")
            .agg(F.min("transaction_timestamp").alias("first_transaction_at"),
                 F.max("transaction_timestamp").alias("last_transaction_at"),
                 F.count(F.lit(1)).alias("total_transactions"))
            .select(F.col("source").alias("source_id"), F.col("source").alias("source_name"),
                    source_category(F.col("source")).alias("source_category"),
                    "first_transaction_at", "last_transaction_at", "total_transactions"))


def dim_time(stg: DataFrame) -> DataFrame:
    """Calendar dimension: one row per UTC day that has payments, ascending; gaps stay."""
    d = F.col("date_day")
    return (stg
            .select(F.to_date("transaction_timestamp").alias("date_day"))
            .distinct()
            .select(d,
                    F.year(d).alias("year"), F.month(d).alias("month"),
                    F.dayofmonth(d).alias("day_of_month"),
                    cal.day_of_week_sunday0(d).alias("day_of_week"),
                    F.weekofyear(d).alias("week_of_year"), F.quarter(d).alias("quarter"),
                    cal.is_weekend(d).alias("is_weekend"),
                    cal.month_name(d).alias("month_name"), cal.day_name(d).alias("day_name"))
            .orderBy(d))


def alert_rows(gold: DataFrame) -> DataFrame:
    """One row per Gold alert without the evidence lists, plus the window length in
    minute boundaries crossed, in no order."""
    return gold.select("user_id", "window_start", "window_end", "txn_count", "total_amount", "alert_type", "detected_at",
                       cal.minute_boundaries_crossed(F.col("window_start"), F.col("window_end"))
                       .alias("window_duration_minutes"))


def mart_fraud_alerts(gold: DataFrame) -> DataFrame:
    """``alert_rows``, newest detection first."""
    return alert_rows(gold).orderBy(F.col("detected_at").desc_nulls_last())


# ---- entry points over a lake folder -------------------------------------------------

def _stg(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return stg_transactions(silver(spark, root))


def stg_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return _stg(spark, root)


def mart_monthly_cashflow_job(spark: SparkSession, root: str) -> DataFrame:
    return mart_monthly_cashflow(_stg(spark, root))


def mart_user_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return mart_user_summary(_stg(spark, root))


def dim_user_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_user(_stg(spark, root))


def dim_source_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_source(_stg(spark, root))


def dim_time_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_time(_stg(spark, root))


# ---- cross-check SQL (DuckDB, tables registered as views) -----------------------------

STG_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id, CAST(amount AS DECIMAL(18,2)) AS amount,
       timezone('UTC', transaction_timestamp) AS transaction_timestamp, location_city, source,
       schema_version, transaction_type, no_rekening, bca_terminal_id, mandiri_channel,
       gopay_merchant_id, payment_method, ovo_merchant_name,
       CAST(cashback_amount AS DECIMAL(18,2)) AS cashback_amount, card_last_four,
       merchant_category_code, merchant_name, timezone('UTC', ingested_at) AS ingested_at,
       merchant_category
FROM payments
"""

MART_MONTHLY_CASHFLOW_SQL = """
SELECT date_trunc('month', timezone('UTC', transaction_timestamp)) AS month, source,
       transaction_type, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM payments
GROUP BY 1, 2, 3
ORDER BY month DESC, source ASC NULLS LAST, transaction_type ASC NULLS LAST
"""

MART_USER_SUMMARY_SQL = """
SELECT user_id, count(*) AS total_transactions, count(DISTINCT source) AS source_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount,
       timezone('UTC', min(transaction_timestamp)) AS first_transaction_at,
       timezone('UTC', max(transaction_timestamp)) AS last_transaction_at,
       count(DISTINCT location_city) AS unique_cities,
       count(DISTINCT CAST(timezone('UTC', transaction_timestamp) AS DATE)) AS active_days
FROM payments
GROUP BY user_id
"""

DIM_USER_SQL = """
SELECT user_id, timezone('UTC', min(transaction_timestamp)) AS first_seen_at,
       timezone('UTC', max(transaction_timestamp)) AS last_seen_at,
       count(DISTINCT source) AS source_count, count(DISTINCT location_city) AS city_count
FROM payments
GROUP BY user_id
"""

DIM_SOURCE_SQL = """
SELECT source AS source_id, source AS source_name,
       CASE WHEN source IN ('bca', 'mandiri') THEN 'Bank Transfer'
            WHEN source IN ('gopay', 'ovo') THEN 'E-Wallet'
            WHEN source = 'visa' THEN 'Credit Card' ELSE 'Unknown' END AS source_category,
       timezone('UTC', min(transaction_timestamp)) AS first_transaction_at,
       timezone('UTC', max(transaction_timestamp)) AS last_transaction_at,
       count(*) AS total_transactions
FROM payments
GROUP BY source
"""

DIM_TIME_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(timezone('UTC', transaction_timestamp) AS DATE) AS date_day FROM payments
)
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
       CAST(day(date_day) AS INTEGER) AS day_of_month,
       CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
       CAST(weekofyear(date_day) AS INTEGER) AS week_of_year,
       CAST(quarter(date_day) AS INTEGER) AS quarter,
       dayofweek(date_day) IN (0, 6) AS is_weekend,
       strftime(date_day, '%B') AS month_name, strftime(date_day, '%A') AS day_name
FROM days
ORDER BY date_day
"""
