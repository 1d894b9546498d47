"""Monthly statements per user, and how closed months changed afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.functions.calendar import month_start
from txnlake.operators.cases import merchant_name
from txnlake.operators.dedupe import dedupe_payments
from txnlake.plans.models import source_category
from txnlake.session import pin_utc
from txnlake.sources.tables import TOTAL, silver


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def user_monthly_statement(payments: DataFrame) -> DataFrame:
    """Per user and UTC month: payments by kind of provider, cashback, and the change from the month before.

    Resent payments count once. A month without payments counts as 0 for the
    next one; a user's first month has nothing to compare with.
    """
    kept = dedupe_payments(payments.select("transaction_id", "ingested_at", "amount", "user_id", "source",
                                           "transaction_timestamp", "cashback_amount"))
    kind = source_category(F.col("source"))
    months = (kept.groupBy("user_id", month_start(F.col("transaction_timestamp")).alias("month"))
              .agg(F.count(F.lit(1)).alias("transaction_count"), _total(F.col("amount")).alias("total_amount"),
                   *[_total(F.when(kind == label, F.col("amount"))).alias(name) for name, label in
                     (("bank_amount", "Bank Transfer"), ("wallet_amount", "E-Wallet"), ("card_amount", "Credit Card"))],
                   _total(F.col("cashback_amount")).alias("cashback_total")))
    w = Window.partitionBy("user_id").orderBy("month")  # at most one row a month
    last = F.lag("month").over(w)
    adjacent = last == F.col("month") - F.expr("INTERVAL 1 MONTH")
    previous = F.when(adjacent, F.lag("total_amount").over(w)).when(last.isNotNull(), F.lit(0)).cast(TOTAL)
    return (months.withColumn("previous_amount", previous)
            .withColumn("change_amount", (F.col("total_amount") - F.col("previous_amount")).cast(TOTAL)))


def cashflow_restatements(payments: DataFrame) -> DataFrame:
    """Per cashflow group: the month as the refresh at 02:00 UTC on the next month's first day saw it, and as it is now.

    A row that came after the close is a resent copy if its id was known by
    then, else a late payment. Only such rows are joined with their id's first arrival.
    """
    rows = payments.select("transaction_id", "amount", "source", "transaction_type", "ingested_at",
                           month_start(F.col("transaction_timestamp")).alias("month"))
    rows = (rows.withColumn("close", F.col("month") + F.expr("INTERVAL 1 MONTH") + F.expr("INTERVAL 2 HOURS"))
            .withColumn("seen", F.coalesce(F.col("ingested_at") < F.col("close"), F.lit(False))))
    first = payments.groupBy("transaction_id").agg(F.min("ingested_at").alias("first"))
    kept = ["month", "source", "transaction_type", "amount", "seen"]
    known = F.coalesce(F.col("first") < F.col("close"), F.lit(False))
    after = rows.where("NOT seen").join(first, "transaction_id", "left").select(*kept, known.alias("resent"))
    return (rows.where("seen").select(*kept, F.lit(False).alias("resent")).unionByName(after)
            .groupBy("month", "source", "transaction_type")
            .agg(F.count(F.when(F.col("seen"), 1)).alias("closed_count"),
                 _total(F.when(F.col("seen"), F.col("amount"))).alias("closed_total"),
                 F.count(F.lit(1)).alias("current_count"), F.sum("amount").cast(TOTAL).alias("current_total"),
                 F.count(F.when(F.col("resent"), 1)).alias("resent_count"),
                 F.count(F.when(~F.col("seen") & ~F.col("resent"), 1)).alias("late_count")))


def recurring_payments(payments: DataFrame, months: int = 3) -> DataFrame:
    """Users' regular expenses: each longest run of at least ``months`` calendar months in a row in which a user paid a merchant.

    Resent payments count once. A run is ongoing if it reaches the latest month of the table.
    """
    month = month_start(F.col("transaction_timestamp"))
    kept = dedupe_payments(payments.select("transaction_id", "ingested_at", "amount", "user_id", "source", "transaction_timestamp",
                                           "gopay_merchant_id", "ovo_merchant_name", "merchant_name"))
    whom = ["user_id", "source", "merchant"]
    paid = (kept.withColumn("merchant", merchant_name()).where("merchant IS NOT NULL").groupBy(*whom, month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    # Within a run, the month's number and its place among the months with payments grow alike.
    number = F.year("month") * 12 + F.month("month")
    runs = paid.withColumn("run", number - F.row_number().over(Window.partitionBy(*whom).orderBy("month")))  # at most one row a month
    return (runs.groupBy(*whom, "run")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("month_count"),
                 F.sum("n").alias("payment_count"), F.sum("amount").cast(TOTAL).alias("total_amount"))
            .where(F.col("month_count") >= months).crossJoin(F.broadcast(payments.agg(F.max(month).alias("latest"))))
            .select(*whom, "first_month", "last_month", "month_count", "payment_count", "total_amount",
                    (F.col("total_amount").cast("double") / F.col("month_count")).alias("monthly_amount"),
                    (F.col("last_month") == F.col("latest")).alias("ongoing")))


def recurring_payments_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return recurring_payments(silver(spark, root))


def user_monthly_statement_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return user_monthly_statement(silver(spark, root))


def cashflow_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return cashflow_restatements(silver(spark, root))
