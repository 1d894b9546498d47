"""Nightly refresh: rebuild the seven models, run the model tests, then the alert
expectations, stopping at the first failed stage.

Tables are replaced before they are tested, so a failed check leaves them in
place (as the nightly schedule expects); the report says which checks failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators import quality as q
from txnlake.plans import models
from txnlake.plans.alerts import gold_from_messages
from txnlake.session import pin_utc, run_folder
from txnlake.sources.sinks import materialize
from txnlake.sources.tables import silver

MODEL_TESTS = [
    ("silver", [q.not_null("transaction_id"), q.not_null("user_id"), q.not_null("amount"),
                q.not_null("source"), q.unique("transaction_id"), q.accepted_values("source", q.SOURCES)]),
    ("gold", [q.not_null("user_id"), q.not_null("alert_type")]),
    ("stg_transactions", [q.not_null("transaction_id"), q.unique("transaction_id")]),
    ("mart_monthly_cashflow", [q.not_null("month"), q.not_null("transaction_count")]),
    ("mart_user_summary", [q.not_null("user_id"), q.not_null("total_transactions"), q.unique("user_id")]),
    ("mart_fraud_alerts", [q.not_null("user_id"), q.not_null("alert_type"), q.not_null("detected_at")]),
]
EXPECTATIONS = ("mart_fraud_alerts", [q.not_null("user_id"), q.not_null("detected_at"),
                                      q.accepted_values("alert_type", q.ALERT_TYPES),
                                      q.between("txn_count", lo=1)])


def build_models(silver_df: DataFrame, gold: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Stage 1: replace the seven model tables under ``out_root``; returns them read back."""
    stg = models.stg_transactions(silver_df)
    built = {"stg_transactions": materialize(stg, "stg_transactions", "table", out_root)}
    stg = built["stg_transactions"]
    for name, fn in [("dim_user", models.dim_user), ("dim_source", models.dim_source),
                     ("dim_time", models.dim_time), ("mart_monthly_cashflow", models.mart_monthly_cashflow),
                     ("mart_user_summary", models.mart_user_summary)]:
        built[name] = materialize(fn(stg), name, "table", out_root)
    built["mart_fraud_alerts"] = materialize(models.mart_fraud_alerts(gold), "mart_fraud_alerts",
                                             "table", out_root)
    return built


def refresh(silver_df: DataFrame, gold: DataFrame, out_root: str) -> DataFrame:
    """Run the three stages; returns one report row per check run."""
    tables = dict(build_models(silver_df, gold, out_root))
    tables["silver"], tables["gold"] = silver_df, gold
    tests = [q.run_suite(tables[name], name, checks) for name, checks in MODEL_TESTS]
    report = tests[0]
    for t in tests[1:]:
        report = report.unionByName(t)
    report = report.withColumn("stage", F.lit("test"))
    rows = report.collect()  # 18 report rows: decides whether stage 3 runs
    spark = silver_df.sparkSession
    out = spark.createDataFrame(rows, report.schema)
    if all(r.passed for r in rows):
        name, checks = EXPECTATIONS
        exp = q.run_suite(tables[name], name, checks).withColumn("stage", F.lit("expectation"))
        out = out.unionByName(spark.createDataFrame(exp.collect(), exp.schema))
    return out.select("stage", "table_name", "column_name", "check_name", "failures", "passed")


def daily_refresh_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    pin_utc(spark)
    target = out_root or run_folder(spark, "refresh")
    return refresh(silver(spark, root), gold_from_messages(spark, root), target)
