"""Data-quality checks and suites.

A suite evaluates every row-level check (not null, accepted values, bounds) in
**one** aggregate pass over the table, plus one grouped pass per uniqueness
check, and returns one report row per check:
``(table_name, column_name, check_name, failures, passed)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES = ["bca", "mandiri", "gopay", "ovo", "visa"]
ALERT_TYPES = ["velocity", "high_amount", "geo_anomaly"]


class SuiteFailed(RuntimeError):
    """Raised by ``assert_passed`` when a report holds a failed check."""


@dataclass(frozen=True)
class Check:
    column: str
    name: str  # not_null | unique | accepted_values | between
    values: tuple = field(default_factory=tuple)
    lo: object = None
    hi: object = None

    def failing(self) -> Column:
        c = F.col(self.column)
        if self.name == "not_null":
            return c.isNull()
        if self.name == "accepted_values":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.name == "between":
            cond = F.lit(False)
            if self.lo is not None:
                cond = cond | (c < F.lit(self.lo))
            if self.hi is not None:
                cond = cond | (c > F.lit(self.hi))
            return c.isNotNull() & cond
        raise ValueError(self.name)


def not_null(column: str) -> Check:
    return Check(column, "not_null")


def unique(column: str) -> Check:
    return Check(column, "unique")


def accepted_values(column: str, values) -> Check:
    return Check(column, "accepted_values", tuple(values))


def between(column: str, lo=None, hi=None) -> Check:
    return Check(column, "between", lo=lo, hi=hi)


def run_suite(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df``; report rows come out in the order given."""
    spark = df.sparkSession
    parts = []
    row_checks = [(i, c) for i, c in enumerate(checks) if c.name != "unique"]
    if row_checks:
        agg = df.agg(*[F.count_if(c.failing()).alias(f"c{i}") for i, c in row_checks])
        stack = ", ".join(f"{i}, c{i}" for i, _ in row_checks)
        parts.append(agg.selectExpr(f"stack({len(row_checks)}, {stack}) AS (pos, failures)"))
    for i, c in enumerate(checks):
        if c.name == "unique":
            dup = (df.where(F.col(c.column).isNotNull()).groupBy(c.column).count()
                   .where("count > 1").agg(F.count(F.lit(1)).alias("failures"))
                   .select(F.lit(i).alias("pos"), "failures"))
            parts.append(dup)
    meta = spark.createDataFrame([(i, c.column, c.name) for i, c in enumerate(checks)],
                                 "pos int, column_name string, check_name string")
    failures = reduce(DataFrame.unionByName, parts)
    return (meta.join(failures.select(F.col("pos").cast("int").alias("pos"),
                                      F.col("failures").cast("bigint").alias("failures")), "pos")
            .orderBy("pos")
            .select(F.lit(table_name).alias("table_name"), "column_name", "check_name", "failures",
                    (F.col("failures") == 0).alias("passed")))


def assert_passed(report: DataFrame) -> DataFrame:
    """End a run as failed when any check failed; returns the report otherwise."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.column_name}:{r.check_name}={r.failures}" for r in failed)
        raise SuiteFailed(f"{len(failed)} check(s) failed: {names}")
    return report


SILVER_CHECKS = [not_null("transaction_id"), not_null("user_id"), not_null("amount"),
                 not_null("source"), unique("transaction_id"), accepted_values("source", SOURCES)]

ALERT_EXPECTATIONS = [not_null("user_id"), not_null("alert_type"), not_null("detected_at"),
                      accepted_values("alert_type", ALERT_TYPES), between("txn_count", lo=1)]


def silver_suite(silver_df: DataFrame) -> DataFrame:
    return run_suite(silver_df, "payments", SILVER_CHECKS)


def gold_alert_suite(gold: DataFrame) -> DataFrame:
    return run_suite(gold, "fraud_alerts", ALERT_EXPECTATIONS)


SILVER_QUALITY_SUITE_SQL = """
SELECT 'payments' AS table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
  SELECT 'transaction_id' AS column_name, 'not_null' AS check_name,
         count(*) FILTER (WHERE transaction_id IS NULL) AS failures FROM payments
  UNION ALL SELECT 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM payments
  UNION ALL SELECT 'amount', 'not_null', count(*) FILTER (WHERE amount IS NULL) FROM payments
  UNION ALL SELECT 'source', 'not_null', count(*) FILTER (WHERE source IS NULL) FROM payments
  UNION ALL SELECT 'transaction_id', 'unique', count(*) FROM (
      SELECT transaction_id FROM payments WHERE transaction_id IS NOT NULL
      GROUP BY transaction_id HAVING count(*) > 1)
  UNION ALL SELECT 'source', 'accepted_values',
      count(*) FILTER (WHERE source IS NOT NULL AND source NOT IN ('bca','mandiri','gopay','ovo','visa'))
      FROM payments
)
"""
