"""Quality suite entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import quality
from txnlake.operators.alert_codec import decode_alerts
from txnlake.session import pin_utc
from txnlake.sources.tables import read_table, silver


def silver_quality_suite_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver checks report; pass it to ``quality.assert_passed`` to fail the run."""
    pin_utc(spark)
    return quality.silver_suite(silver(spark, root))


def gold_alert_quality_suite_job(spark: SparkSession, root: str) -> DataFrame:
    """Alert expectations over every decodable alert object, mistyped fields null."""
    pin_utc(spark)
    decoded = decode_alerts(read_table(spark, root, "alert_messages"), strict=False)
    return quality.gold_alert_suite(decoded)
