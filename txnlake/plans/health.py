"""Health job entry points over a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import health
from txnlake.session import pin_utc
from txnlake.sources.tables import read_table, silver


def _log(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return health.distinct_requests(read_table(spark, root, "ingest_log"))


def ingest_error_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return health.error_rate(_log(spark, root))


def ingest_latency_p95_job(spark: SparkSession, root: str) -> DataFrame:
    return health.latency_p95(_log(spark, root))


def ingest_latency_p95_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return health.latency_p95(_log(spark, root), exact=False)


def silver_writer_lag_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return health.writer_lag(silver(spark, root))


def sustained_health_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return health.health_alerts(read_table(spark, root, "ingest_log"), silver(spark, root))


def quarantine_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily rejected-message counts per route and error code."""
    from txnlake.operators import contracts

    pin_utc(spark)
    return health.quarantine_summary(contracts.parse_messages(read_table(spark, root, "payment_messages")))


def alert_delivery_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Detection-to-broker delay of alert messages per 5-minute window."""
    from txnlake.operators.alert_codec import decode_alerts

    pin_utc(spark)
    decoded = decode_alerts(read_table(spark, root, "alert_messages"))
    return health.alert_delivery_lag(decoded.where("__obj"))
