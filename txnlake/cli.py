"""Run one txnlake job over a lake folder and write its result.

    python -m txnlake.cli <job> <lake-folder> <output-folder> [--format parquet]
    python -m txnlake.cli --list
    python -m txnlake.cli --stream <ingest|velocity|alert_sink|dedupe_payments|error_rate> <lake> <out>
        [--source folder] [--bootstrap host:port]

Cluster settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment's Spark defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from txnlake.plans import alerts, features, health, ingest, maintenance, models, quality, refresh, reports, retention, statements
from txnlake.session import DEFAULT_CONF
from txnlake.streaming import jobs as streams

JOBS = {
    "stg_transactions": models.stg_transactions_job,
    "mart_monthly_cashflow": models.mart_monthly_cashflow_job,
    "mart_user_summary": models.mart_user_summary_job,
    "dim_user": models.dim_user_job,
    "dim_source": models.dim_source_job,
    "dim_time": models.dim_time_job,
    "overview_stats": reports.overview_stats_job,
    "overview_stats_approx": reports.overview_stats_approx_job,
    "cashflow_trend": reports.cashflow_trend_job,
    "top_users": reports.top_users_job,
    "user_activity": reports.user_activity_job,
    "velocity_windows": alerts.velocity_windows_job,
    "velocity_alerts_batch": alerts.velocity_alerts_batch_job,
    "high_amount_alerts": alerts.high_amount_alerts_job,
    "geo_anomaly_alerts": alerts.geo_anomaly_alerts_job,
    "fraud_alerts_all": alerts.fraud_alerts_all,
    "mart_fraud_alerts": alerts.mart_fraud_alerts_job,
    "fraud_summary": alerts.fraud_summary_job,
    "recent_alerts": alerts.recent_alerts_job,
    "dedupe_payments": features.dedupe_payments_job,
    "late_payments": features.late_payments_job,
    "rolling_velocity": features.rolling_velocity_job,
    "amount_zscore": features.amount_zscore_job,
    "geo_distance": features.geo_distance_job,
    "hour_rarity": features.hour_rarity_job,
    "cross_source": features.cross_source_job,
    "fraud_features": features.fraud_features_job,
    "learned_fraud_score": features.learned_fraud_score_job,
    "ingest_error_rate": health.ingest_error_rate_job,
    "ingest_latency_p95": health.ingest_latency_p95_job,
    "ingest_latency_p95_approx": health.ingest_latency_p95_approx_job,
    "silver_writer_lag": health.silver_writer_lag_job,
    "sustained_health_alerts": health.sustained_health_alerts_job,
    "quarantine_summary": health.quarantine_summary_job,
    "alert_delivery_lag": health.alert_delivery_lag_job,
    "silver_quality_suite": quality.silver_quality_suite_job,
    "gold_alert_quality_suite": quality.gold_alert_quality_suite_job,
    "daily_refresh": refresh.daily_refresh_job,
    "compaction_plan": maintenance.compaction_plan_job,
    "expire_snapshots": maintenance.expire_snapshots_job,
    "table_maintenance": maintenance.table_maintenance_job,
    "compact_payments": maintenance.compact_payments_job,
    "validate_payment_messages": ingest.validate_payment_messages_job,
    "gateway_publish_payments": ingest.gateway_publish_payments_job,
    "rotate_tokens": ingest.rotate_tokens_job,
    "messages_to_velocity_alerts": ingest.messages_to_velocity_alerts,
    "velocity_alerts_stream": streams.velocity_alerts_stream_job,
    "alerts_sink_stream": streams.alerts_sink_stream_job,
    "dedupe_gold_alerts_stream": streams.dedupe_gold_alerts_stream_job,
    "dedupe_payments_stream": streams.dedupe_payments_stream_job,
    "ingest_payments_stream": streams.ingest_payments_stream_job,
    "fraud_cases": alerts.fraud_cases_job,
    "merchant_fraud_exposure": alerts.merchant_fraud_exposure_job,
    "missed_velocity_alerts": alerts.missed_velocity_alerts_job,
    "common_purchase_points": alerts.common_purchase_points_job,
    "recurring_payments": statements.recurring_payments_job,
    "user_monthly_statement": statements.user_monthly_statement_job,
    "cashflow_restatements": statements.cashflow_restatements_job,
    "messages_to_gold_stream": streams.messages_to_gold_stream_job,
    "ingest_error_rate_stream": streams.ingest_error_rate_stream_job,
    "purge_inactive_users": retention.purge_inactive_users_job,
    "alert_forecast": alerts.alert_forecast_job,
    "rollback_cleanup": maintenance.rollback_cleanup_job,
    "payload_field_report": ingest.payload_field_report_job,
}

#: Long-running streams: ``run_*(spark, lake, out, once=False)`` in 5-minute micro-batches.
STREAMS = {
    "ingest": streams.run_ingest,
    "velocity": streams.run_velocity_alerts,
    "alert_sink": streams.run_alert_sink,
    "dedupe_payments": streams.run_dedupe_payments,
    "error_rate": streams.run_error_rate,
}

#: Jobs that keep tables of their own in the output folder, and the argument that takes it.
WRITERS = {"daily_refresh": "out_root", "fraud_alerts_all": "gold_path", "messages_to_velocity_alerts": "out_root",
           "expire_snapshots": "out_root", "table_maintenance": "out_root",
           "rollback_cleanup": "out_root", "purge_inactive_users": "out_root", "alert_forecast": "out_root"}

#: Those of them that also give a report, which replaces ``report`` in the output folder.
REPORTS = {"daily_refresh", "expire_snapshots", "table_maintenance", "rollback_cleanup"}

#: Jobs whose report must pass; the run exits non-zero when a check fails.
SUITES = {"silver_quality_suite", "gold_alert_quality_suite", "daily_refresh"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("lake", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--stream", action="store_true", help="run a long-running stream")
    parser.add_argument("--bootstrap", default=None, help="broker for ingest, velocity and alert_sink")
    parser.add_argument("--source", default=None, help="table that ingest, velocity or alert_sink reads instead of the lake's")
    parser.add_argument("--catalog", default=None, help="Iceberg catalog whose tables table_maintenance works on")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(STREAMS if args.stream else JOBS)))
        return 0
    builder = SparkSession.builder.appName(f"txnlake-{args.job}")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if args.stream:
        kwargs = {"bootstrap": args.bootstrap, "source": args.source} if args.job in ("ingest", "velocity", "alert_sink") else {}
        STREAMS[args.job](spark, args.lake, args.out, once=False, **kwargs).awaitTermination()
        return 0
    own = {WRITERS[args.job]: args.out} if args.job in WRITERS else {}
    if args.catalog and args.job == "table_maintenance":
        own["catalog"] = args.catalog
    result = JOBS[args.job](spark, args.lake, **own)
    if own and args.job not in REPORTS:
        return 0
    report = f"{args.out}/report" if own else args.out
    result.write.mode("overwrite").format(args.format).save(report)
    if args.job in SUITES:
        from txnlake.operators.quality import SuiteFailed, assert_passed
        try:
            assert_passed(spark.read.format(args.format).load(report))
        except SuiteFailed as err:
            print(err, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
