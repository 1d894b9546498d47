"""Data retention entry points."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import retention
from txnlake.plans.alerts import gold_from_messages
from txnlake.session import run_folder
from txnlake.sources.sinks import read_back
from txnlake.sources.tables import GOLD_ALERT_SCHEMA, SILVER_SCHEMA, silver


def purge_inactive_users_job(spark: SparkSession, root: str, out_root: str | None = None, now: dt.datetime = retention.DEFAULT_NOW,
                             max_idle: dt.timedelta = retention.MAX_IDLE) -> DataFrame:
    """Write Silver and Gold without inactive users as new tables; returns the new Silver.

    ``out_root`` gets ``payments``, ``fraud_alerts`` and ``purge_report``, one row with
    the users and rows left out. The new tables have no history, so purged users can't
    be read from an older version; drop the old ones once readers have moved. The ids of
    purged users are kept in memory only, never written.
    """
    alerts, payments = gold_from_messages(spark, root), silver(spark, root)
    out = out_root or run_folder(spark, "purge")
    users = retention.inactive_users(payments, alerts, now, max_idle).persist(StorageLevel.MEMORY_ONLY)
    try:
        found = [users.count()]
        for table, schema, name in ((payments, SILVER_SCHEMA, "payments"), (alerts, GOLD_ALERT_SCHEMA, "fraud_alerts")):
            retention.without_users(table, users).write.mode("errorifexists").parquet(f"{out}/{name}")
            found.append(table.count() - read_back(spark, f"{out}/{name}", schema=schema).count())
    finally:
        users.unpersist()
    (spark.createDataFrame([tuple(found)], "removed_users long, removed_payments long, removed_alerts long")
     .write.mode("errorifexists").parquet(f"{out}/purge_report"))
    return read_back(spark, f"{out}/payments", schema=SILVER_SCHEMA)
