"""Removing the personal data of users who are no longer active."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.maintenance import DEFAULT_NOW

MAX_IDLE = dt.timedelta(days=90)


def inactive_users(payments: DataFrame, alerts: DataFrame, now: dt.datetime = DEFAULT_NOW, max_idle: dt.timedelta = MAX_IDLE) -> DataFrame:
    """Users whose payments and alert windows all ended before ``now - max_idle``.

    A row without a time keeps its user. Each task first reduces a user's rows to one.
    """
    seen = (payments.select("user_id", F.col("transaction_timestamp").alias("at"))
            .unionByName(alerts.select("user_id", F.col("window_end").alias("at"))))
    idle = F.coalesce(F.col("at") < F.lit(now - max_idle).cast("timestamp"), F.lit(False))
    return seen.where("user_id IS NOT NULL").groupBy("user_id").agg(F.bool_and(idle).alias("idle")).where("idle").select("user_id")


def without_users(table: DataFrame, users: DataFrame) -> DataFrame:
    """``table`` without the rows of ``users``; rows without a user stay."""
    return table.join(users, "user_id", "left_anti").select(*table.columns)
