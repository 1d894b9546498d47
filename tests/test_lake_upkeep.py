"""Purging users, cleaning up after rollbacks, reporting payload fields and forecasting alerts, on small tables."""

import datetime as dt
import json
import random

import pytest

from tests.compare import assert_same, duck
from txnlake.operators import forecast, maintenance, retention
from txnlake.plans import alerts, retention as retention_jobs
from txnlake.plans.maintenance import rollback_cleanup_job
from txnlake.sources.tables import silver

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def days_ago(days, **less):
    return NOW - dt.timedelta(days=days) + dt.timedelta(**less)


def test_only_users_idle_in_both_tables_are_inactive(spark):
    paid = spark.createDataFrame([("old", days_ago(91)), ("old", days_ago(200)), ("edge", days_ago(90)), ("alerted", days_ago(95)),
                                  ("mixed", days_ago(95)), ("mixed", days_ago(1)), (None, days_ago(300))],
                                 "user_id string, transaction_timestamp timestamp")
    warned = spark.createDataFrame([("alerted", days_ago(10)), ("old", days_ago(90, seconds=-1)), ("gone", days_ago(100)), ("open", None)],
                                   "user_id string, window_end timestamp")
    users = retention.inactive_users(paid, warned)
    assert {r.user_id for r in users.collect()} == {"old", "gone"}
    assert sorted(str(r.user_id) for r in retention.without_users(paid, users).collect()) == ["None", "alerted", "edge", "mixed", "mixed"]


def test_purge_keeps_all_rows_of_active_users_and_ends_after_one_run(spark, odd, tmp_path):
    kept = retention_jobs.purge_inactive_users_job(spark, odd, str(tmp_path / "purged"))
    warned = spark.read.parquet(f"{tmp_path}/purged/fraud_alerts")
    report = spark.read.parquet(f"{tmp_path}/purged/purge_report").first()
    before = silver(spark, odd)
    assert report.removed_payments == before.count() - kept.count() > 0
    assert kept.exceptAll(before).count() == 0
    assert retention.inactive_users(kept, warned).count() == 0
    assert before.join(kept.select("user_id").distinct(), "user_id", "left_semi").count() == kept.count()


@pytest.fixture()
def lake(spark, tmp_path):
    """A lake folder with commits of made-up tables: a rollback, a loop of parents, no current commit, and two."""
    commits = [("chain", i, i - 1 if i else None, i == 40) for i in range(41)] + [("chain", 100, 20, False), ("chain", 101, 100, False)]
    commits += [("loop", 1, 3, False), ("loop", 2, 1, True), ("loop", 3, 2, False), ("loop", 4, 3, False)]
    commits += [("headless", 1, None, False), ("headless", 2, 7, False)]
    commits += [("two", 1, None, False), ("two", 2, 1, True), ("two", 3, 1, True), ("two", 4, 1, False), ("two", 4, 1, False)]
    spark.createDataFrame([(t, i, p, c) for t, i, p, c in commits], "table_name string, snapshot_id long, parent_id long, is_current boolean") \
        .write.parquet(f"{tmp_path}/lake/table_snapshots.parquet")
    files = [(f"{t}/{i}", t, i, 10 + i) for t, i, *_ in dict.fromkeys(commits)] + [("chain/unlisted", "chain", 999, 5), ("other/1", "other", 1, 5)]
    spark.createDataFrame(files, "file_path string, table_name string, snapshot_id long, file_size_in_bytes long") \
        .write.parquet(f"{tmp_path}/lake/data_files.parquet")
    return f"{tmp_path}/lake"


def test_rollbacks_abandon_what_no_current_commit_descends_from(spark, lake, tmp_path):
    got = {r.table_name: tuple(r)[1:] for r in rollback_cleanup_job(spark, lake, f"{tmp_path}/out").collect()}
    assert got == {"chain": (41, 2, 2, 221), "loop": (3, 1, 1, 14), "headless": (2, 0, 0, 0), "two": (3, 1, 1, 14)}
    left = {r.file_path for r in spark.read.parquet(f"{tmp_path}/out/data_files").collect()}
    gone = {r.file_path for r in spark.read.parquet(f"{tmp_path}/out/abandoned_files").collect()}
    assert gone == {"chain/100", "chain/101", "loop/4", "two/4"} and not gone & left
    assert {"chain/unlisted", "other/1", "chain/0", "headless/2"} <= left


def test_rollback_cleanup_equals_recursive_sql(spark, odd):
    assert_same(rollback_cleanup_job(spark, odd), duck(odd, maintenance.ROLLBACK_CLEANUP_SQL))


def unlike_names(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("a repeated name makes a message malformed")
    return dict(pairs)


def hours_of(spark, warned_after=None):
    """Payments of 30 users over 20 days, of whom every third pays often and then has alerts."""
    r, start = random.Random(4), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    paid, warned = [], []
    for user in range(30):
        for _ in range(200 if user % 3 == 0 else 40):
            at = start + dt.timedelta(seconds=r.randrange(20 * 86400))
            paid.append((f"u{user}", at))
            if user % 3 == 0 and r.random() < 0.2:
                warned.append((f"u{user}", at + dt.timedelta(hours=1), at + dt.timedelta(hours=1, minutes=10)))
    warned = [w for w in warned if warned_after is None or w[2] <= warned_after]
    return forecast.user_hours(spark.createDataFrame(paid, "user_id string, transaction_timestamp timestamp"),
                               spark.createDataFrame(warned, "user_id string, window_start timestamp, window_end timestamp"))


def test_forecast_ranks_alerts_and_learns_from_the_past_only(spark):
    hours = hours_of(spark).cache()
    split = forecast.split_hour(hours)
    model = forecast.trained(hours, split)
    found = forecast.forecast(hours, model, split)
    by_count = forecast.forecast(hours, None, split)
    assert forecast.held_out_quality(found) >= forecast.held_out_quality(by_count) - 0.02 and found.where("score < 0 OR score > 1").count() == 0
    cut = dt.datetime.fromtimestamp(split * 3600, dt.timezone.utc)
    without_future = forecast.trained(hours_of(spark, cut), split)
    assert without_future.stages[-1].coefficients.toArray() == pytest.approx(model.stages[-1].coefficients.toArray(), abs=1e-6)


def test_forecast_without_alerts_counts_payments(spark):
    hours = hours_of(spark, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    split = forecast.split_hour(hours)
    assert forecast.trained(hours, split) is None
    found = forecast.forecast(hours, None, split)
    assert found.where("alert_next_hour OR score NOT BETWEEN 0 AND 1").count() == 0


def test_forecasts_and_model_are_stored(spark, sf001, tmp_path):
    found = alerts.alert_forecast_job(spark, sf001, f"{tmp_path}/forecast")
    assert found.groupBy("user_id", "hour").count().where("count > 1").count() == 0
    assert spark.read.parquet(f"{tmp_path}/forecast/quality").first()[0] > 0.7
    assert forecast.PipelineModel.load(f"{tmp_path}/forecast/model").stages


def test_hours_are_joined_with_their_alerts_once(spark):
    hours = spark.createDataFrame([], "user_id string, transaction_timestamp timestamp")
    alerts = spark.createDataFrame([], "user_id string, window_start timestamp, window_end timestamp")
    plan = forecast.user_hours(hours.repartition(2), alerts.repartition(2))._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join ") == 1
