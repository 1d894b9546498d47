import re

import pytest
from pyspark.sql import functions as F
from txnlake.operators import fraud
from txnlake.plans import alerts
from txnlake.operators import dedupe

GOLD_NO_CLOCK = ["user_id", "window_start", "window_end", "txn_count", "total_amount",
                 "transaction_ids", "sources", "cities", "alert_type"]


def test_alert_decoding_rules(spark):
    """Made-up alert messages covering the Gold sink's decoding rules."""
    import json
    from txnlake.operators.alert_codec import decode_alerts, gold_rows, quarantined
    good = {"user_id": "u1", "window_start": "2025-07-01T10:00:00Z", "window_end": "2025-07-01 10:10:00",
            "txn_count": 6, "total_amount": 100.005, "transaction_ids": ["a", None], "sources": ["bca"],
            "alert_type": " velocity", "detected_at": "2025-07-01T10:25:00.123456+07:00"}
    cases = [
        json.dumps(good),
        json.dumps(dict(good, txn_count=0)),
        json.dumps(dict(good, user_id=None)),
        json.dumps(dict(good, txn_count=3000000000)),
        json.dumps(dict(good, window_start="soon")),
        json.dumps(dict(good, total_amount="12.5")),
        '{"user_id": "u1", "user_id": "u2"}',
        "[1, 2]",
        json.dumps(good)[:40],
    ]
    msgs = spark.createDataFrame([("fraud.alerts", 0, i, None, v, None) for i, v in enumerate(cases)],
                                 "topic string, topic_partition int, msg_offset bigint, msg_key string, "
                                 "msg_value string, broker_ts timestamp")
    decoded = decode_alerts(msgs)
    rows = {r.msg_offset: r for r in decoded.where("__ok").collect()}
    assert set(rows) == {0, 1}
    r = rows[0]
    assert str(r.total_amount) == "100.01" and r.alert_type == " velocity"
    assert r.transaction_ids == ["a", None] and r.cities is None
    assert r.detected_at.isoformat() == "2025-07-01T03:25:00.123456"
    assert r.window_end.isoformat() == "2025-07-01T10:10:00"
    assert rows[1].txn_count == 0
    assert gold_rows(decoded).count() == 2
    assert sorted(x.msg_offset for x in quarantined(decoded).collect()) == [2, 3, 4, 5, 6, 7, 8]


def test_late_rows_do_not_depend_on_bucketing(spark, sf001):
    from txnlake.sources.tables import silver
    s = silver(spark, sf001)
    one = dedupe.late_payments(s, buckets=1)
    many = dedupe.late_payments(s, buckets=13)
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).count() == 0


def _made_up_payments(spark):
    """Payments made up for the tests: two users around a full hour, with pauses, edges and equal times."""
    seconds = [0, 0, 1, 59, 60, 599, 600, 601, 3000, 3001, 3540, 3599, 3600, 3601, 3660, 4199, 4200, 9000]
    return spark.createDataFrame([(u, i, s) for u in ("a", "b") for i, s in enumerate(seconds)], "user_id string, i int, s int").selectExpr(
        "concat(user_id, i) AS transaction_id", "user_id", "CAST(i AS DECIMAL(18,2)) AS amount", "'Jakarta' AS location_city", "'bca' AS source",
        "timestamp_seconds(1751364000 + s) AS transaction_timestamp")


@pytest.mark.parametrize("size, slide", [("10 minutes", "1 minute"), ("10 minutes", "3 minutes"), ("90 seconds", "30 seconds"), ("2 hours", "1 hour")])
def test_windows_are_cut_from_gathered_payments(spark, size, slide):
    payments = _made_up_payments(spark)
    got = fraud.velocity_windows(payments, size, slide)
    want = (payments.groupBy("user_id", F.window("transaction_timestamp", size, slide).alias("w"))
            .agg(F.count("*").alias("n"), F.sum("amount").cast("decimal(28,2)").alias("total"), F.array_sort(F.collect_list("transaction_id")).alias("ids"))
            .select("user_id", "w.start", "w.end", "n", "total", "ids"))
    found = got.select("user_id", "window_start", "window_end", "txn_count", "total_amount", F.array_sort("transaction_ids"))
    assert sorted(found.collect()) == sorted(want.collect())
    assert "Expand" not in got._jdf.queryExecution().executedPlan().toString()  # payments aren't shuffled once for each window


def test_velocity_alerts_shuffle_payments_once(spark):
    plan = fraud.velocity_alerts(_made_up_payments(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan


def test_busy_payments_hold_every_crowded_window(spark):
    payments = _made_up_payments(spark)
    assert sorted(fraud.crowded_windows(fraud.busy_payments(payments)).collect()) == sorted(fraud.crowded_windows(payments).collect())


def test_alerts_read_only_what_their_columns_need(spark):
    payments = _made_up_payments(spark)
    cities = spark.createDataFrame([("Jakarta", -6.2, 106.8)], "city string, lat double, lon double")
    columns = ["user_id", "window_start"]
    found = fraud.all_fraud_alerts(payments, cities, columns=columns)
    assert sorted(found.collect()) == sorted(fraud.all_fraud_alerts(payments, cities).select(*columns).collect())
    plan = fraud.velocity_alerts(payments, columns=columns)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("transaction_id|source|location_city|amount", plan)


def _id_shuffles(df):
    """How often a plan shuffles rows by transaction id, reused shuffles aside."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # reuse is planned up front then
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return len([line for line in plan.splitlines() if "Exchange hashpartitioning(transaction_id" in line and "Reused" not in line])


def test_purchase_points_and_travel_rule_share_one_dedup(spark, sf0001):
    assert _id_shuffles(alerts.common_purchase_points_job(spark, sf0001)) == 1
