"""The alert mart and its reports on a few made-up alerts, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from txnlake.operators import fraud
from txnlake.plans import models, reports
from txnlake.sources.tables import GOLD_ALERT_SCHEMA, SILVER_SCHEMA


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2025, 7, day, hour, minute, second)


@pytest.fixture
def gold(spark):
    rows = [
        # user, window, payments, total, type, detected
        ("u1", at(1, 0, 0, 59), at(1, 0, 1, 1), 6, "10.00", "velocity", at(1, 9)),
        ("u2", at(1, 10), at(1, 10, 10), 9, "20.50", "velocity", at(1, 23, 59, 59)),
        ("u2", at(1, 10), at(1, 10, 10), 9, "20.50", "velocity", at(1, 23, 59, 59)),
        ("u3", at(2, 8), at(2, 8), 1, "10000000.01", "high_amount", at(2)),
    ]
    whole = [{"user_id": u, "window_start": a, "window_end": b, "txn_count": n, "total_amount": Decimal(t), "transaction_ids": ["x"],
              "sources": ["bca"], "cities": ["Jakarta"], "alert_type": k, "detected_at": d} for u, a, b, n, t, k, d in rows]
    return spark.createDataFrame([tuple(r[c] for c in GOLD_ALERT_SCHEMA.names) for r in whole], GOLD_ALERT_SCHEMA)


def test_mart_counts_minute_boundaries_and_keeps_repeats(gold):
    mart = models.mart_fraud_alerts(gold).collect()
    assert [r.user_id for r in mart] == ["u3", "u2", "u2", "u1"]
    assert [r.window_duration_minutes for r in mart] == [0, 10, 10, 1]
    assert not {"transaction_ids", "sources", "cities"} & set(mart[0].asDict())


def test_summary_by_detection_day(gold):
    got = [tuple(r) for r in reports.fraud_summary(models.alert_rows(gold)).collect()]
    assert got == [(at(2), 1, 1.0, 10000000.01), (at(1), 3, 8.0, pytest.approx(17.0))]
    assert [r.alert_date for r in reports.fraud_summary(models.alert_rows(gold), n=1).collect()] == [at(2)]


def test_recent_alerts_are_the_newest(gold):
    got = reports.recent_alerts(models.alert_rows(gold), n=3).collect()
    assert [(r.user_id, r.txn_count) for r in got] == [("u3", 1), ("u2", 9), ("u2", 9)]


def test_all_rules_together(spark):
    """Six payments within a minute, one large payment, and Jakarta to Tokyo in an hour."""
    def payment(name, user, amount, when, city):
        given = {"transaction_id": name, "user_id": user, "amount": Decimal(amount), "transaction_timestamp": when,
                 "location_city": city, "source": "bca", "schema_version": "1.0", "ingested_at": when}
        return tuple(given.get(c) for c in SILVER_SCHEMA.names)

    rows = ([payment(f"v{i}", "fast", "1.50", at(1, 10, 0, i), "Jakarta") for i in range(6)]
            + [payment("h", "rich", "10000000.01", at(1, 12), "Jakarta"), payment("l", "even", "10000000.00", at(1, 12), "Jakarta")]
            + [payment("g1", "far", "1.00", at(1, 12), "Jakarta"), payment("g2", "far", "1.00", at(1, 13), "Tokyo")])
    cities = spark.createDataFrame([("Jakarta", -6.2, 106.8), ("Tokyo", 35.7, 139.7)], "city string, lat double, lon double")
    alerts = fraud.all_fraud_alerts(spark.createDataFrame(rows, SILVER_SCHEMA), cities).collect()
    velocity = [r for r in alerts if r.alert_type == "velocity"]
    assert sorted(r.window_start for r in velocity) == [at(1, 9, 51 + i) for i in range(9)] + [at(1, 10)]
    assert all((r.user_id, r.txn_count, r.total_amount) == ("fast", 6, Decimal("9.00")) for r in velocity)
    assert all(r.transaction_ids == [f"v{i}" for i in range(6)] for r in velocity)
    assert sorted((r.alert_type, r.user_id) for r in alerts if r.alert_type != "velocity") == [("geo_anomaly", "far"), ("high_amount", "rich")]
