"""Streams fed one file per batch; the payments below are made up for the tests."""

import datetime as dt
from decimal import Decimal

from txnlake.operators import fraud
from txnlake.sources.tables import SILVER_SCHEMA


def _rows(spark, items):
    base = dict.fromkeys([f.name for f in SILVER_SCHEMA.fields])
    out = []
    for i, (user, ts) in enumerate(items):
        r = dict(base, transaction_id=f"t{user}{i}", user_id=user, amount=Decimal(1), location_city="Jakarta",
                 source="bca", schema_version="1.0", transaction_timestamp=ts, ingested_at=ts)
        out.append(tuple(r[f.name] for f in SILVER_SCHEMA.fields))
    return spark.createDataFrame(out, SILVER_SCHEMA)


def test_velocity_window_edges(spark):
    t0 = dt.datetime(2025, 7, 1, 10, 0, 0)
    five = [("a", t0 + dt.timedelta(seconds=i)) for i in range(5)]
    six = [("b", t0 + dt.timedelta(seconds=i)) for i in range(6)]
    stairs = [("c", t0 + dt.timedelta(minutes=i)) for i in range(6)]
    edge = [("d", t0 + dt.timedelta(seconds=i)) for i in range(5)] + [("d", t0 + dt.timedelta(minutes=10))]
    out = fraud.velocity_alerts(_rows(spark, five + six + stairs + edge)).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r.user_id, []).append(r.window_start)
    assert "a" not in by_user and "d" not in by_user
    assert len(by_user["b"]) == 10 and min(by_user["b"]) == dt.datetime(2025, 7, 1, 9, 51)
    assert len(by_user["c"]) == 5 and min(by_user["c"]) == dt.datetime(2025, 7, 1, 9, 56)
