"""Cases, merchants, missed alerts, statements and restatements, on small tables worked out by hand."""

import datetime as dt
from decimal import Decimal

from txnlake.operators import cases
from txnlake.plans import alerts, statements
from txnlake.sources.tables import GOLD_ALERT_SCHEMA, SILVER_SCHEMA


def at(day, hour=0, minute=0, month=3):
    return dt.datetime(2025, month, day, hour, minute, tzinfo=dt.timezone.utc)


def payments(spark, rows):
    names = SILVER_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SILVER_SCHEMA)


def payment(id_, time, amount=10, arrived=None, user="u", source="gopay", **more):
    return {"transaction_id": id_, "user_id": user, "amount": Decimal(amount), "transaction_timestamp": time,
            "ingested_at": arrived or time, "source": source, **more}


def alert(spark, rows):
    return spark.createDataFrame([(u, s, e, len(ids), None, ids, None, None, kind, None) for u, s, e, ids, kind in rows],
                                 GOLD_ALERT_SCHEMA)


def test_overlapping_alerts_become_one_case(spark):
    found = alert(spark, [
        ("u", at(1, 10), at(1, 11), ["a", "b"], "velocity"), ("u", at(1, 11), at(3, 9), ["b", "c"], "geo_anomaly"),
        ("u", at(3, 9), at(3, 9), ["d"], "high_amount"), ("u", at(3, 10), at(3, 10), ["e"], "high_amount"),
        ("v", at(1, 10), at(1, 10), ["f"], "high_amount")])
    paid = payments(spark, [payment(i, at(1), n) for n, i in enumerate("abcdef", 1)] + [payment("a", at(1), 50, at(2))])
    got = {(r.user_id, r.case_start.day, r.alert_count, tuple(r.alert_types), tuple(r.transaction_ids), r.payment_count,
            r.amount_at_risk) for r in cases.fraud_cases(found, paid).collect()}
    assert got == {("u", 1, 3, ("geo_anomaly", "high_amount", "velocity"), tuple("abcd"), 4, Decimal(10)),
                   ("u", 3, 1, ("high_amount",), ("e",), 1, Decimal(5)), ("v", 1, 1, ("high_amount",), ("f",), 1, Decimal(6))}


def test_cases_hold_every_alert(spark, sf001):
    total = alerts.fraud_cases_job(spark, sf001).groupBy().sum("alert_count").first()[0]
    assert total == alerts.detected_alerts(spark, sf001).count()


def test_merchants_keep_unflagged_payments(spark):
    paid = payments(spark, [payment("a", at(1), 1, gopay_merchant_id="m"), payment("b", at(1), 2, user="v", gopay_merchant_id="m"),
                            payment("c", at(1), 4, gopay_merchant_id=""), payment("d", at(1), 8, source="ovo", ovo_merchant_name="m")])
    found = alert(spark, [("u", at(1), at(1), ["a"], "velocity"), ("u", at(1), at(1), ["a", "c"], "high_amount")])
    got = {tuple(r) for r in cases.merchant_exposure(found, paid).collect()}
    assert got == {("gopay", "m", 2, 2, Decimal(3), 1, Decimal(1), 0.5), ("ovo", "m", 1, 1, Decimal(8), 0, Decimal(0), 0.0)}


def test_missed_alerts_are_those_with_late_payments(spark):
    burst = [payment(f"b{n}", at(1, 10, 0), arrived=at(1, 10, 1)) for n in range(5)]
    later = [payment("x", at(1, 12), arrived=at(1, 12), user="v")]
    late = [payment("late", at(1, 10, 0), arrived=at(1, 13))]
    got = cases.missed_velocity_alerts(payments(spark, burst + later + late)).collect()
    assert len(got) == 10 and {(r.txn_count, r.on_time_count) for r in got} == {(6, 5)}
    assert cases.missed_velocity_alerts(payments(spark, burst + [payment("b5", at(1, 10, 0), arrived=at(1, 10, 1))] + later)).count() == 0


def test_statement_compares_with_the_month_before(spark):
    paid = payments(spark, [payment("a", at(1), 5, source="bca", cashback_amount=Decimal(1)), payment("a", at(1), 5, at(2), source="bca"),
                            payment("b", at(1, month=4), 7, source="visa"), payment("c", at(1, month=6), 9, source="other")])
    got = [tuple(r)[2:] for r in statements.user_monthly_statement(paid).orderBy("month").collect()]
    assert got == [(1, 5, 5, 0, 0, 1, None, None), (1, 7, 0, 0, 7, 0, 5, 2), (1, 9, 0, 0, 0, 0, 0, 9)]


def test_restatements_tell_late_from_resent(spark):
    paid = payments(spark, [payment("a", at(1), 1), payment("a", at(1), 1, at(1, 2, month=4)),
                            payment("b", at(1), 2, at(1, 2, month=4)), payment("c", at(1), 4, at(1, 1, month=4))])
    (row,) = statements.cashflow_restatements(paid).collect()
    assert tuple(row)[3:] == (2, 5, 4, 8, 1, 1)


def test_recurring_payments_are_runs_of_months(spark):
    rows = [payment(f"p{i}", dt.datetime(2025 + (10 + i) // 12, (10 + i) % 12 + 1, 5, tzinfo=dt.timezone.utc), 10 + i, gopay_merchant_id="gym")
            for i in (0, 1, 2, 4, 5)]  # November to January, then March and April
    rows += [payment("p0", at(30, month=12), 99, gopay_merchant_id="gym"), payment("x", at(1), gopay_merchant_id="")]  # a resent copy, and no merchant
    rows += [payment(f"o{i}", at(9, month=i), source="ovo", ovo_merchant_name="gym") for i in (1, 2, 3)]
    got = {(r.source, r.month_count, r.payment_count, r.total_amount, r.monthly_amount, r.ongoing) for r in statements.recurring_payments(payments(spark, rows)).collect()}
    assert got == {("gopay", 3, 3, Decimal("33.00"), 11.0, False), ("ovo", 3, 3, Decimal("30.00"), 10.0, False)}
    again = statements.recurring_payments(payments(spark, rows), months=2).where("first_month > '2026-02-01'").collect()
    assert [(r.month_count, r.ongoing) for r in again] == [(2, True)]


def test_purchase_points_count_alerts_after_the_first_visit(spark):
    rows = [payment(f"{user}{i}", at(day), user=user, source="bca", bca_terminal_id=point)
            for i, (user, day, point) in enumerate([("a", 1, "t1"), ("a", 9, "t1"), ("b", 2, "t1"), ("c", 3, "t1"), ("a", 20, "t2"), ("d", 1, "t2"), ("d", 2, "")])]
    found = alert(spark, [("a", at(5), at(5), ["x"], "velocity"), ("a", at(5, 3), at(5, 3), ["x"], "velocity"),  # after t1, before t2
                          ("b", at(2), at(2), ["x"], "velocity"),  # at the very moment of the visit
                          ("c", at(2), at(2), ["x"], "velocity"), ("c", at(2, month=4), at(2, month=4), ["x"], "velocity"),  # 30 days after it
                          ("d", at(1, month=4), at(1, month=4), ["x"], "velocity")])  # 31 days after it
    got = {r.point: tuple(r)[2:] for r in cases.common_purchase_points(found, payments(spark, rows)).collect()}
    assert got == {"t1": (3, 2, 2 / 3, (2 / 3) / (2 / 5)), "t2": (2, 0, 0.0, 0.0)}
