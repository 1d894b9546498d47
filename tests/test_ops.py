import datetime as dt

import pytest

from tests.compare import assert_same, duck
from txnlake.operators import health, maintenance, quality
from txnlake.plans import health as hj
from txnlake.plans import maintenance as mj
from txnlake.plans import quality as qj
from txnlake.plans import refresh as rj
from txnlake.sources.tables import SILVER_COLUMNS, silver

CASES = [
    (hj.ingest_error_rate_job, health.INGEST_ERROR_RATE_SQL, ["source", "window_start"]),
    (hj.ingest_latency_p95_job, health.INGEST_LATENCY_P95_SQL, ["source", "window_start"]),
    (hj.silver_writer_lag_job, health.SILVER_WRITER_LAG_SQL, ["window_start"]),
    (hj.sustained_health_alerts_job, health.SUSTAINED_HEALTH_ALERTS_SQL, None),
    (hj.alert_delivery_lag_job, health.ALERT_DELIVERY_LAG_SQL, ["window_start"]),
    (qj.silver_quality_suite_job, quality.SILVER_QUALITY_SUITE_SQL, ["column_name", "check_name"]),
    (mj.compaction_plan_job, maintenance.COMPACTION_PLAN_SQL, None),
    (mj.expire_snapshots_job, maintenance.EXPIRE_SNAPSHOTS_SQL, None),
    (mj.table_maintenance_job, maintenance.TABLE_MAINTENANCE_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, key, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), duck(root, sql), sort_by=key)


def test_latency_approx_rank_bound(spark, sf001):
    approx = hj.ingest_latency_p95_approx_job(spark, sf001).toPandas()
    exact = hj.ingest_latency_p95_job(spark, sf001).toPandas()
    assert len(approx) == len(exact)
    durations = duck(sf001, """
        SELECT source, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', received_at)) AS ws,
               list(duration_s ORDER BY duration_s) FILTER (WHERE duration_s IS NOT NULL) AS d
        FROM (SELECT request_id, any_value(source) source, any_value(received_at) received_at,
                     any_value(duration_s) duration_s FROM ingest_log GROUP BY request_id)
        GROUP BY ALL""")
    lists = {(r.source, r.ws): list(r.d) if r.d is not None else [] for r in durations.itertuples()}
    for r in approx.itertuples():
        d = lists[(r.source, r.window_start)]
        assert r.samples == len(d)
        if not d:
            assert r.p95_s != r.p95_s or r.p95_s is None
            continue
        assert r.p95_s in d
        n = len(d)
        lo = max(0, int(0.94 * (n - 1)) - 1)
        hi = min(n - 1, int(0.96 * (n - 1)) + 2)
        rank_lo = d.index(r.p95_s)
        rank_hi = n - 1 - d[::-1].index(r.p95_s)
        assert rank_lo <= hi and rank_hi >= lo


def test_quality_checks_fail_on_bad_rows(spark):
    df = spark.createDataFrame(
        [("a", "bca", 1), ("a", "BCA", 0), (None, "visa", 2), ("b", None, None)],
        "id string, source string, n int")
    report = quality.run_suite(df, "t", [quality.not_null("id"), quality.unique("id"),
                                         quality.accepted_values("source", quality.SOURCES),
                                         quality.between("n", lo=1)])
    got = {(r.column_name, r.check_name): r.failures for r in report.collect()}
    assert got == {("id", "not_null"): 1, ("id", "unique"): 1, ("source", "accepted_values"): 1,
                   ("n", "between"): 1}
    with pytest.raises(quality.SuiteFailed):
        quality.assert_passed(report)


def test_gold_suite_counts(spark, sf001):
    got = {(r.column_name, r.check_name): r.failures
           for r in qj.gold_alert_quality_suite_job(spark, sf001).collect()}
    expected = duck(sf001, """
        WITH j AS (SELECT try(json(msg_value)) j FROM alert_messages),
        o AS (SELECT j FROM j WHERE json_type(j) = 'OBJECT')
        SELECT count(*) FILTER (WHERE json_type(j, '$.user_id') IS DISTINCT FROM 'VARCHAR') AS u,
               count(*) FILTER (WHERE json_type(j, '$.alert_type') IS DISTINCT FROM 'VARCHAR') AS a,
               count(*) FILTER (WHERE json_type(j, '$.alert_type') = 'VARCHAR'
                   AND j->>'$.alert_type' NOT IN ('velocity', 'high_amount', 'geo_anomaly')) AS av,
               count(*) FILTER (WHERE json_type(j, '$.txn_count') IN ('UBIGINT', 'BIGINT')
                   AND (j->>'$.txn_count')::BIGINT < 1) AS b
        FROM o""").iloc[0]
    assert got[("user_id", "not_null")] == expected.u
    assert got[("alert_type", "not_null")] == expected.a
    assert got[("alert_type", "accepted_values")] == expected.av
    assert got[("txn_count", "between")] == expected.b


def test_daily_refresh_stops_after_failed_tests(spark, sf001, tmp_path):
    report = rj.daily_refresh_job(spark, sf001, out_root=str(tmp_path)).collect()
    assert len(report) == 18 and {r.stage for r in report} == {"test"}
    failed = {(r.table_name, r.column_name, r.check_name) for r in report if not r.passed}
    assert ("silver", "transaction_id", "unique") in failed
    for name in ["stg_transactions", "dim_user", "dim_source", "dim_time", "mart_monthly_cashflow",
                 "mart_user_summary", "mart_fraud_alerts"]:
        assert (tmp_path / name).exists()


def test_daily_refresh_runs_expectations_on_clean_input(spark, sf001, tmp_path):
    from txnlake.operators.dedupe import dedupe_payments
    from txnlake.plans.alerts import gold_from_messages
    clean_gold = gold_from_messages(spark, sf001).where(
        "alert_type IN ('velocity','high_amount','geo_anomaly') AND txn_count >= 1")
    report = rj.refresh(dedupe_payments(silver(spark, sf001)), clean_gold, str(tmp_path)).collect()
    assert len(report) == 22
    assert all(r.passed for r in report)


def test_compaction_keeps_rows(spark, sf001, tmp_path):
    out = mj.compact_payments_job(spark, sf001, out_path=str(tmp_path / "c"))
    src = silver(spark, sf001)
    assert out.columns == SILVER_COLUMNS
    assert out.count() == src.count()
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    days = {p.name for p in (tmp_path / "c").iterdir() if p.name.startswith("event_date=")}
    assert len(days) == src.selectExpr("to_date(transaction_timestamp)").distinct().count()


def test_expiry_spares_current(spark, sf001, tmp_path):
    out = mj.expire_snapshots_job(spark, sf001, out_root=str(tmp_path))
    kept = spark.read.parquet(str(tmp_path / "table_snapshots"))
    snaps = spark.read.parquet(f"{sf001}/table_snapshots.parquet")
    assert kept.count() + out.count() == snaps.count()
    assert kept.where("is_current").count() == snaps.where("is_current").count()
    cur = spark.read.parquet(f"{sf001}/table_snapshots.parquet").where("is_current")
    assert out.join(cur, "snapshot_id", "left_semi").count() == 0
    assert out.where(out.committed_at >= dt.datetime(2025, 12, 25)).count() == 0


def small_lake(spark, folder, missing=()):
    """Tables a, b and c of six small files each on one day, and their metadata; files of ``missing`` don't exist."""
    files, snapshots = [], []
    day, old, new = dt.date(2025, 12, 1), dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 31)
    for t, name in enumerate("abc"):
        for i in range(6):
            path = f"{folder}/{name}/part{i}"
            if name not in missing:
                spark.range(100 * i, 100 * i + 100).coalesce(1).write.parquet(path)
            files.append((path, name, day, 100, 1000, 10 * t + 1))
        for k, (at, current) in enumerate([(old, False), (old, True), (new, False)]):
            snapshots.append((name, 10 * t + k, None, at, "append", 100, current))
    spark.createDataFrame(files, "file_path string, table_name string, partition_date date, record_count long, "
                                 "file_size_in_bytes long, snapshot_id long").write.parquet(f"{folder}/data_files.parquet")
    spark.createDataFrame(snapshots, "table_name string, snapshot_id long, parent_id long, committed_at timestamp, operation string, "
                                     "added_records long, is_current boolean").write.parquet(f"{folder}/table_snapshots.parquet")
    return str(folder)


def test_maintenance_rewrites_files_and_trims_history(spark, tmp_path):
    root = small_lake(spark, tmp_path / "lake")
    report = mj.table_maintenance_job(spark, root, out_root=str(tmp_path / "out")).collect()
    assert [tuple(r) for r in report] == [(name, 6, 6000, 1) for name in "abc"]
    for t, name in enumerate("abc"):
        data = tmp_path / "out" / name / "data"
        assert len(list(data.glob("*/*.parquet"))) == 1
        assert sorted(r.id for r in spark.read.parquet(str(data)).collect()) == list(range(600))
        left = spark.read.parquet(str(tmp_path / "out" / name / "snapshots")).collect()
        assert sorted(r.snapshot_id for r in left) == [10 * t + 1, 10 * t + 2]


def test_maintenance_stops_at_the_first_failing_table(spark, tmp_path):
    root = small_lake(spark, tmp_path / "lake", missing="b")
    with pytest.raises(maintenance.MaintenanceFailed, match="compaction of b"):
        mj.table_maintenance_job(spark, root, out_root=str(tmp_path / "out"))
    assert (tmp_path / "out" / "a" / "snapshots").exists()
    assert not (tmp_path / "out" / "b" / "snapshots").exists() and not (tmp_path / "out" / "c").exists()


def test_p95_by_hand(spark):
    """Of 1 to 5, place 0.95 * 4 = 3.8 lies between 4 and 5; of twenty times 1 and a 3, place 19 is the last 1."""
    at = dt.datetime(2025, 7, 1, 10, 2)
    rows = ([("five", at, float(d)) for d in (3, 1, 5, 2, 4)] + [("five", at, None), ("none", at, None), ("one", at, 2.5)]
            + [("repeats", at, 1.0)] * 20 + [("repeats", at, 3.0)])
    got = {r.source: (r.samples, r.p95_s, r.breach)
           for r in health.latency_p95(spark.createDataFrame(rows, "source string, received_at timestamp, duration_s double")).collect()}
    assert got == {"five": (5, pytest.approx(4.8), True), "none": (0, None, False), "one": (1, 2.5, True), "repeats": (21, 1.0, False)}
