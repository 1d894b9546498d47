import pytest

from tests.compare import assert_same, duck
from txnlake.plans import models, reports

CASES = [
    (models.stg_transactions_job, models.STG_TRANSACTIONS_SQL, False),
    (models.mart_monthly_cashflow_job, models.MART_MONTHLY_CASHFLOW_SQL, True),
    (models.mart_user_summary_job, models.MART_USER_SUMMARY_SQL, False),
    (models.dim_user_job, models.DIM_USER_SQL, False),
    (models.dim_source_job, models.DIM_SOURCE_SQL, False),
    (models.dim_time_job, models.DIM_TIME_SQL, True),
    (reports.overview_stats_job, reports.OVERVIEW_STATS_SQL, False),
    (reports.cashflow_trend_job, reports.CASHFLOW_TREND_SQL, True),
    (reports.top_users_job, reports.TOP_USERS_SQL, True),
    (reports.user_activity_job, reports.USER_ACTIVITY_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_matches_sql(spark, job, sql, ordered, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), duck(root, sql), ordered=ordered)


def test_overview_approx_within_bound(spark, sf001):
    exact = reports.overview_stats_job(spark, sf001).first()
    approx = reports.overview_stats_approx_job(spark, sf001).first()
    assert approx.total_transactions == exact.total_transactions
    assert approx.total_volume == exact.total_volume
    assert approx.active_sources == exact.active_sources
    assert abs(approx.unique_users - exact.unique_users) <= 0.05 * exact.unique_users
