import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import billing, engagement, projects
from tidemark.schemas import SUBSCRIPTIONS
from tests.sqlcheck import assert_same, duck

CASES = [
    (jobs.mrr, billing.MRR_SQL),
    (jobs.user_base, billing.USER_BASE_SQL),
    (jobs.weekly_active_users, billing.WEEKLY_ACTIVE_USERS_SQL),
    (jobs.monthly_churn, billing.MONTHLY_CHURN_SQL),
    (jobs.lifetime_value, billing.LIFETIME_VALUE_SQL),
    (jobs.churn_timing, billing.CHURN_TIMING_SQL),
    (jobs.active_tenure, billing.ACTIVE_TENURE_SQL),
    (jobs.net_subscriber_change, billing.NET_SUBSCRIBER_CHANGE_SQL),
    (jobs.subscription_history, billing.SUBSCRIPTION_HISTORY_SQL),
    (jobs.low_balance_users, projects.LOW_BALANCE_USERS_SQL),
    (jobs.prospect_funnel, projects.PROSPECT_FUNNEL_SQL),
    (jobs.project_prospect_counts, projects.PROJECT_PROSPECT_COUNTS_SQL),
    (jobs.empty_projects, projects.EMPTY_PROJECTS_SQL),
    (jobs.feature_matrix, engagement.FEATURE_MATRIX_SQL),
    (jobs.batch_size_profile, engagement.BATCH_SIZE_PROFILE_SQL),
    (jobs.daily_volume_histogram, engagement.DAILY_VOLUME_HISTOGRAM_SQL),
    (jobs.active_days_histogram, engagement.ACTIVE_DAYS_HISTOGRAM_SQL),
    (jobs.cap_pressure, engagement.CAP_PRESSURE_SQL),
    (jobs.view_to_unlock_ratio, engagement.VIEW_TO_UNLOCK_RATIO_SQL),
    (jobs.power_users, engagement.POWER_USERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def _sub(i, plan, status, start, end=0, risk=False):
    return (f"s{i}", f"sub{i}", f"u{i}", None, plan, 100, "usd", "month", status, "p", risk,
            start, 0, 0, 0, end, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))


def test_mrr_published_arithmetic(spark):
    rows = ([_sub(i, "standard", "active", 1, risk=i < 3) for i in range(38)]
            + [_sub(100 + i, "business", "active", 1) for i in range(8)]
            + [_sub(200, "standard", "canceled", 1, 5)])
    got = {r.plan: r for r in billing.mrr(spark.createDataFrame(rows, SUBSCRIPTIONS)).collect()}
    assert got["total"].mrr == 2374 and got["total"].revenue_at_risk == 87
    assert got["standard"].at_risk == 3 and got["total"].active_subscriptions == 46


def test_subscription_history_rate(spark):
    rows = ([_sub(i, "standard", "active", 1) for i in range(46)]
            + [_sub(100 + i, "standard", "canceled", 1, 2) for i in range(50)]
            + [_sub(300, "standard", "past_due", 1)])
    r = billing.subscription_history(spark.createDataFrame(rows, SUBSCRIPTIONS)).first()
    assert (r.ever, r.active, r.churned, r.churn_pct) == (97, 46, 50, 51.5)


def test_band_labels():
    assert engagement.band_labels([1, 2, 4, 8, 15, 31]) == ["1", "2-3", "4-7", "8-14", "15-30", "31+"]
    assert engagement.band_labels([1, 2, 3]) == ["1", "2", "3+"]


def test_monthly_churn_counts_active_at_month_start(spark):
    jan, feb, mar = (int(dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc).timestamp()) for m in (1, 2, 3))
    rows = [_sub(1, "standard", "canceled", jan + 5, feb + 10),   # active at Feb 1, ends in Feb
            _sub(2, "standard", "active", jan + 1),                # active from Feb on
            _sub(3, "standard", "canceled", feb, feb)]             # starts and ends at Feb 1
    out = {r.month.month: r for r in
           billing.monthly_churn(spark.createDataFrame(rows, SUBSCRIPTIONS), dt.date(2025, 3, 15)).collect()}
    assert (out[1].active_at_start, out[1].ended) == (0, 0)
    assert (out[2].active_at_start, out[2].ended, out[2].churn_pct) == (2, 2, 100.0)
    assert (out[3].active_at_start, out[3].ended) == (1, 0)
