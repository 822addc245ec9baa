import pytest

from tidemark import jobs
from tidemark.plans import usage
from tests.sqlcheck import assert_same, duck

CASES = [
    (jobs.user_segments, usage.USER_SEGMENTS_SQL),
    (jobs.feature_usage, usage.FEATURE_USAGE_SQL),
    (jobs.search_actions, usage.SEARCH_ACTIONS_SQL),
    (jobs.unlock_actions, usage.UNLOCK_ACTIONS_SQL),
    (jobs.export_formats, usage.EXPORT_FORMATS_SQL),
    (jobs.backlink_actions, usage.BACKLINK_ACTIONS_SQL),
    (jobs.exports_by_source, usage.EXPORTS_BY_SOURCE_SQL),
    (jobs.project_actions, usage.PROJECT_ACTIONS_SQL),
    (jobs.top_urls, usage.TOP_URLS_SQL),
    (jobs.request_batch_sizes, usage.REQUEST_BATCH_SIZES_SQL),
    (jobs.limit_impact, usage.LIMIT_IMPACT_SQL),
    (jobs.export_attribution, usage.EXPORT_ATTRIBUTION_SQL),
    (jobs.daily_cap_hits, usage.DAILY_CAP_HITS_SQL),
    (jobs.usage_with_subscription, usage.USAGE_WITH_SUBSCRIPTION_SQL),
    (jobs.top_project_users, usage.TOP_PROJECT_USERS_SQL),
    (jobs.detail_view_usage, usage.DETAIL_VIEW_USAGE_SQL),
    (jobs.url_prefix_lookup, usage.URL_PREFIX_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)
