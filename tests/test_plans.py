"""Plan checks: date windows reach the Parquet scan, columns are pruned, and reports run
without Python evaluation except where a Python function is the point."""
import pytest

from tidemark import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_and_pruning_reach_the_scan(spark, sf_dir):
    plan = _plan(jobs.user_segments(spark, sf_dir))
    assert "GreaterThanOrEqual(date," in plan
    assert "ReadSchema: struct<id:string,email:string,subscription_type:string,date:date>" in plan


def test_prefix_filter_reaches_the_scan(spark, sf_dir):
    assert "StringStartsWith(url," in _plan(jobs.url_prefix_lookup(spark, sf_dir))


def test_catalogue_sorts_no_listings(spark, sf_dir):
    assert "SortAggregate" not in _plan(jobs.filter_catalog(spark, sf_dir))


@pytest.mark.parametrize("job", [jobs.filter_usage, jobs.export_attribution, jobs.sync_tasks, jobs.feature_matrix,
                                 jobs.pivot_behaviour_metrics, jobs.traffic_daily, jobs.chunk_transcripts,
                                 jobs.monthly_churn, jobs.search_report])
def test_no_python_evaluation(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("job", [jobs.export_attribution, jobs.sync_tasks, jobs.chunk_transcripts])
def test_results_do_not_depend_on_partition_count(spark, sf_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in job(spark, sf_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in job(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
