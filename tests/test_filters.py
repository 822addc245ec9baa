import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions.params import parse_params, used_filters
from tidemark.plans import filters
from tests.sqlcheck import assert_same, duck

CASES = [
    (jobs.filter_usage, filters.FILTER_USAGE_SQL),
    (jobs.parameter_share, filters.PARAMETER_SHARE_SQL),
    (jobs.parameter_counts, filters.PARAMETER_COUNTS_SQL),
    (jobs.parameters_by_tier, filters.PARAMETERS_BY_TIER_SQL),
    (jobs.filter_adoption_scores, filters.FILTER_ADOPTION_SCORES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_empty_category_is_not_used_but_empty_language_is(spark):
    df = spark.createDataFrame([('{"categories":"","languages":"","minDr":null}',)], "q string")
    used = df.select(used_filters(parse_params(F.col("q"))).alias("u")).first().u
    assert used == ["languages"]


def test_verdict_bands(spark):
    df = spark.createDataFrame([(30.0,), (20.0,), (19.99,), (10.0,), (3.0,), (1.0,), (0.99,)], "s double")
    got = [r.v for r in df.select(filters.adoption_verdict(F.col("s")).alias("v")).collect()]
    assert got == ["MUST HAVE", "MUST HAVE", "KEEP", "KEEP", "SECONDARY", "HIDE", "REMOVE"]
