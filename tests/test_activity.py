import datetime as dt

import pytest

from tidemark import jobs
from tidemark.plans import activity, web
from tests.sqlcheck import assert_same, duck

CASES = [(jobs.rolling_active_users, activity.ROLLING_ACTIVE_USERS_SQL), (jobs.retention_cohorts, activity.RETENTION_COHORTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_new_days_are_added_without_reading_older_requests(spark, scratch):
    rows = [(day(0), "a"), (day(0), "a"), (day(2), "b"), (day(40), "a"), (day(40), None)]
    log = spark.createDataFrame(rows, "date date, email string")
    activity.store_daily_users(f"{scratch}/u", log)
    later = spark.createDataFrame([(day(0), "not read"), (day(40), "a"), (day(40), "c"), (day(41), "a")], "date date, email string")
    activity.store_daily_users(f"{scratch}/u", later, since=day(40))
    got = {(r.date - day(0)).days: tuple(r)[1:] for r in activity.rolling_active_users(spark.read.parquet(f"{scratch}/u")).collect()}
    assert sorted(got) == list(range(42))
    assert [got[k] for k in (0, 1, 2, 7, 8, 9, 29, 30, 31, 32, 39, 40, 41)] == [
        (1, 1, 1), (0, 1, 1), (1, 2, 2), (0, 1, 2), (0, 1, 2), (0, 0, 2), (0, 0, 2), (0, 0, 1), (0, 0, 1), (0, 0, 0), (0, 0, 0), (2, 2, 2), (1, 2, 2)]


def event(visitor, session, name, at, page=None):
    value = lambda s=None, i=None: (s, i, None)
    params = [("ga_session_id", value(i=session))] + ([("page_location", value(page))] if page else [])
    return (visitor, name, at, params)


def test_paths_before_a_signup(spark):
    events = [
        event("a", 1, "page_view", 3, "/x"), event("a", 1, "page_view", 1, "/x"), event("a", 1, "page_view", 4, "/y"), event("a", 1, "page_view", 4, "/y"),
        event("a", 1, "page_view", 5), event("a", 1, "sign_up", 9), event("a", 1, "sign_up", 6), event("a", 1, "page_view", 7, "/late"),
        event("b", 1, "page_view", 1, "/y"), event("b", 1, "page_view", 1, "/x"), event("b", 1, "page_view", 2, "/y"), event("b", 1, "sign_up", 3),
        event("c", 1, "sign_up", 3), event("c", None, "sign_up", 3), event("d", 1, "page_view", 3, "/x"),
        event("e", 1, "page_view", 2, "/x"), event("e", 1, "page_view", 3, "/y"), event("e", 1, "sign_up", 4)]
    schema = ("user_pseudo_id string, event_name string, event_timestamp long, "
              "event_params array<struct<key: string, value: struct<string_value: string, int_value: long, double_value: double>>>")
    got = [tuple(r) for r in web.signup_paths(spark.createDataFrame(events, schema)).collect()]
    # Visitor b saw both pages at one moment, so /x comes first, and then /y twice in a row.
    assert got == [("/x > /y", 2, 3, 75.0), ("", 0, 1, 25.0)]
