"""Reports on a few written-out rows each, with the rows they must give."""

import datetime as dt

import pytest

from tidemark import jobs
from tidemark.plans import engagement, marketplace, projects
from tests.sqlcheck import assert_same, duck

ACCOUNTS = [("u1", "a@example.com", 50.0), ("u2", "b@example.com", None), ("u3", "c@example.com", 7.5)]


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame(ACCOUNTS, "id string, email string, balance double")


@pytest.fixture(scope="module")
def subscriptions(spark):
    return spark.createDataFrame([("s1", "u1", "standard", "active"), ("s2", "u1", "business", "active"), ("s3", "u2", "standard", "canceled")],
                                 "id string, user_id string, type string, stripe_status string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_paid_users(spark, accounts, subscriptions):
    orders = spark.createDataFrame([("completed", None, "b@example.com"), ("pending", "published", "x@example.com"), ("pending", "paid", "a@example.com"),
                                    ("created", "unpaid", "c@example.com"), ("completed", "paid", None)], "status string, payment_status string, buyer_email string")
    assert rows(projects.paid_users(accounts, subscriptions, orders)) == [
        ("a@example.com", True, True), ("b@example.com", True, False), ("x@example.com", True, False)]


def test_project_owners(spark, accounts, subscriptions):
    owned = spark.createDataFrame([("p1", "u1"), ("p2", "u1"), ("p3", "u2"), ("p4", "gone")], "id string, user_id string")
    prospects = spark.createDataFrame([("p1", "done", "link"), ("p1", "done", None), ("p3", "backlog", None), ("p3", "done", "l"), ("p3", "paid", "l"),
                                       ("p4", "done", "l"), ("none", "done", "l")], "project_id string, status string, live_link string")
    got = [tuple(r) for r in projects.top_project_owners(accounts, owned, prospects, subscriptions).drop("rank").collect()]
    assert got == [("u2", "b@example.com", None, 1, 3, 1, 1), ("u1", "a@example.com", "business", 2, 2, 2, 1)]


def test_units_spent_and_first_balance(spark, accounts):
    ledger = spark.createDataFrame([("u1", 10, "scan", "PAID"), ("u1", 5, "scan", "PAID"), ("u1", 9, "scan", "REFUND"), ("u1", None, None, "PAID"),
                                    ("u2", 3, "scan", "PAID"), ("gone", 4, "scan", "PAID"), (None, 4, "scan", "PAID"), ("u3", 1, "scan", "RESERVED")],
                                   "user_id string, amount int, action_type string, status string")
    assert rows(marketplace.unit_spend(ledger, accounts)) == [
        ("u1", "a@example.com", "scan", 15), ("u1", "a@example.com", None, 0), ("u2", "b@example.com", "scan", 3)]
    assert rows(marketplace.starting_balance(accounts, ledger).select("user_id", "units_spent", "starting_balance")) == [
        ("u1", 15, 65.0), ("u2", 3, 3.0), ("u3", 0, 7.5)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unit_spend_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(jobs.unit_spend(spark, root), duck(root), marketplace.UNIT_SPEND_SQL)


def test_catalogue_filters_sort_and_page(spark):
    catalogue = spark.createDataFrame([("a.test", 50.0, "test", 3), ("b.test", 500.0, "test", 9), ("c.example", 60.0, "example", 9), ("d.org", 70.0, "org", 5),
                                       ("e.test", None, "test", 8), ("f.test", 501.0, "test", 1), ("g.test", 55.0, "test", 3)],
                                      "domain string, price double, tld string, searches long")
    found = lambda **x: [r.domain for r in marketplace.filter_catalog(catalogue, sort=[("searches", True)], **x).collect()]
    chosen = {"ranges": {"price": (50, 500)}, "multi": {"tld": ["test", "example"]}}
    assert found(**chosen) == ["b.test", "c.example", "a.test", "g.test"]
    assert found(**chosen, page=2, page_size=3) == ["g.test"]
    assert found(flags={"price": False}) == ["e.test"]
    assert found(ranges={"price": (None, 50)}) == ["a.test"]


def test_credit_budget(spark, accounts):
    day = dt.date(2025, 12, 20)
    requests = ([("a@example.com", "/api/google-search/search", None)] * 70 + [("a@example.com", "/api/domains/search", '[{"name": 1}, {"name": 2}]')]
                + [("b@example.com", "/api/user/unlock", None)] * 2 + [("b@example.com", "/api/other", None)])
    log = spark.createDataFrame([(str(i), *r, day) for i, r in enumerate(requests)] + [("old", "c@example.com", "/api/user/unlock", None, dt.date(2025, 1, 1))],
                                "id string, email string, url string, request_body string, date date")
    got = {r.account_id: r for r in engagement.credit_budget(accounts, log, dt.date(2025, 12, 31)).collect()}
    assert {k: (r.credits_used, r.credits_remaining, r.warning, r.over_budget, r.smallest_plan) for k, r in got.items()} == {
        "u1": (70 * 60 + 2 * 2, 796, True, False, "Pro"), "u2": (30, 4970, False, False, "Free"), "u3": (0, 5000, False, False, "Free")}
