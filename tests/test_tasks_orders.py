import datetime as dt
import decimal

import pytest

from tidemark import jobs
from tidemark.plans import orders
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detail_views_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    oid = jobs.sample_order_id(spark, root)
    assert_same(jobs.order_detail(spark, root), con, orders.order_detail_sql(oid))
    email = jobs.sample_buyer(spark, root)
    assert_same(jobs.buyer_orders(spark, root), con, orders.buyer_orders_sql(email), ordered=True)


D = decimal.Decimal
TITLES = [
    ("101, Guest Post, alpha.example, $250.50, a@example.com", (1, 101, "Guest Post", "alpha.example", D("250.50"), "a@example.com")),
    ('ACTION REQUIRED! 102, Link Insertion, beta.example, 80, b@example.com"', (1, 102, "Link Insertion", "beta.example", D("80.00"), "b@example.com")),
    ("ID 103, gamma.example, $99, c@example.com", (2, 103, None, "gamma.example", D("99.00"), "c@example.com")),
    ("104 delta.example $75 d@example.com", (3, 104, None, "delta.example", D("104.00"), "d@example.com")),
    ("105, Guest Post, eps.example, $., e@example.com", (1, 105, "Guest Post", "eps.example", None, "e@example.com")),
    ("106, Guest Post, zeta.example, $1.2.3, f@example.com", (3, 106, None, "zeta.example", D("106.00"), "f@example.com")),
    ("107, Guest Post, eta.example, $1,200, g@example.com", (1, 107, "Guest Post", "eta.example", D("1.00"), "200, g@example.com")),
    ("ID 108 theta.example 60 h@example.com", (2, 108, None, "theta.example 60 h@example", None, "com")),
    ("ID 109, iota.example 35", (2, 109, None, "iota.example", D("3.00"), "5")),
    ("ID 110111 ask again", (3, 110111, None, None, D("110111.00"), None)),
    ("call the seller", (3, None, None, None, None, None)),
]


def _task(tid, fetched, updated, comments=()):
    return (tid, "1, Guest Post, a.example, $1, x@example.com", "", "u",
            ("outreach", "open"), (1, "u", "u@example.com"), [], None,
            [(c, "t", (1, "u", "e"), 0) for c in comments], 0, updated, None,
            dt.datetime(2025, 1, fetched, tzinfo=dt.timezone.utc))


def test_order_coverage_counts(spark):
    o = spark.createDataFrame([(1,), (2,)], "order_id bigint")
    b = spark.createDataFrame([(2,), (2,), (None,)], "order_number bigint")
    got = {r.side: r.records for r in orders.order_coverage(o, b).collect()}
    assert got == {"payment_only": 1, "fulfilment_only": 1, "both": 2}
