"""Reports and loads on small rows with the expected result written out."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tidemark.operators import loads
from tidemark.plans import billing, marketplace, orders, projects
from tidemark.sources import documents, files
from tidemark.sources.warehouse import Warehouse

LINK = "page_url string, target_domain string, target_url string, anchor string, rel string"


def test_every_change_of_a_link_is_reported(spark):
    before = spark.createDataFrame([("p", "a.com", "u1", "x", "follow"), ("q", "a.com", "u", "x", ""), ("r", "a.com", "u", "x", "")], LINK)
    after = spark.createDataFrame([("p", "a.com", "u2", "y", "nofollow"), ("q", "b.com", "u", "x", "")], LINK)
    got = sorted((r.page_url, r.change) for r in marketplace.link_changes(before, after).collect())
    assert got == [("p", "anchor changed"), ("p", "nofollow"), ("p", "url changed"), ("q", "link removed"), ("r", "page removed")]


def test_spellings_of_a_domain_have_one_best_price(spark):
    offers = spark.createDataFrame([("a.com", 9.0, "s1", "completed"), ("www.A.com", 5.0, "s2", "completed")],
                                   "domain string, price double, seller_email string, status string")
    found = marketplace.match_buyable(spark.createDataFrame([("https://a.com/x",)], "domain string"), offers).collect()
    assert [(r.domain, r.best_price) for r in found] == [("a.com", 5.0)]
    assert {(r.domain, r.best_price) for r in orders.best_offers(offers).collect()} == {("a.com", 9.0), ("www.A.com", 5.0)}


def test_revenue_has_a_total_without_active_subscriptions(spark):
    schema = "type string, stripe_status string, cancel_at_period_end boolean"
    assert [tuple(r) for r in billing.mrr(spark.createDataFrame([("standard", "canceled", None)], schema)).collect()] == [("total", 0, 0.0, 0, 0.0)]
    rows = [("standard", "active", i < 3) for i in range(38)] + [("business", "active", None)] * 8
    assert sorted(map(tuple, billing.mrr(spark.createDataFrame(rows, schema)).collect())) == [
        ("business", 8, 1272.0, 0, 0.0), ("standard", 38, 1102.0, 3, 87.0), ("total", 46, 2374.0, 3, 87.0)]


def test_completed_orders_are_done_with_a_live_link(spark):
    p = spark.createDataFrame([("1", "u")], "id string, user_id string")
    x = spark.createDataFrame([("a", "1", "done", "l"), ("b", "1", "done", None), ("c", "9", "done", "l")],
                              "id string, project_id string, status string, live_link string")
    assert tuple(projects.projects_overview(p, x).first()) == (1, 1, 2, 1)


def test_backfill_counts_days_by_the_session_clock(spark, scratch):
    rows = [(i, dt.datetime(2025, 1, 1 + i // 4, 6 * (i % 4), tzinfo=dt.timezone.utc)) for i in range(12)]
    source = spark.createDataFrame(rows, "id int, timestamp timestamp").withColumn("date", F.to_date("timestamp"))
    zone = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Pacific/Auckland"
        time.tzset()
        wh = Warehouse(spark, scratch)
        wh.publish("log", source.where("id < 8"), partition_by=["date"])
        loads.backfill_by_day(wh, "log", source)
        assert sorted(r.id for r in wh.read("log").select("id").collect()) == list(range(12))
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_a_load_after_a_failed_write_succeeds(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.publish("t", spark.range(3))
    os.makedirs(wh.version_path("t", 2))  # what a failed write leaves behind
    wh.publish("t", spark.range(5))
    assert wh.read("t").count() == 5


def test_stored_rows_are_replaced_by_key_on_the_next_run(spark, scratch):
    wh = Warehouse(spark, scratch)
    loads.store_upsert(wh, "t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["k"])
    got = loads.store_upsert(wh, "t", spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), ["k"])
    assert sorted(map(tuple, got.collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_quotes_survive_a_csv_round_trip(spark, scratch):
    rows = spark.createDataFrame([('say "hi", ok', 1)], "t string, n int")
    files.export_csv(rows, f"{scratch}/a")
    documents.export_documents(spark.createDataFrame([('{"_id": "1", "a": {"b": "x, y"}}',)], "doc string"), f"{scratch}/b")
    read = spark.read.option("header", "true").option("escape", '"')
    assert read.csv(f"{scratch}/a").first().t == 'say "hi", ok'
    assert read.csv(f"{scratch}/b").first().a == '{"b":"x, y"}'
