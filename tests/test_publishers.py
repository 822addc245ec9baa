"""Publisher history, feature conversion, traffic places and landed listings on small rows."""

import datetime as dt
import json

from tidemark import schemas
from tidemark.plans import engagement, meeting_pages, publishers, web

HISTORY = ("domain string, date date, dr int, authority_score int, organic_traffic long, total_traffic long, "
           "ref_domains long, best_price double, offers int")


def _history(spark, *rows):
    return spark.createDataFrame([(d, dt.date(*day), 1, 2, traffic, 9, 3, price, 1) for d, day, traffic, price in rows], HISTORY)


def test_catalogue_takes_the_latest_day_and_the_lowest_recent_month(spark):
    rows = [("a", (2025, 1, 5), 1, 5.0), ("a", (2025, 5, 1), 40, 5.0), ("a", (2025, 5, 30), 70, 5.0), ("a", (2025, 5, 31), None, 5.0),
            ("a", (2025, 6, 2), 90, 5.0), ("a", (2025, 7, 1), None, None), ("a", (2025, 7, 1), None, None), ("b", (2025, 7, 1), None, 1.0)]
    got = {r.domain: r for r in publishers.publisher_catalogue(_history(spark, *rows), months=3).collect()}
    a = got["a"]
    assert (a.organic_traffic, a.min_monthly_organic_traffic, a.best_price) == (None, 70, None)
    assert (a.created_on, a.updated_on) == (dt.date(2025, 1, 5), dt.date(2025, 7, 1))
    assert got["b"].min_monthly_organic_traffic is None and len(got) == 2


def test_price_changes_pass_over_days_without_a_price(spark):
    rows = [("a", (2025, 1, d), 1, p) for d, p in enumerate([0.0, None, 0.0, 8.0, float("nan"), 8.0, 6.0, 6.0], 1)]
    got = publishers.price_changes(_history(spark, *rows, *rows, ("b", (2025, 1, 1), 1, 3.0))).orderBy("date").collect()
    assert [(r.date.day, r.old_price, r.new_price, r.change_pct) for r in got] == [(4, 0.0, 8.0, None), (7, 8.0, 6.0, -25.0)]


def _request(number, email, body, url="/api/domains/search", hour=0):
    at = dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc)
    return {"id": str(number), "email": email, "url": url, "request_body": body, "timestamp": at}


def test_missing_domains_count_each_request_once(spark):
    def search(*items):
        return json.dumps({"search": json.dumps(list(items))})
    rows = [_request(1, "u", search({"name": " New.com"}, {"name": "new.com"}, {"name": 5}, {"x": 1}, 7, {"name": " "}, {"name": "old.com "})),
            _request(2, "v", search({"name": "NEW.com"}), hour=3), _request(3, None, search({"name": "new.com"}), hour=2),
            _request(4, "w", search({"name": "new.com"})[:-3]), _request(5, "w", '{"search": [{"name": "new.com"}]}'),
            _request(6, "w", None), _request(7, "w", search({"name": "new.com"}), url="/api/domains/list")]
    logs = spark.createDataFrame([*rows, rows[0]], schemas.REQUEST_LOG)
    got = publishers.missing_domains(logs, _history(spark, ("Old.com", (2025, 1, 1), 1, 1.0))).collect()
    assert [(r.domain, r.searches, r.users, r.first_searched.hour - r.last_searched.hour) for r in got] == [("new.com", 3, 2, -3)]


def test_conversion_counts_only_use_before_subscribing(spark):
    rows = [_request(1, "a", None, "/x"), _request(2, "b", None, "/x", 5), _request(3, "c", None, "/x"), _request(4, "a", None, "/x", 9)]
    accounts = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c"), ("4", "d")], "id string, email string")
    noon, two = int(dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp()), int(dt.datetime(2025, 1, 1, 2, tzinfo=dt.timezone.utc).timestamp())
    paid = spark.createDataFrame([("1", noon), ("1", noon + 99), ("1", 0), ("2", two), ("3", 0)], "user_id string, start_date long")
    logs = spark.createDataFrame(rows, schemas.REQUEST_LOG)
    got = engagement.conversion_by_feature(logs, accounts, paid, [("X", "%/x%"), ("Y", "%/y%")]).orderBy("feature").collect()
    assert list(map(tuple, got)) == [("X", 2, 1, 50.0, 0.5), ("Y", 0, 0, None, None)]


def test_sessions_count_under_the_place_of_their_first_event(spark):
    def event(visitor, session, second, country, device, name="page_view"):
        return {"event_date": "20250102", "event_timestamp": second, "event_name": name, "user_pseudo_id": visitor,
                "event_params": [{"key": "ga_session_id", "value": {"int_value": session}}],
                "geo": {"country": country, "city": "c"}, "device": {"category": device}}
    rows = [event("u", 1, 1, "A", "desktop"), event("u", 1, 2, "B", "mobile"), event("u", 2, 5, "A", None), event("v", 1, 1, "B", "mobile", "scroll"),
            event("v", 1, 1, None, "mobile"), event("v", 1, 1, None, "mobile")]
    day = dt.date(2025, 1, 2)
    got = web.traffic_by_location_and_device(spark.createDataFrame(rows, schemas.WEB_EVENTS), day, day).collect()
    assert {tuple(r)[2:] for r in got} == {
        ("location", "A", "c", None, 2, 1, 3), ("location", None, "c", None, 1, 1, 1), ("device", None, None, "desktop", 1, 1, 2),
        ("device", None, None, None, 1, 1, 1), ("device", None, None, "mobile", 1, 1, 1)}


def test_listings_that_broke_off_give_no_recordings(spark):
    def page(crawl, cursor, following, *items, status=200, cut=None, at=1):
        body = json.dumps({"next_cursor": following, "items": [{"recording_id": i, "title": t, "recorded_by": {"email": "e"}} for i, t in items]})
        return crawl, dt.datetime(2025, 1, 1, at), cursor, status, body[:cut]
    rows = [page(1, None, "x", (1, "old"), (2, "two")), page(1, "x", None, (1, "later")), page(1, "x", None, (9, "refetched"), at=0),
            page(1, "stray", "x", (8, "unlinked")),
            page(2, None, "x", (3, "lost")), page(2, "x", None, (4, "lost"), status=500), page(3, None, None, (5, "cut"), cut=-4),
            page(4, None, "x", (6, "loop")), page(4, "x", "x", (6, "loop")), page(5, None, None, (2, "new"), (None, "none"))]
    pages = spark.createDataFrame(rows, "crawl_id long, fetched_at timestamp, cursor string, response_status int, body string")
    good = meeting_pages.good_pages(pages)
    places = meeting_pages.page_places(pages, good)
    assert sorted(r.crawl_id for r in meeting_pages.broken_crawls(places).collect()) == [2, 3, 4]
    got = sorted((r.recording_id, r.title, r.recorded_by_email, r.crawl_id) for r in meeting_pages.recordings(good, places).collect())
    assert got == [(1, "later", "e", 1), (2, "new", "e", 5)]
