"""Link histories on made-up visits."""

import datetime as dt

from tidemark.plans.link_health import link_health

VISITS = "page_url string, target_domain string, checked_at timestamp, page_status int, target_url string, anchor string, rel string"


def visit(page, day, status=200, url="https://t/", anchor="a", rel=None):
    return page, "t", dt.datetime(2025, 1, day), status, url, anchor, rel


def test_links_keep_their_last_known_state(spark):
    gone = {"url": None, "anchor": None}
    visits = [visit("same", 1), visit("same", 2, 503, **gone), visit("same", 3, rel="noopener"), visit("same", 3, rel="noopener"),
              visit("edited", 1), visit("edited", 2, anchor="b"), visit("edited", 3, anchor=None), visit("edited", 4, anchor=None),
              visit("back", 1), visit("back", 2, **gone), visit("back", 3), visit("page", 1), visit("page", 2, 404, **gone), visit("page", 3, 410, **gone),
              visit("link", 1, **gone), visit("follow", 1), visit("follow", 2, rel="NoFollow sponsored"), visit("failed", 1, None, **gone), visit("other", 1)]
    pages = ["same", "edited", "back", "page", "link", "follow", "failed", "never", None, "same"]
    prospects = spark.createDataFrame([(str(i), "u", p, "t") for i, p in enumerate(pages)], "id string, user_id string, live_link string, domain string")
    got = link_health(prospects, spark.createDataFrame(visits, VISITS).repartition(4)).collect()
    assert {r.prospect_id: (r.condition, r.live, r.since and r.since.day, r.changes, r.checks, r.last_checked and r.last_checked.day) for r in got} == {
        "0": ("unchanged", True, 1, 0, 2, 3), "1": ("changed", True, 3, 2, 4, 4), "2": ("unchanged", True, 3, 2, 3, 3),
        "3": ("page removed", False, 2, 1, 3, 3), "4": ("link removed", False, 1, 0, 1, 1), "5": ("changed", True, 2, 1, 2, 2),
        "6": ("not checked", None, None, 0, 0, None), "7": ("not checked", None, None, 0, 0, None), "9": ("unchanged", True, 1, 0, 2, 3)}
    assert link_health(prospects.limit(0), spark.createDataFrame([], VISITS)).count() == 0
