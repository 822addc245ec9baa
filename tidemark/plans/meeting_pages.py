"""Recordings from the landed response pages of the meeting recorder's listing.

A listing is fetched page by page, each page naming the next. Only listings that were
followed to their end count, as one that broke off would hide recordings.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = "crawl_id long, cursor string, place long"


def good_pages(pages: DataFrame) -> DataFrame:
    """``crawl_id, cursor, next_cursor, items``: complete answers, the last one fetched for each cursor."""
    body = F.try_parse_json("body")
    good = pages.filter("response_status = 200").filter(F.try_variant_get(body, "$.items", "array<variant>").isNotNull())
    last = good.groupBy("crawl_id", "cursor").agg(F.max(F.struct("fetched_at", "body"))["body"].alias("body"))
    return last.select("crawl_id", "cursor", F.try_variant_get(body, "$.next_cursor", "string").alias("next_cursor"),
                       F.try_variant_get(body, "$.items", "array<variant>").alias("items"))


def _follow(links: pd.DataFrame) -> pd.DataFrame:
    """Places of one crawl's pages from its first to its last; place -1 alone if it has no last one."""
    crawl = links["crawl_id"].iloc[0]
    following = {c if isinstance(c, str) else None: n if isinstance(n, str) else None
                 for c, n in zip(links["cursor"], links["next_cursor"], strict=True)}
    chain, cursor = [], None
    while cursor in following:
        chain.append(cursor)
        cursor = following.pop(cursor)
        if cursor is None:
            return pd.DataFrame({"crawl_id": crawl, "cursor": chain, "place": range(len(chain))})
    return pd.DataFrame({"crawl_id": [crawl], "cursor": [None], "place": [-1]})


def page_places(pages: DataFrame, good: DataFrame) -> DataFrame:
    """``crawl_id, cursor, place``: where each page stands in its crawl; place -1 marks a crawl that broke off.

    One task follows a crawl's cursors, without the pages' contents. They were fetched one
    after the other by one client, which bounds their number."""
    links = pages.select("crawl_id").distinct().join(good.select("crawl_id", "cursor", "next_cursor", F.lit(True).alias("good")), "crawl_id", "left")
    # A crawl without any good page keeps one row whose cursor leads nowhere.
    links = links.select("crawl_id", F.when(F.col("good"), F.col("cursor")).otherwise("").alias("cursor"), "next_cursor")
    return links.groupBy("crawl_id").applyInPandas(_follow, PLACES)


def broken_crawls(places: DataFrame) -> DataFrame:
    return places.filter("place = -1").select("crawl_id")


def recordings(good: DataFrame, places: DataFrame) -> DataFrame:
    """One row per recording of the complete crawls, as its latest crawl lists it last."""
    complete = places.filter("place >= 0").withColumnsRenamed({"crawl_id": "_crawl", "cursor": "_cursor"})
    listed = good.join(complete, (F.col("crawl_id") == F.col("_crawl")) & F.col("cursor").eqNullSafe(F.col("_cursor")))
    items = listed.select("crawl_id", "place", F.posexplode("items").alias("position", "item"))

    def field(path, kind="string"):
        return F.try_variant_get("item", f"$.{path}", kind)

    values = {name: field(name) for name in ("title", "meeting_title", "created_at", "url")}
    values["recorded_by_email"] = field("recorded_by.email")
    last = F.max(F.struct("crawl_id", "place", "position", *(c.alias(n) for n, c in values.items()))).alias("last")
    found = items.groupBy(field("recording_id", "bigint").alias("recording_id")).agg(last).filter("recording_id IS NOT NULL")
    return found.select("recording_id", *(f"last.{n}" for n in values), "last.crawl_id")
