"""Health of purchased links over all visits to the pages that carry them.

A visit is one row: ``page_url, target_domain, checked_at, page_status`` (HTTP status) and the
link as found, ``target_url, anchor, rel``, null where the page didn't have it. One shuffle by
link serves the comparison of visits, the totals and the join; a link's history is as long as
the number of its visits, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINK = ["page_url", "target_domain"]
GONE = (404, 410)


def link_health(prospects: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per prospect with a live link: is the link still there as bought, since when, and how often did it change.

    ``condition`` is ``unchanged`` (as first seen), ``changed`` (other address, anchor or
    nofollow), ``link removed``, ``page removed`` or ``not checked``; ``since`` is the visit
    that first saw the present state. Visits that failed (server errors, no answer) say nothing
    about a link and are left out. A visit that is listed twice counts once.
    """
    found, ok = F.col("target_url").isNotNull(), F.col("page_status").between(200, 299)
    state = F.struct(
        F.when(~ok, "page removed").when(~found, "link removed").otherwise("live").alias("condition"),
        *(F.when(ok & found, c).alias(name) for name, c in [
            ("target_url", F.col("target_url")), ("anchor", F.col("anchor")),
            ("nofollow", F.coalesce(F.lower("rel").contains("nofollow"), F.lit(False)))]))
    seen = visits.filter((ok | F.col("page_status").isin(*GONE)) & F.col("checked_at").isNotNull())
    seen = seen.select(*LINK, "checked_at", state.alias("state")).repartition(*LINK)
    before = Window.partitionBy(*LINK).orderBy("checked_at", "state")
    seen = seen.select(*LINK, "checked_at", "state", F.lag("checked_at").over(before).alias("last_at"), F.lag("state").over(before).alias("last_state"))
    first, differs = F.col("last_at").isNull(), F.col("state") != F.col("last_state")
    moment = F.struct("checked_at", "state")
    per_link = seen.groupBy(*LINK).agg(
        F.max(moment).alias("now"), F.min(F.when(F.col("state.condition") == "live", moment)).alias("bought"),
        F.max(F.when(first | differs, F.col("checked_at"))).alias("since"), F.count_if(~first & differs).alias("changes"),
        F.count_if(first | (F.col("checked_at") != F.col("last_at"))).alias("checks"))

    links = prospects.filter(F.col("live_link").isNotNull()).select(
        F.col("id").alias("prospect_id"), "user_id", F.col("live_link").alias("page_url"), F.col("domain").alias("target_domain"))
    now = F.col("now.state.condition")
    condition = (F.when(now.isNull(), "not checked").when(now != "live", now)
                 .when(F.col("now.state") == F.col("bought.state"), "unchanged").otherwise("changed"))
    return links.join(per_link, LINK, "left").select(
        "prospect_id", "user_id", *LINK, condition.alias("condition"), (now == "live").alias("live"), "since",
        F.coalesce("changes", F.lit(0)).alias("changes"), F.coalesce("checks", F.lit(0)).alias("checks"), F.col("now.checked_at").alias("last_checked"))
