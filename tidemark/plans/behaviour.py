"""Session-recording snapshots: metric pivots and breakdowns from raw API answers.

Each answer is a JSON array of metric groups ``{metricName, information: [objects]}``.
The array is parsed once per row into ``array<struct<metricName, information:
array<map<string,string>>>>``; pivots and explodes are then plain expressions and
``explode``s with no shuffle. Snapshots are rolling 24 to 72 hour totals appended daily,
so summing across snapshots counts traffic several times; the top lists offer a
latest-snapshot mode for that reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import try_cast
from tidemark.operators.ranking import top_k

PAYLOAD = "array<struct<metricName: string, information: array<map<string, string>>>>"

# Metric groups, the fields read from their first information entry, and the
# snapshot column each fills, with its type.
METRIC_FIELDS = [
    ("Traffic", "totalSessionCount", "total_sessions", "bigint"),
    ("Traffic", "totalBotSessionCount", "bot_sessions", "bigint"),
    ("Traffic", "distinctUserCount", "distinct_users", "bigint"),
    ("Traffic", "pagesPerSessionPercentage", "pages_per_session", "double"),
    ("ScrollDepth", "averageScrollDepth", "avg_scroll_depth", "double"),
    ("EngagementTime", "totalTime", "total_time_sec", "bigint"),
    ("EngagementTime", "activeTime", "active_time_sec", "bigint"),
    ("DeadClickCount", "subTotal", "dead_clicks", "bigint"),
    ("DeadClickCount", "sessionsWithMetricPercentage", "dead_click_pct", "double"),
    ("RageClickCount", "subTotal", "rage_clicks", "bigint"),
    ("RageClickCount", "sessionsWithMetricPercentage", "rage_click_pct", "double"),
    ("QuickbackClick", "subTotal", "quickbacks", "bigint"),
    ("QuickbackClick", "sessionsWithMetricPercentage", "quickback_pct", "double"),
    ("ScriptErrorCount", "sessionsWithMetricPercentage", "script_error_pct", "double"),
]

SNAPSHOT_COLUMNS = ["total_sessions", "bot_sessions", "distinct_users", "pages_per_session",
                    "avg_scroll_depth", "total_time_sec", "active_time_sec", "dead_clicks",
                    "dead_click_pct", "rage_clicks", "rage_click_pct", "quickbacks", "quickback_pct",
                    "script_error_pct"]

# Breakdown groups: the entry field naming the row and the field holding its count.
BREAKDOWNS = {"Device": ("name", "sessionsCount"), "Country": ("name", "sessionsCount"),
              "Browser": ("name", "sessionsCount"), "OS": ("name", "sessionsCount"),
              "PopularPages": ("url", "visitsCount")}


def parse_payload(payload: Column) -> Column:
    return F.from_json(payload, PAYLOAD)


def _last_entry(groups: Column, name: str) -> Column:
    """First information entry of the last copy of a group with a non-empty list."""
    copies = F.filter(groups, lambda g: (g.metricName == name) & (F.size(g.information) > 0))
    return F.try_element_at(F.try_element_at(copies, F.lit(-1)).information, F.lit(1))


def pivot_behaviour_metrics(snapshots: DataFrame) -> DataFrame:
    """One snapshot row of fourteen measures per answer, plus the covered period.

    Answers where no known group has entries give no row (the call is skipped)."""
    g = snapshots.select("snapshot_time", "num_days", parse_payload(F.col("payload")).alias("g"))
    groups = sorted({grp for grp, *_ in METRIC_FIELDS})
    entries = {grp: _last_entry(F.col("g"), grp) for grp in groups}
    any_known = None
    for grp in groups:
        present = entries[grp].isNotNull()
        any_known = present if any_known is None else any_known | present
    days = F.least(F.greatest(F.coalesce(F.col("num_days"), F.lit(3)), F.lit(1)), F.lit(3))
    measures = {col: F.coalesce(try_cast(entries[grp][field], typ), F.lit(0).cast(typ)).alias(col)
                for grp, field, col, typ in METRIC_FIELDS}
    out = g.filter(F.coalesce(any_known, F.lit(False))).select(
        "snapshot_time", (days * 24).cast("long").alias("period_hours"),
        *[measures[c] for c in SNAPSHOT_COLUMNS])
    return out


def behaviour_breakdowns(snapshots: DataFrame) -> DataFrame:
    """(snapshot_time, breakdown, name, sessions) for every entry of every copy of the
    Device, Country, Browser, OS and PopularPages groups."""
    g = snapshots.select("snapshot_time", F.explode(parse_payload(F.col("payload"))).alias("grp"))
    g = g.filter(F.col("grp.metricName").isin(*BREAKDOWNS))
    e = g.select("snapshot_time", F.col("grp.metricName").alias("breakdown"),
                 F.explode("grp.information").alias("info"))
    is_pages = F.col("breakdown") == "PopularPages"
    name = F.when(is_pages, F.col("info")["url"]).otherwise(F.col("info")["name"])
    count = F.when(is_pages, F.col("info")["visitsCount"]).otherwise(F.col("info")["sessionsCount"])
    return e.select("snapshot_time", "breakdown", name.alias("name"),
                    F.coalesce(try_cast(count, "bigint"), F.lit(0).cast("bigint")).alias("sessions"))


def latest_snapshot(metrics: DataFrame) -> DataFrame:
    """The newest snapshot row (no row when there are none)."""
    return (metrics.orderBy(F.col("snapshot_time").desc()).limit(1)
            .select("snapshot_time", "period_hours", "total_sessions", "distinct_users",
                    "rage_click_pct", "dead_click_pct", "script_error_pct"))


def snapshot_trend(metrics: DataFrame) -> DataFrame:
    return (metrics.select("snapshot_time", F.to_date("snapshot_time").alias("date"), "total_sessions",
                           "distinct_users", "rage_click_pct")
            .orderBy("snapshot_time"))


def top_breakdown(breakdowns: DataFrame, breakdown: str, k: int, latest: bool = False,
                  name_col: str = "name", value_col: str = "sessions") -> DataFrame:
    """Top k names of one breakdown by summed count, over all snapshots or the latest
    snapshot carrying that breakdown."""
    rows = breakdowns.filter((F.col("breakdown") == breakdown) & F.col("name").isNotNull())
    if latest:
        newest = rows.agg(F.max("snapshot_time").alias("snapshot_time"))
        rows = rows.join(F.broadcast(newest), "snapshot_time")  # one row
    sums = rows.groupBy("name").agg(F.sum("sessions").alias("total"))
    ranked = top_k(sums, k, [F.col("total").desc(), F.col("name").asc()])
    return ranked.select("rank", F.col("name").alias(name_col), F.col("total").alias(value_col))


def top_behaviour_countries(breakdowns: DataFrame, k: int = 10, latest: bool = False) -> DataFrame:
    return top_breakdown(breakdowns, "Country", k, latest, "name", "sessions")


def top_behaviour_pages(breakdowns: DataFrame, k: int = 20, latest: bool = False) -> DataFrame:
    return top_breakdown(breakdowns, "PopularPages", k, latest, "url", "visits")
