"""Site analytics from the raw event export.

Events are de-duplicated as whole rows (the export repeats some). Sessions are
(visitor, ``ga_session_id``) pairs aggregated once to session grain; every report then
aggregates sessions, never events twice. A session is engaged with two or more page
views, a sign-up, or more than 10 seconds of engagement time; bounce rate is the share
of sessions not engaged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.defaults import REPORT_AS_OF, days_before

EVENT_DAY = "yyyyMMdd"


def event_day(c: str = "event_date") -> Column:
    return F.try_to_date(F.col(c), EVENT_DAY)


def param(name: str, field: str = "string_value") -> Column:
    """Value of a named event parameter (first entry with that key)."""
    hit = F.filter(F.col("event_params"), lambda p: p.key == name)
    return F.try_element_at(hit, F.lit(1))["value"][field]


def unique_events(events: DataFrame) -> DataFrame:
    return events.distinct()


def daily_event_rollup(events: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per export day, newest first: events, visitors, page views, and "sessions" counted
    as distinct visitor-plus-instant pairs (event instants, not real sessions)."""
    e = unique_events(events.filter(
        (F.col("event_date") >= days_before(as_of, days).strftime("%Y%m%d")) & event_day().isNotNull()))
    return (e.groupBy(event_day().alias("date")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_pseudo_id").alias("users"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.countDistinct("user_pseudo_id", "event_timestamp").alias("sessions"))
        .orderBy(F.col("date").desc()))


def events_with_param(events: DataFrame, key: str, pattern: str) -> DataFrame:
    """Events whose parameter ``key`` has a string value matching ``pattern``."""
    match = F.exists("event_params", lambda p: (p.key == key) & p.value.string_value.like(pattern))
    e = unique_events(events.filter(match))
    return e.select("user_pseudo_id", F.timestamp_micros("event_timestamp").alias("event_ts"), "event_name",
                    F.col("traffic_source.source").alias("source"))


def shard_range(start: dt.date, end: dt.date) -> Column:
    """Events of the days from ``start`` to ``end``, as a text comparison that prunes at the scan."""
    return F.col("event_date").between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d"))


def sessions(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per (visitor, ga_session_id) with an event from ``start`` to ``end``: the
    session's date (event_date of its earliest event), acquisition of its earliest event,
    duration and engagement, from all of its events.

    Only the events of such sessions are shuffled whole; the range finds the sessions."""
    with_sid = events.withColumn("sid", param("ga_session_id", "int_value")).filter(F.col("sid").isNotNull())
    touched = with_sid.filter(shard_range(start, end)).select("user_pseudo_id", "sid").distinct()
    e = unique_events(with_sid.join(touched, ["user_pseudo_id", "sid"], "left_semi"))
    first = F.min(F.struct("event_timestamp", "event_date", "traffic_source"))
    s = e.groupBy("user_pseudo_id", "sid").agg(
        first.alias("first"),
        F.min(F.struct("event_timestamp", "geo.country", "geo.city", F.col("device.category").alias("device"))).alias("place"),
        F.max("event_timestamp").alias("last_ts"),
        F.count_if(F.col("event_name") == "page_view").alias("pageviews"),
        F.max((F.col("event_name") == "sign_up").cast("int")).alias("signed_up"),
        F.max((F.col("event_name") == "first_visit").cast("int")).alias("first_visit"),
        F.coalesce(F.sum(param("engagement_time_msec", "int_value")), F.lit(0)).alias("engagement_msec"))
    engaged = (F.col("pageviews") >= 2) | (F.col("signed_up") == 1) | (F.col("engagement_msec") > 10000)
    return s.select(
        "user_pseudo_id", "sid", F.to_date(F.col("first.event_date"), EVENT_DAY).alias("date"),
        F.col("first.traffic_source").alias("traffic_source"), "place",
        ((F.col("last_ts") - F.col("first.event_timestamp")) / F.lit(1e6)).alias("duration_sec"),
        "pageviews", (F.col("first_visit") == 1).alias("is_new"), engaged.alias("engaged"))


def _session_metrics() -> list[Column]:
    return [F.count(F.lit(1)).alias("sessions"),
            F.countDistinct("user_pseudo_id").alias("users"),
            F.countDistinct(F.when(F.col("is_new"), F.col("user_pseudo_id"))).alias("new_users"),
            F.sum("pageviews").cast("long").alias("pageviews"),
            F.avg("duration_sec").alias("avg_session_duration"),
            F.count_if("engaged").alias("engaged_sessions")]


def traffic_daily(events: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Daily traffic over [as_of - days, as_of - 1], sessions dated by their first event."""
    start, end = days_before(as_of, days), days_before(as_of, 1)
    s = sessions(events, start, end).filter(F.col("date").between(start, end))
    out = s.groupBy("date").agg(*_session_metrics())
    return out.select("date", "sessions", F.col("users").alias("total_users"), "new_users", "pageviews",
                      "avg_session_duration",
                      (F.lit(1.0) - F.col("engaged_sessions") / F.col("sessions")).alias("bounce_rate"),
                      "engaged_sessions")


def traffic_by_source(events: DataFrame, start: dt.date, end: dt.date, limit: int = 1000) -> DataFrame:
    """Sessions, users, new users and bounce rate by first-event source, medium, campaign."""
    s = sessions(events, start, end).filter(F.col("date").between(start, end))
    s = s.select("*", F.col("traffic_source.source").alias("source"),
                 F.col("traffic_source.medium").alias("medium"), F.col("traffic_source.name").alias("campaign"))
    out = s.groupBy("source", "medium", "campaign").agg(*_session_metrics())
    out = out.select(F.lit(start).alias("date_range_start"), F.lit(end).alias("date_range_end"),
                     "source", "medium", "campaign", "sessions", "users", "new_users",
                     (F.lit(1.0) - F.col("engaged_sessions") / F.col("sessions")).alias("bounce_rate"))
    return out.orderBy(F.col("sessions").desc(), "source", "medium", "campaign").limit(limit)


def traffic_by_place(events: DataFrame, start: dt.date, end: dt.date, dimension: str) -> DataFrame:
    """Sessions, users, new users and bounce rate by a dimension of the sessions' events:
    ``geo.country``, ``geo.city`` or ``device.category``. A session counts once for each value it has."""
    sid = param("ga_session_id", "int_value").alias("sid")
    value = F.col(dimension).alias("value")
    places = events.filter(shard_range(start, end)).select("user_pseudo_id", sid, value).distinct()
    s = sessions(events, start, end).filter(F.col("date").between(start, end))
    out = s.join(places, ["user_pseudo_id", "sid"]).groupBy("value").agg(*_session_metrics())
    return out.select(F.lit(dimension.split(".")[-1]).alias("dimension"), "value", "sessions", "users", "new_users",
                      (F.lit(1.0) - F.col("engaged_sessions") / F.col("sessions")).alias("bounce_rate"))


def traffic_by_location_and_device(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sessions, users and page views by country and city, and again by device category, each
    session under the place and device of its first event; ``breakdown`` tells the two apart."""
    s = sessions(events, start, end).filter(F.col("date").between(start, end))
    s = s.select("user_pseudo_id", "pageviews", "place.country", "place.city", "place.device")
    out = s.groupingSets([[F.col("country"), F.col("city")], [F.col("device")]], "country", "city", "device").agg(
        F.when(F.grouping("device") == 1, "location").otherwise("device").alias("breakdown"),
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_pseudo_id").alias("users"),
        F.sum("pageviews").cast("long").alias("pageviews"))
    return out.select(F.lit(start).alias("date_range_start"), F.lit(end).alias("date_range_end"), "breakdown",
                      "country", "city", "device", "sessions", "users", "pageviews")


def signup_paths(events: DataFrame) -> DataFrame:
    """The pages that visitors saw before they signed up in a session, joined by `` > ``, and how many
    sign-ups each path led to, most common first.

    A page seen twice in a row counts once, so repeated events change nothing. Only sessions with a
    sign-up are gathered."""
    sid, page = param("ga_session_id", "int_value").alias("sid"), param("page_location").alias("page")
    own = events.filter(F.col("event_name").isin("sign_up", "page_view")).select("user_pseudo_id", sid, "event_name", "event_timestamp", page)
    own = own.filter(F.col("sid").isNotNull())
    ends = own.filter(F.col("event_name") == "sign_up").groupBy("user_pseudo_id", "sid").agg(F.min("event_timestamp").alias("signed_up"))
    views = own.filter((F.col("event_name") == "page_view") & F.col("page").isNotNull()).select("user_pseudo_id", "sid", "event_timestamp", "page")
    before = views.join(ends, ["user_pseudo_id", "sid"]).filter("event_timestamp < signed_up")
    seen = before.groupBy("user_pseudo_id", "sid").agg(F.array_sort(F.collect_set(F.struct("event_timestamp", "page"))).alias("seen"))
    pages = F.transform("seen", lambda x: x.page)
    paths = ends.join(seen.withColumn("seen", pages), ["user_pseudo_id", "sid"], "left")
    steps = F.filter(F.coalesce("seen", F.array().cast("array<string>")), lambda x, i: (i == 0) | (x != F.get("seen", i - 1)))
    counts = paths.select(steps.alias("steps")).groupBy("steps").agg(F.count(F.lit(1)).alias("signups"))
    total = ends.agg(F.count(F.lit(1)).alias("all_signups"))
    return (counts.crossJoin(F.broadcast(total))  # one row
            .select(F.array_join("steps", " > ").alias("path"), F.size("steps").alias("pages"), "signups",
                    (F.col("signups") * 100.0 / F.col("all_signups")).alias("pct"))
            .orderBy(F.col("signups").desc(), "path"))


def page_path(location: Column) -> Column:
    """Path and query of a url: the text after the scheme and host."""
    return F.regexp_replace(location, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "")


def traffic_pages(events: DataFrame, start: dt.date, end: dt.date, limit: int = 5000) -> DataFrame:
    """Page views and visitors per page path and title, with the duration and bounce
    rate of the sessions containing such a view."""
    e = unique_events(events.filter((F.col("event_name") == "page_view") & shard_range(start, end)
                                    & event_day().between(start, end)))
    views = e.select("user_pseudo_id", param("ga_session_id", "int_value").alias("sid"),
                     page_path(param("page_location")).alias("page_path"),
                     F.substring(param("page_title"), 1, 500).alias("t"))
    views = views.withColumn("page_title", F.when(F.col("t") != "", F.col("t"))).drop("t")
    per_page = views.groupBy("page_path", "page_title").agg(
        F.count(F.lit(1)).alias("pageviews"), F.countDistinct("user_pseudo_id").alias("users"))
    s = sessions(events, start, end).select("user_pseudo_id", "sid", "duration_sec", "engaged")
    in_session = (views.filter(F.col("sid").isNotNull())
                  .select("page_path", "page_title", "user_pseudo_id", "sid").distinct()
                  .join(s, ["user_pseudo_id", "sid"]))
    per_session = in_session.groupBy("page_path", "page_title").agg(
        F.avg("duration_sec").alias("avg_session_duration"),
        (F.lit(1.0) - F.count_if("engaged") / F.count(F.lit(1))).alias("bounce_rate"))
    keys = [per_page.page_path.eqNullSafe(per_session.page_path),
            per_page.page_title.eqNullSafe(per_session.page_title)]
    out = per_page.join(per_session, keys, "left").select(
        F.lit(start).alias("date_range_start"), F.lit(end).alias("date_range_end"),
        per_page.page_path, per_page.page_title, "pageviews", "users", "avg_session_duration", "bounce_rate")
    return out.orderBy(F.col("pageviews").desc(), "page_path", "page_title").limit(limit)


def signup_journeys(events: DataFrame) -> DataFrame:
    """Sign-up conversion by first-touch source, page views before sign-up, and minutes
    from first visit to sign-up.

    Visitors are aggregated once; the page-view count before sign-up joins each signed-up
    visitor's sign-up time back to its own page views (AQE splits a skewed visitor)."""
    e = unique_events(events).select("user_pseudo_id", "event_timestamp", "event_name",
                                     F.col("traffic_source.source").alias("source"))
    visitors = e.groupBy("user_pseudo_id").agg(
        F.min(F.struct("event_timestamp", "source")).alias("first"),
        F.min(F.when(F.col("event_name") == "sign_up", F.col("event_timestamp"))).alias("signup_ts"))
    signed = visitors.filter(F.col("signup_ts").isNotNull()).select("user_pseudo_id", "signup_ts")
    before = (e.filter(F.col("event_name") == "page_view").join(signed, "user_pseudo_id")
              .filter(F.col("event_timestamp") < F.col("signup_ts"))
              .groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("pages_before")))
    v = visitors.join(before, "user_pseudo_id", "left").select(
        F.col("first.source").alias("source"), "signup_ts",
        F.when(F.col("signup_ts").isNotNull(), F.coalesce("pages_before", F.lit(0))).alias("pages_before"),
        ((F.col("signup_ts") - F.col("first.event_timestamp")) / F.lit(60e6)).alias("minutes"))
    out = v.groupBy("source").agg(
        F.count(F.lit(1)).alias("visitors"), F.count("signup_ts").alias("signups"),
        F.avg("pages_before").alias("avg_pages_before_signup"), F.avg("minutes").alias("avg_minutes_to_signup"))
    return out.select("source", "visitors", "signups",
                      (F.col("signups") * F.lit(100.0) / F.col("visitors")).alias("conversion_pct"),
                      "avg_pages_before_signup", "avg_minutes_to_signup")


def refresh_web_events(events: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """The rows a refresh keeps: event days from ``as_of - days`` on, repeats kept.

    The day filter is on the shard key, so a table partitioned by ``event_date`` prunes
    whole shards at the scan."""
    cutoff = days_before(as_of, days).strftime("%Y%m%d")
    # yyyyMMdd strings order like dates, so the comparison prunes partitions directly.
    return events.filter((F.col("event_date") >= F.lit(cutoff)) & event_day().isNotNull())


SIGNUP_PARAM = ("page_location", "%/signup%")

# --- the same reports as DuckDB statements, compared with the plans by the tests ---

_ED = "strptime(event_date, '%Y%m%d')::DATE"
_CUT30 = days_before(REPORT_AS_OF, 30)

DAILY_EVENT_ROLLUP_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM web_events WHERE {_ED} >= DATE '{_CUT30}')
SELECT {_ED} AS date, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       count(DISTINCT (user_pseudo_id, event_timestamp)) AS sessions
FROM e GROUP BY 1
"""

EVENTS_WITH_PARAM_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM web_events
           WHERE len(list_filter(event_params, lambda p: p.key = '{SIGNUP_PARAM[0]}'
                                   AND p.value.string_value LIKE '{SIGNUP_PARAM[1]}')) > 0)
SELECT user_pseudo_id, make_timestamp(event_timestamp) AS event_ts, event_name, traffic_source.source AS source
FROM e
"""

_SESSIONS_CTE = """
e AS (SELECT DISTINCT * FROM web_events),
x AS (SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
             list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS eng
      FROM e),
s AS (SELECT user_pseudo_id, sid,
             strptime(arg_min(event_date, (event_timestamp, event_date)), '%Y%m%d')::DATE AS date,
             (max(event_timestamp) - min(event_timestamp)) / 1e6 AS duration_sec,
             count(*) FILTER (WHERE event_name = 'page_view') AS pageviews,
             bool_or(event_name = 'first_visit') AS is_new,
             count(*) FILTER (WHERE event_name = 'page_view') >= 2 OR bool_or(event_name = 'sign_up')
               OR coalesce(sum(eng), 0) > 10000 AS engaged
      FROM x WHERE sid IS NOT NULL GROUP BY user_pseudo_id, sid)"""

_CUT1 = days_before(REPORT_AS_OF, 1)

TRAFFIC_DAILY_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT date, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS total_users,
       count(DISTINCT CASE WHEN is_new THEN user_pseudo_id END) AS new_users, sum(pageviews)::BIGINT AS pageviews,
       avg(duration_sec) AS avg_session_duration,
       1.0::DOUBLE - count(*) FILTER (WHERE engaged) / count(*) AS bounce_rate,
       count(*) FILTER (WHERE engaged) AS engaged_sessions
FROM s WHERE date BETWEEN DATE '{_CUT30}' AND DATE '{_CUT1}' GROUP BY date
"""

SIGNUP_JOURNEYS_SQL = """
WITH x AS (SELECT DISTINCT * FROM web_events),
e AS (SELECT user_pseudo_id, event_timestamp, event_name, traffic_source.source AS source FROM x),
f AS (SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id, event_timestamp AS first_ts, source FROM e
      ORDER BY user_pseudo_id, event_timestamp, source NULLS FIRST),
s AS (SELECT user_pseudo_id, min(event_timestamp) AS signup_ts FROM e WHERE event_name = 'sign_up' GROUP BY 1),
p AS (SELECT e.user_pseudo_id, count(*) AS pages FROM e JOIN s ON s.user_pseudo_id = e.user_pseudo_id
      WHERE e.event_name = 'page_view' AND e.event_timestamp < s.signup_ts GROUP BY 1)
SELECT f.source, count(*) AS visitors, count(s.signup_ts) AS signups,
       100.0::DOUBLE * count(s.signup_ts) / count(*) AS conversion_pct,
       avg(CASE WHEN s.signup_ts IS NOT NULL THEN coalesce(p.pages, 0) END) AS avg_pages_before_signup,
       avg((s.signup_ts - f.first_ts) / 60e6) AS avg_minutes_to_signup
FROM f LEFT JOIN s ON s.user_pseudo_id = f.user_pseudo_id LEFT JOIN p ON p.user_pseudo_id = f.user_pseudo_id
GROUP BY f.source
"""

_START, _END = days_before(REPORT_AS_OF, 30), days_before(REPORT_AS_OF, 1)

TRAFFIC_BY_SOURCE_SQL = f"""
WITH {_SESSIONS_CTE.replace("AS engaged", "AS engaged, arg_min(traffic_source, (event_timestamp, event_date)) AS ts")}
SELECT DATE '{_START}' AS date_range_start, DATE '{_END}' AS date_range_end, ts.source AS source,
       ts.medium AS medium, ts.name AS campaign, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT CASE WHEN is_new THEN user_pseudo_id END) AS new_users,
       1.0::DOUBLE - count(*) FILTER (WHERE engaged) / count(*) AS bounce_rate
FROM s WHERE date BETWEEN DATE '{_START}' AND DATE '{_END}'
GROUP BY ALL ORDER BY sessions DESC, source NULLS FIRST, medium NULLS FIRST, campaign NULLS FIRST LIMIT 1000
"""

TRAFFIC_PAGES_SQL = f"""
WITH {_SESSIONS_CTE},
v AS (SELECT user_pseudo_id,
             list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
             regexp_replace(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value,
                            '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', '') AS page_path,
             NULLIF(substring(list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value, 1, 500),
                    '') AS page_title
      FROM e WHERE event_name = 'page_view' AND {_ED} BETWEEN DATE '{_START}' AND DATE '{_END}'),
pp AS (SELECT page_path, page_title, count(*) AS pageviews, count(DISTINCT user_pseudo_id) AS users
       FROM v GROUP BY ALL),
ps AS (SELECT page_path, page_title, avg(duration_sec) AS d,
              1.0::DOUBLE - count(*) FILTER (WHERE engaged) / count(*) AS b
       FROM (SELECT DISTINCT page_path, page_title, user_pseudo_id, sid FROM v WHERE sid IS NOT NULL) i
       JOIN s USING (user_pseudo_id, sid) GROUP BY ALL)
SELECT DATE '{_START}' AS date_range_start, DATE '{_END}' AS date_range_end, pp.page_path, pp.page_title,
       pageviews, users, ps.d AS avg_session_duration, ps.b AS bounce_rate
FROM pp LEFT JOIN ps ON pp.page_path IS NOT DISTINCT FROM ps.page_path
                    AND pp.page_title IS NOT DISTINCT FROM ps.page_title
ORDER BY pageviews DESC, pp.page_path, pp.page_title LIMIT 5000
"""
