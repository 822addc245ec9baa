"""Product usage from the API request log.

The log has one row per request; re-delivered rows repeat an id and are counted once.
"Users" are distinct non-null e-mails exactly as stored. Windows keep ``date >= as_of -
days`` with no upper bound, and the date filter reaches the Parquet scan.

Scale notes: every report filters and prunes before de-duplicating on ``id`` (one
shuffle of a few columns), and distinct-user counts aggregate partially per task, so a
scripted account holding a large share of rows is pre-aggregated before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.defaults import REPORT_AS_OF, days_before
from tidemark.functions.columns import contains, first_match
from tidemark.operators.dedup import unique_by
from tidemark.operators.ordering import previous_value
from tidemark.operators.ranking import top_k


def in_window(as_of: dt.date, days: int) -> Column:
    return F.col("date") >= F.lit(days_before(as_of, days))


def requests(logs: DataFrame, columns, where: Column | None = None) -> DataFrame:
    """Requests (one row per id) with the given columns, filtered before the shuffle."""
    return unique_by(logs, ["id"], columns, where)


def users_and_requests(df: DataFrame, *groups: str) -> DataFrame:
    return df.groupBy(*groups).agg(F.countDistinct("email").alias("users"),
                                   F.count(F.lit(1)).alias("requests"))


def user_segments(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Users and requests per stamped tier in the window (a NULL tier is a group)."""
    r = requests(logs, ["subscription_type", "email"], in_window(as_of, days))
    return users_and_requests(r, "subscription_type")


def feature_usage(logs: DataFrame, pattern: str, as_of: dt.date, days: int = 90) -> DataFrame:
    """``user_segments`` restricted to urls matching a case-sensitive LIKE pattern."""
    r = requests(logs, ["subscription_type", "email"],
                 in_window(as_of, days) & F.col("url").like(pattern))
    return users_and_requests(r, "subscription_type")


def _classified(logs, scope: Column, label: Column, as_of, days, name="action_type"):
    r = requests(logs, ["subscription_type", "email", "url"], in_window(as_of, days) & scope)
    return r.withColumn(name, label)


def search_actions(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Search-scanner traffic: real searches (which consume units) against page views."""
    url = F.col("url")
    label = first_match([
        (contains(url, "/google-search/config"), "Load page config"),
        (contains(url, "/google-search/list"), "View results list"),
        (url == "/api/google-search/search", "Actual search (consumes units)"),
    ], "View specific result")
    r = _classified(logs, contains(url, "google-search"), label, as_of, days)
    return users_and_requests(r, "subscription_type", "action_type")


def unlock_actions(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Real unlocks against unlock-history views; other unlock urls keep a NULL action."""
    url = F.col("url")
    label = first_match([
        (contains(url, "/my-unlocks"), "View unlock history"),
        (url.endswith("/unlock"), "Actual unlock"),
    ])
    r = _classified(logs, contains(url, "unlock"), label, as_of, days)
    return users_and_requests(r, "subscription_type", "action_type")


def export_formats(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """CSV downloads against spreadsheet exports."""
    url = F.col("url")
    label = first_match([(contains(url, "google-sheet"), "Google Sheets")], "CSV")
    scope = contains(url, "download-csv") | contains(url, "google-sheet")
    r = _classified(logs, scope, label, as_of, days, "export_type")
    return users_and_requests(r, "subscription_type", "export_type")


def backlink_actions(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Backlink-checker traffic: scans, list views and result views; others NULL."""
    url = F.col("url")
    label = first_match([
        (contains(url, "/referring-domains/list"), "View results list"),
        (contains(url, "/referring-domains/check"), "Trigger scan (check/check-info)"),
        (contains(url, "/check-referring-domains"), "Trigger scan (domains endpoint)"),
        (contains(url, "/referring-domains/") & ~contains(url, "list") & ~contains(url, "check"),
         "View specific result"),
    ])
    r = _classified(logs, contains(url, "referring-domains"), label, as_of, days)
    return users_and_requests(r, "subscription_type", "action_type")


def export_scope(url: Column) -> Column:
    return ((contains(url, "download") | contains(url, "export") | contains(url, "google-sheet"))
            & ~contains(url, "import"))


def exports_by_source(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Exports per tier, the feature they came from, and the file format."""
    url = F.col("url")
    source = first_match([
        (contains(url, "/domains/"), "Marketplaces"),
        (contains(url, "/google-search/"), "Google Search Scanner"),
        (contains(url, "/project-prospects/"), "Projects"),
    ], "Other")
    fmt = first_match([(contains(url, "google-sheet"), "Google Sheet")], "CSV")
    r = (requests(logs, ["subscription_type", "email", "url"], in_window(as_of, days) & export_scope(url))
         .withColumn("source_feature", source).withColumn("format", fmt))
    return (r.groupBy("subscription_type", "source_feature", "format")
            .agg(F.countDistinct("email").alias("users"), F.count(F.lit(1)).alias("exports")))


def project_actions(logs: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Requests and users per project-feature action, all tiers together."""
    url = F.col("url")
    label = first_match([
        (contains(url, "/project-prospects"), "Manage prospects"),
        (url.like("%/projects/%/status%"), "Update status config"),
        (url.like("%/projects/%/participants%"), "Manage participants"),
        (contains(url, "/project-competitor"), "Competitor analysis"),
        ((url == "/api/projects") | url.startswith("/api/projects?"), "List projects"),
        (url.startswith("/api/projects/"), "View/edit project"),
    ], "Other")
    r = _classified(logs, contains(url, "project"), label, as_of, days)
    return (r.groupBy("action_type")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("email").alias("users")))


def top_urls(logs: DataFrame, k: int = 30) -> DataFrame:
    """The k most requested raw urls over all history, ties by url (binary order)."""
    hits = requests(logs, ["url"]).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(hits, k, [F.col("hits").desc(), F.col("url").asc()])


def domain_count(body: Column) -> Column:
    """Naive batch size: occurrences of ``name`` in the body (a domain containing
    ``name`` adds one)."""
    return F.regexp_count(body, F.lit("name")).cast("long")


def domains_exact(body: Column) -> Column:
    """Exact batch size: elements of the JSON array encoded in the body's ``search``."""
    search = F.from_json(body, "search string", {"mode": "PERMISSIVE"}).getField("search")
    return F.json_array_length(search).cast("int")


def price_searches(logs: DataFrame, where: Column | None = None) -> DataFrame:
    """Price-finder searches with a body, with both batch-size counts."""
    cond = contains("url", "/api/domains/search") & F.col("request_body").isNotNull()
    if where is not None:
        cond = cond & where
    r = requests(logs, ["email", "subscription_type", "date", "request_body"], cond)
    return (r.withColumn("domain_count", domain_count(F.col("request_body")))
            .withColumn("domains_exact", domains_exact(F.col("request_body")))
            .drop("request_body"))


def request_batch_sizes(logs: DataFrame, tier: str = "free") -> DataFrame:
    """Domains per price-search request of one tier, counted naively and exactly."""
    return (price_searches(logs, F.col("subscription_type") == tier)
            .select("id", "email", "date", "domain_count", "domains_exact"))


def limit_impact(logs: DataFrame, as_of: dt.date, days: int = 90, per_request: int = 50,
                 per_day: int = 200, tier: str = "free") -> DataFrame:
    """Users that a per-request or per-day domain limit would stop (strictly over)."""
    r = price_searches(logs, (F.col("subscription_type") == tier) & in_window(as_of, days))
    daily = (r.filter(F.col("email").isNotNull()).groupBy("email", "date")
             .agg(F.max("domain_count").alias("largest"), F.sum("domain_count").alias("total")))
    return daily.agg(
        F.countDistinct(F.when(F.col("largest") > per_request, F.col("email"))).alias("users_over_per_request"),
        F.countDistinct(F.when(F.col("total") > per_day, F.col("email"))).alias("users_over_per_day"))


def export_attribution(logs: DataFrame, tier: str = "free") -> DataFrame:
    """Credit each export to the url the same user requested just before it that day.

    The lag runs per (email, date) and minute, so one very active account does not
    put a whole day or hour of its traffic in one task (see ``operators.ordering``)."""
    r = requests(logs, ["email", "date", "timestamp", "url"], F.col("subscription_type") == tier)
    with_prev = previous_value(r, ["email", "date"], ["timestamp", "id"], "url", "previous_url",
                               F.date_trunc("minute", "timestamp"))
    url, prev = F.col("url"), F.col("previous_url")
    exports = with_prev.filter(contains(url, "/domains/download-csv") | contains(url, "/domains/google-sheet"))
    source = first_match([
        (contains(prev, "/api/domains/search"), "Publisher Price Finder"),
        (contains(prev, "/api/domains/list"), "Marketplaces"),
    ], "Other")
    return (exports.withColumn("export_source", F.coalesce(source, F.lit("Other")))
            .groupBy("export_source").agg(F.count(F.lit(1)).alias("exports")))


def daily_cap_hits(logs: DataFrame, cap: int = 3, tier: str = "free") -> DataFrame:
    """User-days of one tier with at least ``cap`` unlock requests."""
    r = requests(logs, ["date", "email"],
                 (F.col("subscription_type") == tier) & contains("url", "/user-unlocks/unlock"))
    return (r.groupBy("date", "email").agg(F.count(F.lit(1)).alias("unlocks"))
            .filter(F.col("unlocks") >= cap))


def account_statuses(accounts: DataFrame, subs: DataFrame) -> DataFrame:
    """Distinct (email, stripe_status) over each account's subscriptions."""
    a = accounts.select(F.col("id").alias("account_id"), "email")
    s = subs.select(F.col("user_id").alias("account_id"), "stripe_status", "type")
    return a.join(s, "account_id")


def usage_with_subscription(logs: DataFrame, accounts: DataFrame, subs: DataFrame,
                            pattern: str = "%/api/google-search%") -> DataFrame:
    """Requests and active days per (email, tier) beside the billing statuses of that
    e-mail's subscriptions. Usage is aggregated before the join, and statuses are made
    distinct per e-mail, so a user with several subscriptions is not counted twice."""
    usage = (requests(logs, ["email", "subscription_type", "date"], F.col("url").like(pattern))
             .groupBy("email", "subscription_type")
             .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("date").alias("active_days")))
    statuses = account_statuses(accounts, subs).select("email", "stripe_status").distinct()
    joined = usage.join(statuses, "email", "left")
    return joined.select("email", "subscription_type", "stripe_status", "requests", "active_days")


def top_project_users(logs: DataFrame, accounts: DataFrame, subs: DataFrame, as_of: dt.date,
                      days: int = 7, k: int = 10) -> DataFrame:
    """Most active project-feature users of the last week, with their active plan."""
    url = F.col("url")
    cond = (in_window(as_of, days) & F.col("email").isNotNull() & contains(url, "project")
            & (url != "/api/projects") & ~url.startswith("/api/projects?"))
    per_user = (requests(logs, ["email", "date"], cond).groupBy("email")
                .agg(F.count(F.lit(1)).alias("project_actions"),
                     F.countDistinct("date").alias("active_days")))
    plans = (account_statuses(accounts, subs).filter(F.col("stripe_status") == "active")
             .groupBy("email").agg(F.min("type").alias("plan")))
    ranked = top_k(per_user, k, [F.col("project_actions").desc(), F.col("email").asc()])
    return (ranked.join(plans, "email", "left")
            .select("rank", "email", "plan", "project_actions", "active_days")
            .orderBy("rank"))


def detail_view_usage(opens: DataFrame) -> DataFrame:
    """Detail-view opens per e-mail, with the overall opens and users on every row."""
    o = unique_by(opens, ["id"], ["email"], F.col("email").isNotNull())
    per_user = o.groupBy("email").agg(F.count(F.lit(1)).alias("opens"))
    totals = per_user.agg(F.sum("opens").alias("total_opens"), F.count(F.lit(1)).alias("total_users"))
    # The totals are one row: broadcasting it is bounded whatever the data size.
    return per_user.crossJoin(F.broadcast(totals))


def url_prefix_lookup(logs: DataFrame, prefix: str) -> DataFrame:
    """All requests under a url prefix; ``startswith`` is pushed to the Parquet scan."""
    cols = ["user_id", "email", "subscription_type", "method", "url", "timestamp", "date"]
    return requests(logs, cols, F.col("url").startswith(prefix)).select("id", *cols)


def domain_lookup(history: DataFrame, domain: str) -> DataFrame:
    """All different rows of one domain from a domain-keyed history series (equality at the scan)."""
    return history.filter(F.col("domain") == domain).distinct()


_CUT90 = days_before(REPORT_AS_OF, 90)
_CUT7 = days_before(REPORT_AS_OF, 7)

USER_SEGMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email FROM request_log
           WHERE date >= DATE '{_CUT90}')
SELECT subscription_type, count(DISTINCT email) AS users, count(*) AS requests
FROM r GROUP BY subscription_type
"""

FEATURE_USAGE_PATTERN = "%/user-unlocks/unlock%"

FEATURE_USAGE_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email FROM request_log
           WHERE date >= DATE '{_CUT90}' AND url LIKE '{FEATURE_USAGE_PATTERN}')
SELECT subscription_type, count(DISTINCT email) AS users, count(*) AS requests
FROM r GROUP BY subscription_type
"""

SEARCH_ACTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email, url FROM request_log
           WHERE date >= DATE '{_CUT90}' AND url LIKE '%google-search%')
SELECT subscription_type,
       CASE WHEN url LIKE '%/google-search/config%' THEN 'Load page config'
            WHEN url LIKE '%/google-search/list%' THEN 'View results list'
            WHEN url = '/api/google-search/search' THEN 'Actual search (consumes units)'
            ELSE 'View specific result' END AS action_type,
       count(DISTINCT email) AS users, count(*) AS requests
FROM r GROUP BY ALL
"""

UNLOCK_ACTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email, url FROM request_log
           WHERE date >= DATE '{_CUT90}' AND url LIKE '%unlock%')
SELECT subscription_type,
       CASE WHEN url LIKE '%/my-unlocks%' THEN 'View unlock history'
            WHEN url LIKE '%/unlock' THEN 'Actual unlock' END AS action_type,
       count(DISTINCT email) AS users, count(*) AS requests
FROM r GROUP BY ALL
"""

EXPORT_FORMATS_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email, url FROM request_log
           WHERE date >= DATE '{_CUT90}'
             AND (url LIKE '%download-csv%' OR url LIKE '%google-sheet%'))
SELECT subscription_type,
       CASE WHEN url LIKE '%google-sheet%' THEN 'Google Sheets' ELSE 'CSV' END AS export_type,
       count(DISTINCT email) AS users, count(*) AS requests
FROM r GROUP BY ALL
"""

BACKLINK_ACTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email, url FROM request_log
           WHERE date >= DATE '{_CUT90}' AND url LIKE '%referring-domains%')
SELECT subscription_type,
       CASE WHEN url LIKE '%/referring-domains/list%' THEN 'View results list'
            WHEN url LIKE '%/referring-domains/check%' THEN 'Trigger scan (check/check-info)'
            WHEN url LIKE '%/check-referring-domains%' THEN 'Trigger scan (domains endpoint)'
            WHEN url LIKE '%/referring-domains/%' AND url NOT LIKE '%list%'
                 AND url NOT LIKE '%check%' THEN 'View specific result' END AS action_type,
       count(DISTINCT email) AS users, count(*) AS requests
FROM r GROUP BY ALL
"""

EXPORTS_BY_SOURCE_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email, url FROM request_log
           WHERE date >= DATE '{_CUT90}'
             AND (url LIKE '%download%' OR url LIKE '%export%' OR url LIKE '%google-sheet%')
             AND url NOT LIKE '%import%')
SELECT subscription_type,
       CASE WHEN url LIKE '%/domains/%' THEN 'Marketplaces'
            WHEN url LIKE '%/google-search/%' THEN 'Google Search Scanner'
            WHEN url LIKE '%/project-prospects/%' THEN 'Projects'
            ELSE 'Other' END AS source_feature,
       CASE WHEN url LIKE '%google-sheet%' THEN 'Google Sheet' ELSE 'CSV' END AS format,
       count(DISTINCT email) AS users, count(*) AS exports
FROM r GROUP BY ALL
"""

PROJECT_ACTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT id, email, url FROM request_log
           WHERE date >= DATE '{_CUT7}' AND url LIKE '%project%')
SELECT CASE WHEN url LIKE '%/project-prospects%' THEN 'Manage prospects'
            WHEN url LIKE '%/projects/%/status%' THEN 'Update status config'
            WHEN url LIKE '%/projects/%/participants%' THEN 'Manage participants'
            WHEN url LIKE '%/project-competitor%' THEN 'Competitor analysis'
            WHEN url = '/api/projects' OR starts_with(url, '/api/projects?') THEN 'List projects'
            WHEN starts_with(url, '/api/projects/') THEN 'View/edit project'
            ELSE 'Other' END AS action_type,
       count(*) AS requests, count(DISTINCT email) AS users
FROM r GROUP BY ALL
"""

TOP_URLS_SQL = """
WITH h AS (SELECT url, count(*) AS hits FROM (SELECT DISTINCT id, url FROM request_log) GROUP BY url)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, url) AS INTEGER) AS rank, url, hits
FROM h ORDER BY hits DESC, url LIMIT 30
"""

# DuckDB counts `name` by length difference; the JSON checks mirror a decoder that
# rejects malformed bodies and non-array search texts.
_BATCH_CTE = """
WITH r AS (SELECT DISTINCT id, email, subscription_type, date, request_body FROM request_log
           WHERE url LIKE '%/api/domains/search%' AND request_body IS NOT NULL),
b AS (SELECT id, email, subscription_type, date,
             CAST((length(request_body) - length(replace(request_body, 'name', ''))) // 4 AS BIGINT)
               AS domain_count,
             CASE WHEN json_valid(request_body)
                   AND json_type(request_body, '$.search') = 'VARCHAR'
                   AND json_valid(json_extract_string(request_body, '$.search'))
                   AND json_type(json_extract_string(request_body, '$.search')) = 'ARRAY'
                  THEN CAST(json_array_length(json_extract_string(request_body, '$.search')) AS INTEGER)
             END AS domains_exact
      FROM r)
"""

REQUEST_BATCH_SIZES_SQL = _BATCH_CTE + """
SELECT id, email, date, domain_count, domains_exact FROM b WHERE subscription_type = 'free'
"""

LIMIT_IMPACT_SQL = _BATCH_CTE + f""",
d AS (SELECT email, date, max(domain_count) AS largest, sum(domain_count) AS total
      FROM b WHERE subscription_type = 'free' AND date >= DATE '{_CUT90}' AND email IS NOT NULL
      GROUP BY email, date)
SELECT count(DISTINCT CASE WHEN largest > 50 THEN email END) AS users_over_per_request,
       count(DISTINCT CASE WHEN total > 200 THEN email END) AS users_over_per_day
FROM d
"""

EXPORT_ATTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT id, email, date, timestamp, url FROM request_log
           WHERE subscription_type = 'free'),
l AS (SELECT url, lag(url) OVER (PARTITION BY email, date ORDER BY timestamp, id) AS prev FROM r)
SELECT CASE WHEN prev LIKE '%/api/domains/search%' THEN 'Publisher Price Finder'
            WHEN prev LIKE '%/api/domains/list%' THEN 'Marketplaces'
            ELSE 'Other' END AS export_source,
       count(*) AS exports
FROM l WHERE url LIKE '%/domains/download-csv%' OR url LIKE '%/domains/google-sheet%'
GROUP BY ALL
"""

DAILY_CAP_HITS_SQL = """
WITH r AS (SELECT DISTINCT id, date, email FROM request_log
           WHERE subscription_type = 'free' AND url LIKE '%/user-unlocks/unlock%')
SELECT date, email, count(*) AS unlocks FROM r GROUP BY date, email HAVING count(*) >= 3
"""

USAGE_WITH_SUBSCRIPTION_SQL = """
WITH r AS (SELECT DISTINCT id, email, subscription_type, date FROM request_log
           WHERE url LIKE '%/api/google-search%'),
u AS (SELECT email, subscription_type, count(*) AS requests, count(DISTINCT date) AS active_days
      FROM r GROUP BY email, subscription_type),
s AS (SELECT DISTINCT a.email, s.stripe_status FROM accounts a JOIN subscriptions s ON s.user_id = a.id)
SELECT u.email, u.subscription_type, s.stripe_status, u.requests, u.active_days
FROM u LEFT JOIN s ON s.email = u.email
"""

TOP_PROJECT_USERS_SQL = f"""
WITH r AS (SELECT DISTINCT id, email, date FROM request_log
           WHERE date >= DATE '{_CUT7}' AND email IS NOT NULL AND url LIKE '%project%'
             AND url <> '/api/projects' AND NOT starts_with(url, '/api/projects?')),
u AS (SELECT email, count(*) AS project_actions, count(DISTINCT date) AS active_days
      FROM r GROUP BY email),
p AS (SELECT a.email, min(s.type) AS plan FROM accounts a JOIN subscriptions s ON s.user_id = a.id
      WHERE s.stripe_status = 'active' GROUP BY a.email),
t AS (SELECT * FROM u ORDER BY project_actions DESC, email LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY project_actions DESC, t.email) AS INTEGER) AS rank,
       t.email, p.plan, project_actions, active_days
FROM t LEFT JOIN p ON p.email = t.email
"""

DETAIL_VIEW_USAGE_SQL = """
WITH o AS (SELECT DISTINCT id, email FROM detail_opens WHERE email IS NOT NULL),
u AS (SELECT email, count(*) AS opens FROM o GROUP BY email)
SELECT email, opens, (SELECT sum(opens) FROM u)::BIGINT AS total_opens,
       (SELECT count(*) FROM u) AS total_users
FROM u
"""

URL_PREFIX = "/api/domains/list?"

URL_PREFIX_LOOKUP_SQL = f"""
SELECT DISTINCT id, user_id, email, subscription_type, method, url, timestamp, date
FROM request_log WHERE starts_with(url, '{URL_PREFIX}')
"""
