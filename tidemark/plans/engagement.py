"""Feature engagement: feature matrix, batch sizes, active days, caps, power users and
credit budgets. All start from the request log, one row per request id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.defaults import REPORT_AS_OF, days_before
from tidemark.functions.columns import band, contains, pct_one_decimal, ratio
from tidemark.operators.dedup import unique_by
from tidemark.operators.ranking import top_k
from tidemark.plans.usage import export_scope, in_window, price_searches, requests

TIERS = ["free", "standard", "business"]

# Product features and the endpoints that serve them (case-sensitive LIKE patterns).
FEATURES = [
    ("Domain Search", "%/api/domains/search%"),
    ("Domain List Browse", "%/api/domains/list%"),
    ("Domain Details View", "%/api/tracking/resources-modal-open%"),
    ("Reveal Domain Name", "%/api/user-unlocks/unlock%"),
    ("View My Unlocks", "%/api/user-unlocks/my-unlocks%"),
    ("CSV Export", "%/api/domains/download-csv%"),
    ("Google Sheet Export", "%/api/domains/google-sheet%"),
    ("Google Search Scanner", "%/api/google-search/%"),
    ("Projects", "%/api/projects%"),
    ("Favorites", "%/api/favorite-domains%"),
    ("Backlink Analysis", "%/api/referring-domains/%"),
]


def feature_matrix(logs: DataFrame, as_of: dt.date, days: int = 90, features=FEATURES) -> DataFrame:
    """Per feature and tier: users, share of the tier's active users, actions per user,
    the standard-to-free share ratio and a band on the free share.

    A request is exploded to one row per feature it matches, then one aggregation counts
    every feature; the (feature, tier) grid comes from a bounded literal table."""
    r = requests(logs, ["subscription_type", "email", "url"],
                 in_window(as_of, days) & F.col("subscription_type").isin(*TIERS))
    matched = F.filter(F.array(*[F.when(F.col("url").like(p), F.lit(f)) for f, p in features]),
                       lambda x: x.isNotNull())
    per = (r.select("subscription_type", "email", F.explode(matched).alias("feature"))
           .groupBy("feature", "subscription_type")
           .agg(F.countDistinct("email").alias("users"), F.count(F.lit(1)).alias("requests")))
    tier_users = r.groupBy("subscription_type").agg(F.countDistinct("email").alias("tier_users"))
    spark = logs.sparkSession
    grid = spark.createDataFrame([(f, t) for f, _ in features for t in TIERS],
                                 "feature string, subscription_type string")
    out = (grid.join(per, ["feature", "subscription_type"], "left")
           .join(F.broadcast(tier_users), "subscription_type", "left")  # three rows
           .select("feature", "subscription_type",
                   F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                   F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "tier_users"))
    out = (out.withColumn("tier_share_pct",
                          F.try_divide(F.col("users") * F.lit(100.0), F.col("tier_users").cast("double")))
           .withColumn("actions_per_user", ratio("requests", F.when(F.col("users") > 0, F.col("users")))))
    shares = out.groupBy("feature").agg(
        F.max(F.when(F.col("subscription_type") == "free", F.col("tier_share_pct"))).alias("free_share"),
        F.max(F.when(F.col("subscription_type") == "standard", F.col("tier_share_pct"))).alias("std_share"))
    shares = shares.select(
        "feature",
        F.when(F.col("free_share") != 0, F.col("std_share") / F.col("free_share")).alias("standard_to_free"),
        F.when(F.col("free_share") > 50, "high").when(F.col("free_share") >= 20, "medium")
        .when(F.col("free_share").isNotNull(), "low").alias("band"))
    return out.join(shares, "feature").select(
        "feature", "subscription_type", "users", "requests", "tier_share_pct", "actions_per_user",
        "standard_to_free", "band")


def conversion_by_feature(logs: DataFrame, accounts: DataFrame, subscriptions: DataFrame, features=FEATURES) -> DataFrame:
    """Per feature: accounts that used it before they subscribed (or never did), how many of
    them subscribed later, and the mean days from first use to subscribing.

    Whether an account used a feature in time follows from its first use, so the log is
    combined to one row per e-mail and feature before it meets the accounts."""
    matched = F.array_compact(F.array(*[F.when(F.col("url").like(p), F.lit(f)) for f, p in features]))
    first_use = (requests(logs, ["email", "url", "timestamp"], F.col("email").isNotNull())
                 .select("email", "timestamp", F.explode(matched).alias("feature"))
                 .groupBy("email", "feature").agg(F.min("timestamp").alias("first_use")))
    start = (subscriptions.filter("start_date <> 0").groupBy(F.col("user_id").alias("id"))
             .agg(F.min(F.timestamp_seconds("start_date")).alias("subscribed")))
    people = accounts.select("id", "email").distinct().join(start, "id", "left")
    used = first_use.join(people, "email").filter("subscribed IS NULL OR first_use < subscribed")
    days = (F.unix_micros("subscribed") - F.unix_micros("first_use")) / F.lit(86400e6)
    per = used.groupBy("feature").agg(F.countDistinct("id").alias("users"),
                                      F.countDistinct(F.when(F.col("subscribed").isNotNull(), F.col("id"))).alias("subscribers"),
                                      F.avg(days).alias("avg_days_to_subscribe"))
    listed = logs.sparkSession.createDataFrame([(f,) for f, _ in features], "feature string")
    users, subscribers = (F.coalesce(c, F.lit(0)).cast("long") for c in ("users", "subscribers"))
    return listed.join(per, "feature", "left").select(
        "feature", users.alias("users"), subscribers.alias("subscribers"),
        F.try_divide(F.lit(100.0) * F.col("subscribers"), F.col("users")).alias("conversion_pct"), "avg_days_to_subscribe")


BATCH_BANDS = ([0, 1, 2, 6, 11, 21, 51, 101, 201],
               ["0", "1", "2-5", "6-10", "11-20", "21-50", "51-100", "101-200", "200+"])
DAILY_BANDS = ([0, 1, 11, 51, 101, 201, 501, 1001],
               ["0", "1-10", "11-50", "51-100", "101-200", "201-500", "501-1000", "1000+"])


def batch_size_profile(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per tier: domains analysed, domains per user, and request share per batch band."""
    r = price_searches(logs, F.col("subscription_type").isNotNull() & in_window(as_of, days))
    r = r.withColumn("band", band("domain_count", *BATCH_BANDS))
    per_band = r.groupBy("subscription_type", "band").agg(F.count(F.lit(1)).alias("requests"))
    per_tier = r.groupBy("subscription_type").agg(
        F.count(F.lit(1)).alias("tier_requests"), F.sum("domain_count").alias("domains"),
        F.countDistinct("email").alias("tier_users"))
    return (per_band.join(F.broadcast(per_tier), "subscription_type")  # one row per tier
            .select("subscription_type", "band", "requests",
                    pct_one_decimal("requests", "tier_requests").alias("pct"),
                    F.col("domains").cast("long").alias("domains"),
                    ratio("domains", F.when(F.col("tier_users") > 0, F.col("tier_users")))
                    .alias("domains_per_user")))


def daily_volume_histogram(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Users per tier by the domains they analysed in a day (a user can be in several
    bands), with the user-days in each band."""
    r = price_searches(logs, F.col("subscription_type").isNotNull() & in_window(as_of, days)
                       & F.col("email").isNotNull())
    daily = (r.groupBy("subscription_type", "email", "date").agg(F.sum("domain_count").alias("total"))
             .withColumn("band", band("total", *DAILY_BANDS)))
    return daily.groupBy("subscription_type", "band").agg(
        F.countDistinct("email").alias("users"), F.count(F.lit(1)).alias("user_days"))


def band_labels(edges: list[int]) -> list[str]:
    labels = []
    for lo, hi in zip(edges, edges[1:]):
        labels.append(str(lo) if hi - lo == 1 else f"{lo}-{hi - 1}")
    labels.append(f"{edges[-1]}+")
    return labels


ACTIVE_DAY_EDGES = [1, 2, 4, 8, 15, 31]
UNLOCK_DAY_EDGES = [1, 2, 3]


def active_days_histogram(logs: DataFrame, pattern: str, as_of: dt.date, days: int = 90,
                          edges: list[int] = ACTIVE_DAY_EDGES) -> DataFrame:
    """Users of a feature by their number of distinct active days, with their actions."""
    r = requests(logs, ["email", "date"], in_window(as_of, days) & F.col("email").isNotNull()
                 & F.col("url").like(pattern))
    per_user = r.groupBy("email").agg(F.countDistinct("date").alias("active_days"),
                                      F.count(F.lit(1)).alias("actions"))
    per_user = per_user.withColumn("band", band("active_days", edges, band_labels(edges)))
    return per_user.groupBy("band").agg(F.count(F.lit(1)).alias("users"),
                                        F.sum("actions").cast("long").alias("actions"))


def cap_pressure(logs: DataFrame, pattern: str, cap: int, as_of: dt.date, days: int = 90,
                 period: str = "day") -> DataFrame:
    """Users and periods (UTC day or month) at a usage cap, per stamped tier."""
    r = requests(logs, ["subscription_type", "email", "date"],
                 in_window(as_of, days) & F.col("email").isNotNull() & F.col("url").like(pattern))
    key = F.col("date") if period == "day" else F.trunc("date", "month")
    periods = (r.groupBy("subscription_type", "email", key.alias("period"))
               .agg(F.count(F.lit(1)).alias("n")).withColumn("at_cap", F.col("n") >= cap))
    out = periods.groupBy("subscription_type").agg(
        F.countDistinct(F.when(F.col("at_cap"), F.col("email"))).alias("users_at_cap"),
        F.count_if("at_cap").alias("periods_at_cap"), F.count(F.lit(1)).alias("active_periods"))
    return out.withColumn("pct_at_cap", pct_one_decimal("periods_at_cap", "active_periods"))


VIEW_BANDS = ([1, 5, 10, 20], ["1-4", "5-9", "10-19", "20+"])


def view_to_unlock_ratio(opens: DataFrame, logs: DataFrame) -> DataFrame:
    """Users grouped by detail views per unlock, with their mean views."""
    views = (unique_by(opens, ["id"], ["email"], F.col("email").isNotNull())
             .groupBy("email").agg(F.count(F.lit(1)).alias("views")))
    unlocks = (requests(logs, ["email"], F.col("email").isNotNull() & F.col("url").endswith("/unlock"))
               .groupBy("email").agg(F.count(F.lit(1)).alias("unlocks")))
    both = views.join(unlocks, "email").withColumn("ratio", F.col("views") / F.col("unlocks"))
    both = both.filter(F.col("ratio") >= 1).withColumn("band", band("ratio", *VIEW_BANDS))
    return both.groupBy("band").agg(F.count(F.lit(1)).alias("users"), F.avg("views").alias("mean_views"))


def power_users(logs: DataFrame, as_of: dt.date, days: int = 90, k: int = 10) -> DataFrame:
    """Top free users by unlocks + exports + searches + scans."""
    url = F.col("url")
    r = requests(logs, ["email", "url"], in_window(as_of, days) & (F.col("subscription_type") == "free")
                 & F.col("email").isNotNull())
    per = r.groupBy("email").agg(
        F.count_if(url.endswith("/unlock")).alias("unlocks"),
        F.count_if(export_scope(url)).alias("exports"),
        F.count_if(contains(url, "/api/domains/search") | (url == "/api/google-search/search")).alias("searches"),
        F.count_if(contains(url, "/referring-domains/check") | contains(url, "/check-referring-domains"))
        .alias("scans"))
    per = per.withColumn("total", F.col("unlocks") + F.col("exports") + F.col("searches") + F.col("scans"))
    ranked = top_k(per.filter(F.col("total") > 0), k, [F.col("total").desc(), F.col("email").asc()])
    return ranked.select("rank", "email", "unlocks", "exports", "searches", "scans", "total")


# Credit prices of the metered actions, and the monthly credit plans.
CREDIT_COSTS = {"google_search": 60, "backlink_domain": 2, "monitored_link": 1, "contact": 15}
CREDIT_PLANS = [("Free", 120), ("Pro", 5000), ("Business", 50000)]


def credit_budget(accounts: DataFrame, logs: DataFrame, as_of: dt.date, days: int = 30,
                  plan_credits: int = 5000) -> DataFrame:
    """Credits each account's last ``days`` of usage would cost under metered pricing.

    Usage per account e-mail: scanner searches (60 credits), domains submitted to the
    backlink and price tools (2 per domain, naive batch count), monitored links (1 per
    backlink scan) and contact reveals (15 per unlock). Against ``plan_credits``: credits
    remaining, percentage used capped at 100, a warning above 80%, an over-budget flag,
    the smallest plan whose credits cover the usage, and how many of each action the
    plan affords (``floor(credits / cost)``)."""
    url = F.col("url")
    r = requests(logs, ["email", "url", "request_body"], in_window(as_of, days) & F.col("email").isNotNull())
    r = r.withColumn("batch", F.when(contains(url, "/api/domains/search") & F.col("request_body").isNotNull(),
                                     F.regexp_count(F.col("request_body"), F.lit("name"))).otherwise(0))
    usage = r.groupBy("email").agg(
        F.count_if(url == "/api/google-search/search").alias("google_searches"),
        F.sum("batch").cast("long").alias("backlink_domains"),
        F.count_if(contains(url, "/referring-domains/check") | contains(url, "/check-referring-domains"))
        .alias("monitored_links"),
        F.count_if(url.endswith("/unlock")).alias("contacts"))
    c = CREDIT_COSTS
    used = (F.col("google_searches") * c["google_search"] + F.col("backlink_domains") * c["backlink_domain"]
            + F.col("monitored_links") * c["monitored_link"] + F.col("contacts") * c["contact"])
    acc = accounts.select(F.col("id").alias("account_id"), "email")
    out = acc.join(usage, "email", "left").fillna(0, ["google_searches", "backlink_domains",
                                                      "monitored_links", "contacts"])
    out = out.withColumn("credits_used", used.cast("long"))
    pct_used = F.least(F.col("credits_used") * F.lit(100.0) / F.lit(float(plan_credits)), F.lit(100.0))
    fits = F.lit(CREDIT_PLANS[-1][0])
    for name, credits in reversed(CREDIT_PLANS):
        fits = F.when(F.col("credits_used") <= credits, F.lit(name)).otherwise(fits)
    return out.select(
        "account_id", "email", "google_searches", "backlink_domains", "monitored_links", "contacts",
        "credits_used", (F.lit(plan_credits) - F.col("credits_used")).alias("credits_remaining"),
        pct_used.alias("pct_used"), (pct_used > 80).alias("warning"),
        (F.col("credits_used") > plan_credits).alias("over_budget"), fits.alias("smallest_plan"),
        *[F.floor(F.lit(plan_credits) / F.lit(cost)).alias(f"affordable_{name}") for name, cost in c.items()])


# --- the same reports as DuckDB statements, compared with the plans by the tests ---

_CUT90 = days_before(REPORT_AS_OF, 90)

_SEARCH_CTE = f"""
r AS (SELECT DISTINCT id, email, subscription_type, date, request_body FROM request_log
      WHERE url LIKE '%/api/domains/search%' AND request_body IS NOT NULL
        AND subscription_type IS NOT NULL AND date >= DATE '{_CUT90}'),
b AS (SELECT *, (length(request_body) - length(replace(request_body, 'name', ''))) // 4 AS domain_count FROM r)"""


def _band_sql(x: str, bounds, labels) -> str:
    parts = [f"WHEN {x} >= {lo} THEN '{lab}'" for lo, lab in reversed(list(zip(bounds, labels)))][:-1]
    return "CASE " + " ".join(parts) + f" ELSE '{labels[0]}' END"


def _pct1(num, den):
    return f"(((2000 * ({num}) + ({den})) // NULLIF(2 * ({den}), 0))::DOUBLE / 10)"


BATCH_SIZE_PROFILE_SQL = f"""
WITH {_SEARCH_CTE},
c AS (SELECT subscription_type, {_band_sql('domain_count', *BATCH_BANDS)} AS band, count(*) AS requests
      FROM b GROUP BY ALL),
t AS (SELECT subscription_type, count(*) AS n, sum(domain_count) AS domains, count(DISTINCT email) AS u
      FROM b GROUP BY subscription_type)
SELECT c.subscription_type, band, requests, {_pct1('requests', 'n')} AS pct, domains::BIGINT AS domains,
       domains::DOUBLE / NULLIF(u, 0) AS domains_per_user
FROM c JOIN t ON c.subscription_type = t.subscription_type
"""

DAILY_VOLUME_HISTOGRAM_SQL = f"""
WITH {_SEARCH_CTE},
d AS (SELECT subscription_type, email, date, sum(domain_count) AS total FROM b WHERE email IS NOT NULL
      GROUP BY ALL)
SELECT subscription_type, {_band_sql('total', *DAILY_BANDS)} AS band, count(DISTINCT email) AS users,
       count(*) AS user_days
FROM d GROUP BY ALL
"""

ACTIVE_DAYS_PATTERN = "%/api/domains/search%"

ACTIVE_DAYS_HISTOGRAM_SQL = f"""
WITH r AS (SELECT DISTINCT id, email, date FROM request_log
           WHERE date >= DATE '{_CUT90}' AND email IS NOT NULL AND url LIKE '{ACTIVE_DAYS_PATTERN}'),
u AS (SELECT email, count(DISTINCT date) AS d, count(*) AS actions FROM r GROUP BY email)
SELECT {_band_sql('d', ACTIVE_DAY_EDGES, band_labels(ACTIVE_DAY_EDGES))} AS band, count(*) AS users,
       sum(actions)::BIGINT AS actions
FROM u GROUP BY 1
"""

CAP_PATTERN = "%/user-unlocks/unlock%"
CAP = 3

CAP_PRESSURE_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email, date FROM request_log
           WHERE date >= DATE '{_CUT90}' AND email IS NOT NULL AND url LIKE '{CAP_PATTERN}'),
p AS (SELECT subscription_type, email, date, count(*) >= {CAP} AS at_cap FROM r GROUP BY ALL),
t AS (SELECT subscription_type, count(DISTINCT email) FILTER (WHERE at_cap) AS users_at_cap,
             count(*) FILTER (WHERE at_cap) AS periods_at_cap, count(*) AS active_periods
      FROM p GROUP BY subscription_type)
SELECT *, {_pct1('periods_at_cap', 'active_periods')} AS pct_at_cap FROM t
"""

VIEW_TO_UNLOCK_RATIO_SQL = """
WITH v AS (SELECT email, count(*) AS views FROM (SELECT DISTINCT id, email FROM detail_opens
           WHERE email IS NOT NULL) GROUP BY email),
u AS (SELECT email, count(*) AS unlocks FROM (SELECT DISTINCT id, email FROM request_log
      WHERE email IS NOT NULL AND url LIKE '%/unlock') GROUP BY email),
j AS (SELECT v.email, views, views::DOUBLE / unlocks AS ratio FROM v JOIN u ON u.email = v.email)
SELECT CASE WHEN ratio >= 20 THEN '20+' WHEN ratio >= 10 THEN '10-19' WHEN ratio >= 5 THEN '5-9'
            ELSE '1-4' END AS band, count(*) AS users, avg(views) AS mean_views
FROM j WHERE ratio >= 1 GROUP BY 1
"""

POWER_USERS_SQL = f"""
WITH r AS (SELECT DISTINCT id, email, url FROM request_log
           WHERE date >= DATE '{_CUT90}' AND subscription_type = 'free' AND email IS NOT NULL),
p AS (SELECT email,
             count(*) FILTER (WHERE url LIKE '%/unlock') AS unlocks,
             count(*) FILTER (WHERE (url LIKE '%download%' OR url LIKE '%export%' OR url LIKE '%google-sheet%')
                              AND url NOT LIKE '%import%') AS exports,
             count(*) FILTER (WHERE url LIKE '%/api/domains/search%' OR url = '/api/google-search/search')
               AS searches,
             count(*) FILTER (WHERE url LIKE '%/referring-domains/check%' OR url LIKE '%/check-referring-domains%')
               AS scans
      FROM r GROUP BY email),
t AS (SELECT *, unlocks + exports + searches + scans AS total FROM p WHERE unlocks + exports + searches + scans > 0)
SELECT CAST(row_number() OVER (ORDER BY total DESC, email) AS INTEGER) AS rank, email, unlocks, exports,
       searches, scans, total
FROM t ORDER BY total DESC, email LIMIT 10
"""

_FEATURE_VALUES = ", ".join(f"('{f}', '{p}')" for f, p in FEATURES)
_TIER_VALUES = ", ".join(f"('{t}')" for t in TIERS)

FEATURE_MATRIX_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email, url FROM request_log
           WHERE date >= DATE '{_CUT90}' AND subscription_type IN ('free', 'standard', 'business')),
f AS (SELECT * FROM (VALUES {_FEATURE_VALUES}) AS f(feature, pattern)),
t AS (SELECT * FROM (VALUES {_TIER_VALUES}) AS t(subscription_type)),
m AS (SELECT f.feature, r.subscription_type, count(DISTINCT r.email) AS users, count(*) AS requests
      FROM r JOIN f ON r.url LIKE f.pattern GROUP BY ALL),
tu AS (SELECT subscription_type, count(DISTINCT email) AS tier_users FROM r GROUP BY 1),
g AS (SELECT f.feature, t.subscription_type, coalesce(m.users, 0) AS users, coalesce(m.requests, 0) AS requests,
             100.0::DOUBLE * coalesce(m.users, 0) / NULLIF(tu.tier_users, 0) AS tier_share_pct
      FROM f CROSS JOIN t
      LEFT JOIN m ON m.feature = f.feature AND m.subscription_type = t.subscription_type
      LEFT JOIN tu ON tu.subscription_type = t.subscription_type),
s AS (SELECT feature, max(tier_share_pct) FILTER (WHERE subscription_type = 'free') AS fs,
             max(tier_share_pct) FILTER (WHERE subscription_type = 'standard') AS ss
      FROM g GROUP BY feature)
SELECT g.feature, subscription_type, users, requests, tier_share_pct,
       requests::DOUBLE / NULLIF(users, 0) AS actions_per_user,
       CASE WHEN fs <> 0 THEN ss / fs END AS standard_to_free,
       CASE WHEN fs > 50 THEN 'high' WHEN fs >= 20 THEN 'medium' WHEN fs IS NOT NULL THEN 'low' END AS band
FROM g JOIN s ON s.feature = g.feature
"""
