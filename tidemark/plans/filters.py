"""Adoption of the marketplace list filters.

Rows are list requests (one per id) with a ``query_params`` JSON longer than 10
characters in the window. The JSON is parsed once into a struct; each request is exploded
to one row per filter it uses, so distinct-user counts per filter are one aggregation
instead of one distinct aggregate per filter (which would copy every row 25 times).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.defaults import REPORT_AS_OF, days_before
from tidemark.functions.columns import first_match, pct, pct_one_decimal
from tidemark.functions.params import (RAW_PARAMETERS, filter_keys, filter_used_sql, key_used,
                                       key_used_sql, parse_params, used_filters)
from tidemark.plans.usage import in_window, requests


def list_requests(logs: DataFrame, as_of: dt.date | None, days: int = 90,
                  prefix_only: bool = True) -> DataFrame:
    """Filtered list requests with parsed parameters.

    ``prefix_only`` keeps urls starting ``/api/domains/list?``; otherwise any url
    containing ``/api/domains/list``."""
    url = F.col("url")
    cond = (url.startswith("/api/domains/list?") if prefix_only else url.contains("/api/domains/list"))
    cond = cond & F.col("query_params").isNotNull() & (F.length("query_params") > 10)
    if as_of is not None:
        cond = cond & in_window(as_of, days)
    r = requests(logs, ["email", "subscription_type", "query_params"], cond)
    return r.withColumn("params", parse_params(F.col("query_params"))).drop("query_params")


def _filter_names(spark) -> DataFrame:
    # 24 fixed names: a bounded dimension table.
    return spark.createDataFrame([(name,) for name, _ in filter_keys()], "filter string")


ALL = "__all__"


def _usage_by_filter(rows: DataFrame, *groups: str) -> DataFrame:
    """Requests and users per (filter, groups), plus the same totals over all rows under
    the filter name ``__all__``: one explode and one aggregation, one pass over the rows."""
    names = F.concat(used_filters(F.col("params")), F.array(F.lit(ALL)))
    exploded = rows.select("email", *groups, F.explode(names).alias("filter"))
    return exploded.groupBy("filter", *groups).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("email").alias("users"))


def filter_usage(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Requests and users per filter, free against paid (a NULL tier is paid)."""
    rows = list_requests(logs, as_of, days).withColumn(
        "grp", F.when(F.col("subscription_type") == "free", "free").otherwise("paid"))
    per = _usage_by_filter(rows, "grp")
    wide = per.groupBy("filter").agg(
        *[F.sum(F.when(F.col("grp") == g, F.col(m))).alias(f"{g}_{m}")
          for g in ("free", "paid") for m in ("requests", "users")])
    group_users = wide.filter(F.col("filter") == ALL).select(
        F.col("free_users").alias("free_total"), F.col("paid_users").alias("paid_total"))
    out = (_filter_names(logs.sparkSession).join(wide, "filter", "left")
           .crossJoin(F.broadcast(group_users)))  # one row
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    out = out.select(
        "filter",
        z("free_requests").alias("free_requests"), z("free_users").alias("free_users"),
        pct_one_decimal(z("free_users"), F.col("free_total")).alias("free_user_pct"),
        z("paid_requests").alias("paid_requests"), z("paid_users").alias("paid_users"),
        pct_one_decimal(z("paid_users"), F.col("paid_total")).alias("paid_user_pct"))
    return out.withColumn("pct_diff", F.col("paid_user_pct") - F.col("free_user_pct"))


def parameter_share(logs: DataFrame, param: str, as_of: dt.date, days: int = 90) -> DataFrame:
    """Requests and users using one parameter, with their share of all filtered requests."""
    rows = list_requests(logs, as_of, days).withColumn("used", key_used(F.col("params"), param))
    agg = rows.agg(
        F.count_if("used").alias("requests"),
        F.countDistinct(F.when(F.col("used"), F.col("email"))).alias("users"),
        F.count(F.lit(1)).alias("all_requests"),
        F.countDistinct("email").alias("all_users"))
    return agg.select(
        F.lit(param).alias("filter_name"), "requests", "users",
        pct_one_decimal("requests", "all_requests").alias("pct_requests"),
        pct_one_decimal("users", "all_users").alias("pct_users"))


def parameter_counts(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Requests carrying each of the 31 raw list parameters (one pass, then unpivot)."""
    rows = list_requests(logs, as_of, days, prefix_only=False)
    counts = rows.agg(*[F.count_if(key_used(F.col("params"), k)).alias(k) for k in RAW_PARAMETERS])
    return counts.unpivot([], RAW_PARAMETERS, "param", "requests")


def parameters_by_tier(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Requests, users and five key parameter counts per stamped tier."""
    rows = list_requests(logs, as_of, days, prefix_only=False)
    p = F.col("params")
    return rows.groupBy("subscription_type").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.countDistinct("email").alias("users"),
        F.count_if(key_used(p, "categories")).alias("categories"),
        F.count_if(key_used(p, "languages")).alias("languages"),
        F.count_if(key_used(p, "minDr")).alias("min_dr"),
        F.count_if(key_used(p, "maxPrice")).alias("max_price"),
        F.count_if(key_used(p, "databases")).alias("top_country"))


VERDICTS = [(20, "MUST HAVE"), (10, "KEEP"), (3, "SECONDARY"), (1, "HIDE")]


def adoption_verdict(score) -> F.Column:
    """MUST HAVE from 20, KEEP from 10, SECONDARY from 3, HIDE from 1, else REMOVE."""
    return first_match([(score >= lo, label) for lo, label in VERDICTS], "REMOVE")


def filter_adoption_scores(logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Score = 0.6 * user share + 0.4 * request share, banded into a verdict."""
    rows = list_requests(logs, as_of, days)
    per = _usage_by_filter(rows)
    totals = per.filter(F.col("filter") == ALL).select(
        F.col("requests").alias("all_requests"), F.col("users").alias("all_users"))
    out = (_filter_names(logs.sparkSession).join(per, "filter", "left")
           .crossJoin(F.broadcast(totals))  # one row
           .select("filter",
                   F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                   F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                   "all_requests", "all_users"))
    out = (out.withColumn("request_pct", pct("requests", "all_requests"))
           .withColumn("user_pct", pct("users", "all_users"))
           .withColumn("score", F.lit(0.6) * F.col("user_pct") + F.lit(0.4) * F.col("request_pct")))
    return out.select("filter", "requests", "users", "request_pct", "user_pct", "score",
                      adoption_verdict(F.col("score")).alias("verdict"))


# --- the same reports as DuckDB statements, compared with the plans by the tests ---

_CUT90 = days_before(REPORT_AS_OF, 90)

_ROWS_PREFIX = f"""
r AS (SELECT DISTINCT id, email, subscription_type, query_params FROM request_log
      WHERE starts_with(url, '/api/domains/list?') AND query_params IS NOT NULL
        AND length(query_params) > 10 AND date >= DATE '{_CUT90}')"""

_ROWS_CONTAINS = f"""
r AS (SELECT DISTINCT id, email, subscription_type, query_params FROM request_log
      WHERE url LIKE '%/api/domains/list%' AND query_params IS NOT NULL
        AND length(query_params) > 10 AND date >= DATE '{_CUT90}')"""

_USED_LIST = "[" + ", ".join(
    f"CASE WHEN {filter_used_sql(keys)} THEN '{name}' END" for name, keys in filter_keys()) + "]"
_NAMES = "(VALUES " + ", ".join(f"('{name}')" for name, _ in filter_keys()) + ") AS n(filter)"


def _pct1_sql(num: str, den: str) -> str:
    return f"(((2000 * ({num}) + ({den})) // NULLIF(2 * ({den}), 0))::DOUBLE / 10)"


FILTER_USAGE_SQL = f"""
WITH {_ROWS_PREFIX},
p AS (SELECT email, CASE WHEN subscription_type = 'free' THEN 'free' ELSE 'paid' END AS grp,
             list_filter({_USED_LIST}, lambda x: x IS NOT NULL) AS used FROM r),
e AS (SELECT email, grp, unnest(used) AS filter FROM p),
a AS (SELECT filter,
             count(*) FILTER (WHERE grp = 'free') AS free_requests,
             count(DISTINCT email) FILTER (WHERE grp = 'free') AS free_users,
             count(*) FILTER (WHERE grp = 'paid') AS paid_requests,
             count(DISTINCT email) FILTER (WHERE grp = 'paid') AS paid_users
      FROM e GROUP BY filter),
t AS (SELECT count(DISTINCT email) FILTER (WHERE grp = 'free') AS ft,
             count(DISTINCT email) FILTER (WHERE grp = 'paid') AS pt FROM p),
j AS (SELECT n.filter, coalesce(free_requests, 0) AS free_requests, coalesce(free_users, 0) AS free_users,
             coalesce(paid_requests, 0) AS paid_requests, coalesce(paid_users, 0) AS paid_users, ft, pt
      FROM {_NAMES} LEFT JOIN a ON a.filter = n.filter, t)
SELECT filter, free_requests, free_users, {_pct1_sql('free_users', 'ft')} AS free_user_pct,
       paid_requests, paid_users, {_pct1_sql('paid_users', 'pt')} AS paid_user_pct,
       {_pct1_sql('paid_users', 'pt')} - {_pct1_sql('free_users', 'ft')} AS pct_diff
FROM j
"""

SHARE_PARAM = "minDr"

PARAMETER_SHARE_SQL = f"""
WITH {_ROWS_PREFIX},
a AS (SELECT count(*) FILTER (WHERE {key_used_sql(SHARE_PARAM)}) AS requests,
             count(DISTINCT email) FILTER (WHERE {key_used_sql(SHARE_PARAM)}) AS users,
             count(*) AS n, count(DISTINCT email) AS nu FROM r)
SELECT '{SHARE_PARAM}' AS filter_name, requests, users,
       {_pct1_sql('requests', 'n')} AS pct_requests, {_pct1_sql('users', 'nu')} AS pct_users
FROM a
"""

PARAMETER_COUNTS_SQL = f"""
WITH {_ROWS_CONTAINS}
""" + "\nUNION ALL\n".join(
    f"SELECT '{k}' AS param, count(*) FILTER (WHERE {key_used_sql(k)}) AS requests FROM r"
    for k in RAW_PARAMETERS)

PARAMETERS_BY_TIER_SQL = f"""
WITH {_ROWS_CONTAINS}
SELECT subscription_type, count(*) AS total_requests, count(DISTINCT email) AS users,
       count(*) FILTER (WHERE {key_used_sql('categories')}) AS categories,
       count(*) FILTER (WHERE {key_used_sql('languages')}) AS languages,
       count(*) FILTER (WHERE {key_used_sql('minDr')}) AS min_dr,
       count(*) FILTER (WHERE {key_used_sql('maxPrice')}) AS max_price,
       count(*) FILTER (WHERE {key_used_sql('databases')}) AS top_country
FROM r GROUP BY subscription_type
"""

FILTER_ADOPTION_SCORES_SQL = f"""
WITH {_ROWS_PREFIX},
p AS (SELECT email, list_filter({_USED_LIST}, lambda x: x IS NOT NULL) AS used FROM r),
e AS (SELECT email, unnest(used) AS filter FROM p),
a AS (SELECT filter, count(*) AS requests, count(DISTINCT email) AS users FROM e GROUP BY filter),
t AS (SELECT count(*) AS n, count(DISTINCT email) AS nu FROM r),
j AS (SELECT n.filter, coalesce(requests, 0) AS requests, coalesce(users, 0) AS users,
             100.0::DOUBLE * coalesce(requests, 0) / NULLIF(t.n, 0) AS request_pct,
             100.0::DOUBLE * coalesce(users, 0) / NULLIF(t.nu, 0) AS user_pct
      FROM {_NAMES} LEFT JOIN a ON a.filter = n.filter, t)
SELECT filter, requests, users, request_pct, user_pct,
       0.6::DOUBLE * user_pct + 0.4::DOUBLE * request_pct AS score,
       CASE WHEN 0.6::DOUBLE * user_pct + 0.4::DOUBLE * request_pct >= 20 THEN 'MUST HAVE'
            WHEN 0.6::DOUBLE * user_pct + 0.4::DOUBLE * request_pct >= 10 THEN 'KEEP'
            WHEN 0.6::DOUBLE * user_pct + 0.4::DOUBLE * request_pct >= 3 THEN 'SECONDARY'
            WHEN 0.6::DOUBLE * user_pct + 0.4::DOUBLE * request_pct >= 1 THEN 'HIDE'
            ELSE 'REMOVE' END AS verdict
FROM j
"""
