"""Subscription revenue, churn and tenure.

A subscription runs from ``start_date`` to ``ended_at`` (epoch seconds, UTC; 0 or null
means unset) and is active when ``stripe_status = 'active'``. Monthly prices per plan are
data (:data:`PLAN_PRICES`). The subscriptions table is small next to the logs, but every
report is still a partial aggregation; medians use Spark's exact percentile, whose
buffer holds one entry per distinct day count, not per subscription.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.defaults import REPORT_AS_OF, days_before
from tidemark.functions.columns import band, pct_one_decimal
from tidemark.plans.usage import in_window, requests

# Monthly list price in USD per plan type, whatever the billing interval.
PLAN_PRICES = {"standard": 29, "business": 159}


def monthly_price(plan: Column) -> Column:
    expr = F.lit(0.0)
    for name, price in PLAN_PRICES.items():
        expr = F.when(plan == name, F.lit(float(price))).otherwise(expr)
    return expr


def epoch_instant(c) -> Column:
    """Epoch seconds to a UTC timestamp; 0 or null means unset."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != 0, F.timestamp_seconds(c))


def with_span(subs: DataFrame) -> DataFrame:
    return (subs.withColumn("start_ts", epoch_instant("start_date"))
            .withColumn("end_ts", epoch_instant("ended_at")))


def mrr(subs: DataFrame) -> DataFrame:
    """Active subscriptions and monthly recurring revenue per plan and in total, with
    the revenue at risk from pending cancellations."""
    active = (subs.filter(F.col("stripe_status") == "active")
              .select(F.col("type").alias("plan"), monthly_price(F.col("type")).alias("price"),
                      F.coalesce(F.col("cancel_at_period_end"), F.lit(False)).alias("risk")))
    aggs = [F.count(F.lit(1)).alias("active_subscriptions"), F.sum("price").alias("mrr"),
            F.count_if("risk").alias("at_risk"),
            F.sum(F.when(F.col("risk"), F.col("price")).otherwise(0.0)).alias("revenue_at_risk")]
    per_plan = active.groupBy("plan").agg(*aggs)
    # The total has a row even if nothing is active.
    total = per_plan.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in per_plan.dtypes[1:]])
    return per_plan.unionByName(total.withColumn("plan", F.lit("total")))


def user_base(accounts: DataFrame, logs: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Each tier's users and requests, its share of users, and requests per user, beside
    the account total and the active users of the window."""
    r = requests(logs, ["subscription_type", "email"], in_window(as_of, days))
    tiers = (r.filter(F.col("subscription_type").isNotNull()).groupBy("subscription_type")
             .agg(F.countDistinct("email").alias("users"), F.count(F.lit(1)).alias("requests")))
    sums = tiers.agg(F.sum("users").alias("sum_users"))
    totals = accounts.agg(F.count(F.lit(1)).alias("total_accounts"))
    active = r.agg(F.countDistinct("email").alias("active_users"))
    # Three one-row tables: bounded broadcasts.
    out = tiers.crossJoin(F.broadcast(sums)).crossJoin(F.broadcast(totals)).crossJoin(F.broadcast(active))
    return out.select("subscription_type", "users", "requests",
                      pct_one_decimal("users", "sum_users").alias("share_pct"),
                      F.try_divide(F.col("requests").cast("double"), F.col("users")).alias("requests_per_user"),
                      "total_accounts", "active_users")


def weekly_active_users(logs: DataFrame) -> DataFrame:
    """Distinct users per Monday-based week, with the mean and peak over all weeks."""
    weeks = (logs.filter(F.col("email").isNotNull())
             .select(F.date_trunc("week", F.col("date")).cast("date").alias("week_start"), "email")
             .groupBy("week_start").agg(F.countDistinct("email").alias("users")))
    stats = weeks.agg(F.avg("users").alias("mean_users"), F.max("users").alias("peak_users"))
    return weeks.crossJoin(F.broadcast(stats))  # one row


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_date(idx: Column) -> Column:
    return F.make_date(F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"), F.lit(1))


def monthly_churn(subs: DataFrame, as_of: dt.date) -> DataFrame:
    """Per calendar month: active at its first instant, ended within it, and the ratio.

    Each subscription adds +1 from the month after it starts and -1 from the month after
    it ends; a running sum over the month spine gives the active count. The spine has
    one row per month, so its window is tiny however many subscriptions there are."""
    s = with_span(subs).filter(F.col("start_ts").isNotNull())
    s = s.select(_month_index(F.col("start_ts")).alias("ms"), _month_index(F.col("end_ts")).alias("me"))
    live = s.filter(F.col("me").isNull() | (F.col("me") > F.col("ms")))
    deltas = (live.select((F.col("ms") + 1).alias("m"), F.lit(1).alias("d"))
              .unionByName(live.filter(F.col("me").isNotNull())
                           .select((F.col("me") + 1).alias("m"), F.lit(-1).alias("d")))
              .groupBy("m").agg(F.sum("d").alias("delta")))
    ends = s.filter(F.col("me").isNotNull()).groupBy(F.col("me").alias("m")).agg(F.count(F.lit(1)).alias("ended"))
    last = as_of.year * 12 + as_of.month - 1
    spine = s.agg(F.min("ms").alias("first")).select(
        F.explode(F.sequence(F.col("first"), F.greatest(F.col("first"), F.lit(last)))).alias("m"))
    spine = spine.filter(F.col("m") <= last)
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Every delta falls after the first start month, so the running sum over the spine
    # starts from zero.
    out = (spine.join(deltas, "m", "left").join(ends, "m", "left")
           .withColumn("active_at_start", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long"))
           .withColumn("ended", F.coalesce("ended", F.lit(0)).cast("long")))
    return out.select(_month_date(F.col("m")).alias("month"), "active_at_start", "ended",
                      pct_one_decimal("ended", "active_at_start").alias("churn_pct"))


def ended_subscriptions(subs: DataFrame) -> DataFrame:
    s = with_span(subs).filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    return s.select(F.col("type").alias("plan"),
                    F.datediff(F.to_date("end_ts"), F.to_date("start_ts")).alias("lifetime_days"))


def lifetime_value(subs: DataFrame) -> DataFrame:
    """Median and mean lifetime of ended subscriptions, and price * mean days / 30."""
    e = ended_subscriptions(subs)
    out = e.groupBy("plan").agg(F.count(F.lit(1)).alias("ended"),
                                F.median("lifetime_days").cast("double").alias("median_days"),
                                F.avg("lifetime_days").alias("mean_days"))
    return out.withColumn("ltv", monthly_price(F.col("plan")) * F.col("mean_days") / F.lit(30.0))


LIFETIME_BANDS = ([0, 31, 61, 91, 181], ["0-30", "31-60", "61-90", "91-180", "181+"])


def churn_timing(subs: DataFrame) -> DataFrame:
    """Ended subscriptions per plan by lifetime band, with the share of the plan."""
    e = ended_subscriptions(subs).withColumn("band", band("lifetime_days", *LIFETIME_BANDS))
    counts = e.groupBy("plan", "band").agg(F.count(F.lit(1)).alias("subscriptions"))
    totals = e.groupBy("plan").agg(F.count(F.lit(1)).alias("plan_total"))
    # Per-plan totals: one row per plan, a bounded broadcast.
    return (counts.join(F.broadcast(totals), counts.plan.eqNullSafe(totals.plan))
            .select(counts.plan, "band", "subscriptions",
                    pct_one_decimal("subscriptions", "plan_total").alias("pct")))


def active_tenure(subs: DataFrame, as_of: dt.date) -> DataFrame:
    """Count, mean and median age in days of active subscriptions per plan."""
    s = with_span(subs).filter((F.col("stripe_status") == "active") & F.col("start_ts").isNotNull())
    s = s.select(F.col("type").alias("plan"),
                 F.datediff(F.lit(as_of), F.to_date("start_ts")).alias("age_days"))
    return s.groupBy("plan").agg(F.count(F.lit(1)).alias("active"),
                                 F.avg("age_days").alias("mean_age_days"),
                                 F.median("age_days").cast("double").alias("median_age_days"))


def net_subscriber_change(subs: DataFrame) -> DataFrame:
    """New, churned and net subscriptions per month and plan."""
    s = with_span(subs).filter(F.col("start_ts").isNotNull())
    starts = s.select(F.trunc(F.to_date("start_ts"), "month").alias("month"), F.col("type").alias("plan"),
                      F.lit(1).alias("n"), F.lit(0).alias("c"))
    ends = s.filter(F.col("end_ts").isNotNull()).select(
        F.trunc(F.to_date("end_ts"), "month").alias("month"), F.col("type").alias("plan"),
        F.lit(0).alias("n"), F.lit(1).alias("c"))
    out = starts.unionByName(ends).groupBy("month", "plan").agg(
        F.sum("n").cast("long").alias("new_subs"), F.sum("c").cast("long").alias("churned"))
    return out.withColumn("net", F.col("new_subs") - F.col("churned"))


def subscription_history(subs: DataFrame) -> DataFrame:
    """Users who ever subscribed, are active, or churned (cancelled and none active)."""
    per_user = (subs.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.max((F.col("stripe_status") == "active").cast("int")).alias("a"),
                     F.max((F.col("stripe_status") == "canceled").cast("int")).alias("c")))
    out = per_user.agg(F.count(F.lit(1)).alias("ever"),
                       F.count_if(F.col("a") == 1).alias("active"),
                       F.count_if((F.col("c") == 1) & (F.col("a") == 0)).alias("churned"))
    return out.withColumn("churn_pct", pct_one_decimal("churned", "ever"))


# --- the same reports as DuckDB statements, compared with the plans by the tests ---

_PRICE = "CASE {c} " + " ".join(f"WHEN '{k}' THEN {v}.0" for k, v in PLAN_PRICES.items()) + " ELSE 0.0 END"
_START = "CASE WHEN start_date <> 0 THEN to_timestamp(start_date) END"
_END = "CASE WHEN ended_at <> 0 THEN to_timestamp(ended_at) END"


def _pct1(num, den):
    return f"(((2000 * ({num}) + ({den})) // NULLIF(2 * ({den}), 0))::DOUBLE / 10)"


MRR_SQL = f"""
WITH a AS (SELECT type AS plan, ({_PRICE.format(c='type')})::DOUBLE AS price,
                  coalesce(cancel_at_period_end, false) AS risk
           FROM subscriptions WHERE stripe_status = 'active')
SELECT plan, count(*) AS active_subscriptions, sum(price) AS mrr, count(*) FILTER (WHERE risk) AS at_risk,
       coalesce(sum(price) FILTER (WHERE risk), 0)::DOUBLE AS revenue_at_risk FROM a GROUP BY plan
UNION ALL
SELECT 'total', count(*), sum(price), count(*) FILTER (WHERE risk),
       coalesce(sum(price) FILTER (WHERE risk), 0)::DOUBLE FROM a
"""

_CUT90 = days_before(REPORT_AS_OF, 90)

USER_BASE_SQL = f"""
WITH r AS (SELECT DISTINCT id, subscription_type, email FROM request_log WHERE date >= DATE '{_CUT90}'),
t AS (SELECT subscription_type, count(DISTINCT email) AS users, count(*) AS requests
      FROM r WHERE subscription_type IS NOT NULL GROUP BY subscription_type)
SELECT subscription_type, users, requests, {_pct1('users', '(SELECT sum(users) FROM t)')} AS share_pct,
       requests::DOUBLE / NULLIF(users, 0) AS requests_per_user,
       (SELECT count(*) FROM accounts) AS total_accounts,
       (SELECT count(DISTINCT email) FROM r) AS active_users
FROM t
"""

WEEKLY_ACTIVE_USERS_SQL = """
WITH w AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(DISTINCT email) AS users
           FROM request_log WHERE email IS NOT NULL GROUP BY 1)
SELECT week_start, users, (SELECT avg(users) FROM w) AS mean_users, (SELECT max(users) FROM w) AS peak_users
FROM w
"""

_AS_OF_MONTH = REPORT_AS_OF.year * 12 + REPORT_AS_OF.month - 1

MONTHLY_CHURN_SQL = f"""
WITH s AS (SELECT {_START} AS st, {_END} AS en FROM subscriptions),
m AS (SELECT year(st) * 12 + month(st) - 1 AS ms,
             CASE WHEN en IS NOT NULL THEN year(en) * 12 + month(en) - 1 END AS me
      FROM s WHERE st IS NOT NULL),
spine AS (SELECT unnest(range((SELECT min(ms) FROM m), {_AS_OF_MONTH} + 1)) AS k)
SELECT make_date(CAST(k // 12 AS INTEGER), CAST(k % 12 + 1 AS INTEGER), 1) AS month,
       (SELECT count(*) FROM m WHERE ms < k AND (me IS NULL OR me >= k)) AS active_at_start,
       (SELECT count(*) FROM m WHERE me = k) AS ended,
       {_pct1('(SELECT count(*) FROM m WHERE me = k)', '(SELECT count(*) FROM m WHERE ms < k AND (me IS NULL OR me >= k))')}
         AS churn_pct
FROM spine
"""

_ENDED = f"""e AS (SELECT type AS plan, datediff('day', CAST({_START} AS DATE), CAST({_END} AS DATE)) AS lifetime_days
      FROM subscriptions WHERE start_date <> 0 AND ended_at <> 0)"""

LIFETIME_VALUE_SQL = f"""
WITH {_ENDED}
SELECT plan, count(*) AS ended, median(lifetime_days)::DOUBLE AS median_days, avg(lifetime_days) AS mean_days,
       ({_PRICE.format(c='plan')}) * avg(lifetime_days) / 30.0 AS ltv
FROM e GROUP BY plan
"""

CHURN_TIMING_SQL = f"""
WITH {_ENDED},
b AS (SELECT plan, CASE WHEN lifetime_days >= 181 THEN '181+' WHEN lifetime_days >= 91 THEN '91-180'
                        WHEN lifetime_days >= 61 THEN '61-90' WHEN lifetime_days >= 31 THEN '31-60'
                        ELSE '0-30' END AS band FROM e),
c AS (SELECT plan, band, count(*) AS subscriptions FROM b GROUP BY plan, band),
t AS (SELECT plan, count(*) AS n FROM b GROUP BY plan)
SELECT c.plan, band, subscriptions, {_pct1('subscriptions', 'n')} AS pct
FROM c JOIN t ON c.plan IS NOT DISTINCT FROM t.plan
"""

ACTIVE_TENURE_SQL = f"""
WITH a AS (SELECT type AS plan, datediff('day', CAST({_START} AS DATE), DATE '{REPORT_AS_OF}') AS age
           FROM subscriptions WHERE stripe_status = 'active' AND start_date <> 0)
SELECT plan, count(*) AS active, avg(age) AS mean_age_days, median(age)::DOUBLE AS median_age_days
FROM a GROUP BY plan
"""

NET_SUBSCRIBER_CHANGE_SQL = f"""
WITH s AS (SELECT type AS plan, {_START} AS st, {_END} AS en FROM subscriptions WHERE start_date <> 0),
ev AS (SELECT CAST(date_trunc('month', st) AS DATE) AS month, plan, 1 AS n, 0 AS c FROM s
       UNION ALL
       SELECT CAST(date_trunc('month', en) AS DATE), plan, 0, 1 FROM s WHERE en IS NOT NULL)
SELECT month, plan, sum(n)::BIGINT AS new_subs, sum(c)::BIGINT AS churned, (sum(n) - sum(c))::BIGINT AS net
FROM ev GROUP BY month, plan
"""

SUBSCRIPTION_HISTORY_SQL = f"""
WITH u AS (SELECT user_id, bool_or(stripe_status = 'active') AS a, bool_or(stripe_status = 'canceled') AS c
           FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT count(*) AS ever, count(*) FILTER (WHERE a) AS active,
             count(*) FILTER (WHERE c AND NOT a) AS churned FROM u)
SELECT ever, active, churned, {_pct1('churned', 'ever')} AS churn_pct FROM t
"""
