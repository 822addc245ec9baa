"""Who is active when: exact rolling user counts from stored days, and monthly cohorts of accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK, MONTH = 7, 30


def store_daily_users(path: str, log: DataFrame, since: dt.date | None = None) -> None:
    """Store the users of each day from ``since`` on, one folder for each day.

    Only requests of these days are read, and only these days are replaced. Late requests are
    taken in by going back far enough."""
    if since is not None:
        log = log.filter(F.col("date") >= F.lit(since))
    users = log.filter(F.col("email").isNotNull()).select("date", "email").distinct()
    # A day goes to one task, or to a few if it is large, so that it isn't spread over many small files.
    (users.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def rolling_active_users(daily_users: DataFrame) -> DataFrame:
    """``date, daily, weekly, monthly``: distinct users of every day and of the 7 and 30 days ending with it.

    A user who is active on a day counts for the window's length from then on, or until the next
    active day, which takes over. So each active day adds one where it begins to count and takes
    one where it stops, and running sums over the days give exact counts for any window."""
    following = F.lead("date").over(Window.partitionBy("email").orderBy("date"))
    days = daily_users.select("date", "email").distinct().withColumn("next", following)
    ends = [F.least(F.date_add("date", n), F.coalesce("next", F.date_add("date", n))) for n in (1, WEEK, MONTH)]
    steps = days.select(F.explode(F.array(
        F.struct(F.col("date").alias("day"), *(F.lit(1).alias(f"n{k}") for k in range(3))),
        *(F.struct(end.alias("day"), *(F.lit(-1 if k == j else 0).alias(f"n{k}") for k in range(3))) for j, end in enumerate(ends)))))
    steps = steps.select("col.*").groupBy("day").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(3)))
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).filter("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    sums = calendar.join(steps, "day", "left").select("day", *(F.coalesce(F.sum(f"n{k}").over(so_far), F.lit(0)).alias(f"n{k}") for k in range(3)))
    return sums.select(F.col("day").alias("date"), F.col("n0").alias("daily"), F.col("n1").alias("weekly"), F.col("n2").alias("monthly"))


def retention_cohorts(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """How many accounts created in a month made requests in that month and in each later one of the log.

    Requests belong to the account with exactly their e-mail. Months before the log begins are left
    out, months without activity count 0."""
    month = lambda c: F.trunc(c, "month")
    own = accounts.select("id", "email", month("created_at").alias("cohort"))
    active = log.filter(F.col("email").isNotNull()).select("email", month("date").alias("month")).distinct()
    seen = own.join(active, "email").filter("month >= cohort").groupBy("cohort", "month").agg(F.countDistinct("id").alias("active"))
    span = log.agg(month(F.min("date")).alias("first"), month(F.max("date")).alias("last"))
    sizes = own.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts")).crossJoin(F.broadcast(span))  # one row
    begin = F.greatest("cohort", "first")
    grid = sizes.filter(begin <= F.col("last")).select("cohort", "accounts", F.explode(F.sequence(begin, F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    active = F.coalesce("active", F.lit(0))
    return grid.join(seen, ["cohort", "month"], "left").select(
        "cohort", F.round(F.months_between("month", "cohort")).cast("int").alias("month_no"), "accounts", active.alias("active"),
        (active * 100.0 / F.col("accounts")).alias("retention_pct"))


ROLLING_ACTIVE_USERS_SQL = """
WITH u AS (SELECT DISTINCT date, email FROM request_log WHERE email IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM u)
SELECT d.date, count(DISTINCT CASE WHEN u.date = d.date THEN email END) AS daily,
       count(DISTINCT CASE WHEN u.date > d.date - 7 THEN email END) AS weekly, count(DISTINCT email) AS monthly
FROM d JOIN u ON u.date BETWEEN d.date - 29 AND d.date GROUP BY d.date
UNION ALL
SELECT date, 0, 0, 0 FROM d WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.date BETWEEN d.date - 29 AND d.date)
"""

RETENTION_COHORTS_SQL = """
WITH a AS (SELECT id, email, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM accounts),
l AS (SELECT DISTINCT email, CAST(date_trunc('month', date) AS DATE) AS month FROM request_log),
m AS (SELECT DISTINCT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM l),
c AS (SELECT cohort, count(*) AS accounts FROM a GROUP BY cohort),
s AS (SELECT cohort, month, count(DISTINCT id) AS n FROM a JOIN l ON a.email = l.email GROUP BY cohort, month)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS month_no, accounts, coalesce(n, 0) AS active,
       100.0::DOUBLE * coalesce(n, 0) / accounts AS retention_pct
FROM c JOIN m ON m.month >= c.cohort LEFT JOIN s ON s.cohort = c.cohort AND s.month = m.month
"""
