"""Accounts, outreach projects and their prospects.

Projects have two child tables (prospects, completed orders). Children are aggregated per
project before any join, so a project with many prospects and many completed orders is
not multiplied out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import pct_one_decimal
from tidemark.operators.ranking import top_k
from tidemark.plans.usage import account_statuses

# Outreach statuses of a prospect, in workflow order.
PROSPECT_STAGES = ["backlog", "outreach", "responded", "ok_to_proceed", "publication_in_progress",
                   "invoice_requested", "paid", "done"]


def order_completed() -> Column:
    """A prospect's order is completed once it is done and its link is live."""
    return (F.col("status") == "done") & F.col("live_link").isNotNull()


def low_balance_users(accounts: DataFrame, subs: DataFrame, below: float = 100) -> DataFrame:
    """Accounts under a balance, one row per subscription (kept when they have none)."""
    a = accounts.filter(F.col("balance").isNotNull() & (F.col("balance") < below)) \
        .select("id", "email", "balance")
    s = subs.select(F.col("user_id").alias("_uid"), F.col("id").alias("subscription_id"),
                    F.col("type").alias("plan"), "stripe_status")
    return a.join(s, a.id == s._uid, "left").select("id", "email", "balance", "subscription_id",
                                                   "plan", "stripe_status")


def paid_users(accounts: DataFrame, subs: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct e-mails with a completed or paid marketplace order, or an active
    subscription, with which of the two applies."""
    buyers = (orders.filter((F.col("status") == "completed")
                            | F.col("payment_status").isin("paid", "published"))
              .select(F.col("buyer_email").alias("email")).filter(F.col("email").isNotNull())
              .distinct().withColumn("paid_order", F.lit(True)))
    subscribers = (account_statuses(accounts, subs).filter(F.col("stripe_status") == "active")
                   .select("email").distinct().withColumn("active_subscription", F.lit(True)))
    both = buyers.join(subscribers, "email", "full_outer")
    return both.select("email", F.coalesce("paid_order", F.lit(False)).alias("paid_order"),
                       F.coalesce("active_subscription", F.lit(False)).alias("active_subscription"))


def _prospect_counts(projects: DataFrame, prospects: DataFrame) -> DataFrame:
    """Per project id: prospects and done prospects; orphans (no such project) dropped."""
    counts = prospects.groupBy(F.col("project_id").alias("id")).agg(
        F.count(F.lit(1)).alias("prospects"), F.count_if(F.col("status") == "done").alias("done"))
    return counts.join(projects.select("id"), "id", "left_semi")


def projects_overview(projects: DataFrame, prospects: DataFrame) -> DataFrame:
    """Distinct projects, owners, prospects and completed project orders; children pointing
    at no project do not count."""
    kept = prospects.join(projects.select(F.col("id").alias("project_id")), "project_id", "left_semi")
    p = projects.agg(F.countDistinct("id").alias("projects"), F.countDistinct("user_id").alias("owners"))
    c = kept.agg(F.countDistinct("id").alias("prospects"),
                 F.countDistinct(F.when(order_completed(), F.col("id"))).alias("completed_orders"))
    return p.crossJoin(c)  # two one-row tables


def prospect_funnel(prospects: DataFrame) -> DataFrame:
    """Prospects per status as stored, with the share of all prospects, largest first."""
    counts = prospects.groupBy("status").agg(F.count(F.lit(1)).alias("prospects"))
    total = prospects.agg(F.count(F.lit(1)).alias("n"))
    return (counts.crossJoin(F.broadcast(total))  # one row
            .select("status", "prospects", pct_one_decimal("prospects", "n").alias("pct"))
            .orderBy(F.col("prospects").desc(), F.col("status").asc_nulls_first()))


def project_prospect_counts(projects: DataFrame, prospects: DataFrame, k: int = 10) -> DataFrame:
    """Top projects by prospects, with how many are done; empty projects count 0."""
    counts = _prospect_counts(projects, prospects)
    p = projects.select("id", "name").join(counts, "id", "left").select(
        F.col("id").alias("project_id"), "name",
        F.coalesce("prospects", F.lit(0)).cast("long").alias("prospects"),
        F.coalesce("done", F.lit(0)).cast("long").alias("done"))
    return top_k(p, k, [F.col("prospects").desc(), F.col("project_id").asc()])


def top_project_owners(accounts: DataFrame, projects: DataFrame, prospects: DataFrame,
                       subs: DataFrame, k: int = 10) -> DataFrame:
    """Per account: projects, prospects, done prospects and completed orders (done
    prospects with a live link), with the account's active plan; ranked by prospects."""
    child = prospects.groupBy(F.col("project_id").alias("id")).agg(
        F.count(F.lit(1)).alias("prospects"), F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(order_completed()).alias("completed_orders"))
    per_project = projects.select("id", "user_id").join(child, "id", "left")
    per_user = per_project.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("prospects"), F.lit(0)).cast("long").alias("prospects"),
        F.coalesce(F.sum("done"), F.lit(0)).cast("long").alias("done"),
        F.coalesce(F.sum("completed_orders"), F.lit(0)).cast("long").alias("completed_orders"))
    plans = (subs.filter(F.col("stripe_status") == "active").groupBy("user_id")
             .agg(F.min("type").alias("plan")))
    users = accounts.select(F.col("id").alias("user_id"), "email")
    out = per_user.join(users, "user_id").join(plans, "user_id", "left")
    return top_k(out.select("user_id", "email", "plan", "projects", "prospects", "done", "completed_orders"),
                 k, [F.col("prospects").desc(), F.col("user_id").asc()])


def empty_projects(accounts: DataFrame, projects: DataFrame, prospects: DataFrame) -> DataFrame:
    """Projects with no prospects, with the owner's e-mail, newest first."""
    empty = projects.join(prospects.select(F.col("project_id").alias("id")), "id", "left_anti")
    owners = accounts.select(F.col("id").alias("user_id"), "email")
    return (empty.join(owners, "user_id")
            .select(F.col("id").alias("project_id"), "email", "name",
                    F.to_date("created_at").alias("created_date"), "created_at")
            .orderBy(F.col("created_at").desc()).drop("created_at"))


# --- the same reports as DuckDB statements, compared with the plans by the tests ---

LOW_BALANCE_USERS_SQL = """
SELECT a.id, a.email, a.balance, s.id AS subscription_id, s.type AS plan, s.stripe_status
FROM accounts a LEFT JOIN subscriptions s ON s.user_id = a.id
WHERE a.balance IS NOT NULL AND a.balance < 100
"""

PROSPECT_FUNNEL_SQL = """
SELECT status, count(*) AS prospects,
       (((2000 * count(*) + (SELECT count(*) FROM prospects)) // (2 * (SELECT count(*) FROM prospects)))::DOUBLE / 10)
         AS pct
FROM prospects GROUP BY status
"""

PROJECT_PROSPECT_COUNTS_SQL = """
WITH c AS (SELECT project_id, count(*) AS prospects, count(*) FILTER (WHERE status = 'done') AS done
           FROM prospects GROUP BY project_id),
p AS (SELECT p.id AS project_id, p.name, coalesce(c.prospects, 0) AS prospects, coalesce(c.done, 0) AS done
      FROM projects p LEFT JOIN c ON c.project_id = p.id)
SELECT CAST(row_number() OVER (ORDER BY prospects DESC, project_id) AS INTEGER) AS rank,
       project_id, name, prospects, done
FROM p ORDER BY prospects DESC, project_id LIMIT 10
"""

EMPTY_PROJECTS_SQL = """
SELECT p.id AS project_id, a.email, p.name, CAST(p.created_at AS DATE) AS created_date
FROM projects p JOIN accounts a ON a.id = p.user_id
WHERE NOT EXISTS (SELECT 1 FROM prospects x WHERE x.project_id = p.id)
ORDER BY p.created_at DESC
"""

PROJECTS_OVERVIEW_SQL = """
SELECT (SELECT count(DISTINCT id) FROM projects) AS projects,
       (SELECT count(DISTINCT user_id) FROM projects) AS owners,
       (SELECT count(DISTINCT x.id) FROM prospects x WHERE x.project_id IN (SELECT id FROM projects)) AS prospects,
       (SELECT count(DISTINCT x.id) FROM prospects x
         WHERE x.status = 'done' AND x.live_link IS NOT NULL AND x.project_id IN (SELECT id FROM projects)) AS completed_orders
"""
