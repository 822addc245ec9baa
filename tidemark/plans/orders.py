"""Marketplace orders against the fulfilment board.

``board`` is the current orders-board table (``tasks.sync_tasks``); orders join to tasks
on ``order_id = order_number``. Both are one row per order or task, so these are plain
equi-joins that Spark plans as sort-merge joins, or broadcast joins when AQE measures a
side under its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.tasks import BOARD_SQL_SELECT, CLASSIFIED_TASKS_CTE


def _tasks(board: DataFrame) -> DataFrame:
    return board.select("task_id", F.col("order_number"), F.col("status").alias("task_status"),
                        "amount_usd", "date_done", "assignee_names")


def unified_orders(orders: DataFrame, board: DataFrame) -> DataFrame:
    """One row per matched (order, task) pair, payment and fulfilment state side by side."""
    t = _tasks(board)
    o = orders.select("order_id", "domain", "price", "status", "payment_status", "buyer_email")
    j = o.join(t, o.order_id == t.order_number)
    return j.select("order_id", "domain", "price", "status", "payment_status", "buyer_email",
                    "task_id", "task_status", "amount_usd", "date_done")


def order_coverage(orders: DataFrame, board: DataFrame) -> DataFrame:
    """payment_only, fulfilment_only and both (matched pairs) in one full outer join."""
    o = orders.select("order_id", F.lit(1).alias("o"))
    t = board.select("order_number", F.lit(1).alias("t"))
    j = o.join(t, o.order_id == t.order_number, "full_outer")
    counts = j.agg(
        F.count_if(F.col("t").isNull()).alias("payment_only"),
        F.count_if(F.col("o").isNull()).alias("fulfilment_only"),
        F.count_if(F.col("o").isNotNull() & F.col("t").isNotNull()).alias("both"))
    return counts.unpivot([], ["payment_only", "fulfilment_only", "both"], "side", "records")


def unmatched_orders(orders: DataFrame, board: DataFrame) -> DataFrame:
    """Orders that never reached the board, by order and payment status."""
    t = board.select(F.col("order_number").alias("order_id")).filter(F.col("order_id").isNotNull())
    missing = orders.join(t, "order_id", "left_anti")
    return missing.groupBy("status", "payment_status").agg(F.count(F.lit(1)).alias("orders"))


def order_detail(orders: DataFrame, board: DataFrame, order_id: int) -> DataFrame:
    """One order with each of its tasks (or null task columns when it has none)."""
    o = orders.filter(F.col("order_id") == order_id).select(
        "order_id", "domain", "price", "status", "payment_status", "buyer_email", "created_at")
    t = _tasks(board).filter(F.col("order_number") == order_id)
    return o.join(t, o.order_id == t.order_number, "left").select(
        "order_id", "domain", "price", "status", "payment_status", "buyer_email", "created_at",
        "task_id", "task_status", "date_done", "assignee_names")


def buyer_orders(orders: DataFrame, board: DataFrame, email: str) -> DataFrame:
    """One buyer's orders with fulfilment status and done date, newest order first."""
    o = orders.filter(F.col("buyer_email") == email).select(
        "order_id", "domain", "price", "status", "payment_status")
    t = _tasks(board)
    return (o.join(t, o.order_id == t.order_number, "left")
            .select("order_id", "domain", "price", "status", "payment_status", "task_status",
                    F.to_date("date_done").alias("done_date"))
            .orderBy(F.col("order_id").desc()))


def orders_by_buyer(orders: DataFrame) -> DataFrame:
    """Per buyer: orders, submitted orders, and count and revenue of paid orders."""
    paid = F.col("payment_status").isin("paid", "published")
    return orders.groupBy("buyer_email").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce(F.col("status") != "created", F.lit(False))).alias("submitted"),
        F.count_if(paid).alias("paid_orders"),
        F.coalesce(F.sum(F.when(paid, F.coalesce(F.col("price"), F.lit(0.0)))), F.lit(0.0))
        .alias("paid_revenue"))


def buyer_spend(orders: DataFrame) -> DataFrame:
    """Orders and total price per buyer, without abandoned carts (status ``created``)."""
    kept = orders.filter(F.col("status").isNotNull() & (F.col("status") != "created"))
    return kept.groupBy("buyer_email").agg(F.count(F.lit(1)).alias("orders"),
                                           F.sum("price").alias("total_price"))


def best_offers(orders: DataFrame) -> DataFrame:
    """Per publisher domain: the lowest priced offer, its seller, and the offer count.

    Offers are the marketplace's priced listings (``market_orders`` rows with a price)."""
    offers = orders.filter(F.col("price").isNotNull())
    return offers.groupBy("domain").agg(
        F.min("price").alias("best_price"),
        F.min_by("seller_email", F.struct("price", "seller_email")).alias("seller_email"),
        F.count(F.lit(1)).alias("offers"))


# --- the same reports as DuckDB statements, compared with the plans by the tests ---

_BOARD = f"WITH {CLASSIFIED_TASKS_CTE},\nboard AS ({BOARD_SQL_SELECT})"

DEFAULT_ORDER_ID = None  # chosen per data set in the entry points

UNIFIED_ORDERS_SQL = f"""{_BOARD}
SELECT o.order_id, o.domain, o.price, o.status, o.payment_status, o.buyer_email,
       b.task_id, b.status AS task_status, b.amount_usd, b.date_done
FROM market_orders o JOIN board b ON o.order_id = b.order_number
"""

ORDER_COVERAGE_SQL = f"""{_BOARD}
SELECT 'payment_only' AS side, count(*) AS records FROM market_orders o
  WHERE NOT EXISTS (SELECT 1 FROM board b WHERE b.order_number = o.order_id)
UNION ALL
SELECT 'fulfilment_only', count(*) FROM board b
  WHERE b.order_number IS NULL OR NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = b.order_number)
UNION ALL
SELECT 'both', count(*) FROM market_orders o JOIN board b ON o.order_id = b.order_number
"""

UNMATCHED_ORDERS_SQL = f"""{_BOARD}
SELECT status, payment_status, count(*) AS orders FROM market_orders o
WHERE NOT EXISTS (SELECT 1 FROM board b WHERE b.order_number = o.order_id)
GROUP BY status, payment_status
"""

ORDERS_BY_BUYER_SQL = """
SELECT buyer_email, count(*) AS orders,
       count(*) FILTER (WHERE status <> 'created') AS submitted,
       count(*) FILTER (WHERE payment_status IN ('paid', 'published')) AS paid_orders,
       coalesce(sum(CASE WHEN payment_status IN ('paid', 'published') THEN coalesce(price, 0) END), 0)::DOUBLE
         AS paid_revenue
FROM market_orders GROUP BY buyer_email
"""

BUYER_SPEND_SQL = """
SELECT buyer_email, count(*) AS orders, sum(price) AS total_price
FROM market_orders WHERE status IS NOT NULL AND status <> 'created' GROUP BY buyer_email
"""


def order_detail_sql(order_id: int) -> str:
    return f"""{_BOARD}
SELECT o.order_id, o.domain, o.price, o.status, o.payment_status, o.buyer_email, o.created_at,
       b.task_id, b.status AS task_status, b.date_done, b.assignee_names
FROM market_orders o LEFT JOIN board b ON b.order_number = o.order_id
WHERE o.order_id = {int(order_id)}
"""


def buyer_orders_sql(email: str) -> str:
    quoted = email.replace("'", "''")
    return f"""{_BOARD}
SELECT o.order_id, o.domain, o.price, o.status, o.payment_status, b.status AS task_status,
       CAST(b.date_done AS DATE) AS done_date
FROM market_orders o LEFT JOIN board b ON b.order_number = o.order_id
WHERE o.buyer_email = '{quoted}'
ORDER BY o.order_id DESC
"""

ORDER_DETAIL_SQL = f"""{_BOARD}
SELECT o.order_id, o.domain, o.price, o.status, o.payment_status, o.buyer_email, o.created_at,
       b.task_id, b.status AS task_status, b.date_done, b.assignee_names
FROM market_orders o LEFT JOIN board b ON b.order_number = o.order_id
WHERE o.order_id = (SELECT min(o2.order_id) FROM market_orders o2 JOIN board b2 ON b2.order_number = o2.order_id)
"""

BUYER_ORDERS_SQL = f"""{_BOARD}
SELECT o.order_id, o.domain, o.price, o.status, o.payment_status, b.status AS task_status,
       CAST(b.date_done AS DATE) AS done_date
FROM market_orders o LEFT JOIN board b ON b.order_number = o.order_id
WHERE o.buyer_email = (SELECT o2.buyer_email FROM market_orders o2 JOIN board b2 ON b2.order_number = o2.order_id
                       WHERE o2.buyer_email IS NOT NULL ORDER BY o2.order_id DESC LIMIT 1)
ORDER BY o.order_id DESC
"""
