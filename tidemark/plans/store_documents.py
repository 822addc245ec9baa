"""Typed tables from the store's raw documents, and what they say about orders and payments.

A document is JSON text. It is parsed once as a variant, which also tells a value's kind, so a
number in place of a text is not taken for one. Documents that are no complete object are set aside.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import blank_to_null, try_cast
from tidemark.operators import loads
from tidemark.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)
TABLES = {"stripePayments": "payments", "companies": "companies", "userUnlocks": "user_unlocks", "projectCompletedOrders": "project_completed_orders"}
# The columns of each collection after its id.
FIELDS = {
    "stripePayments": ["payment_intent_id", "user_id", "company_id", "email", "amount", "currency", "method", "payment_status",
                       "stripe_status", "last4", "description", "receipt_url", "created_at", "updated_at"],
    "companies": ["name", "owner_id", "subscription_type", "created_at", "updated_at"],
    "userUnlocks": ["user_id", "company_id", "domain_id", "domain", "created_at"],
    "projectCompletedOrders": ["project_id", "user_id", "domain", "live_link", "placed_via", "created_at", "updated_at"],
}
COLUMNS = ["payment_intent_id", "user_id", "company_id", "email", "amount", "currency", "method", "payment_status", "stripe_status",
           "last4", "description", "receipt_url", "name", "owner_id", "subscription_type", "domain_id", "domain", "project_id",
           "live_link", "placed_via", "created_at", "updated_at"]
IDS = {"user_id", "company_id", "owner_id", "domain_id", "project_id"}
INSTANTS = {"created_at", "updated_at"}


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def field(document: Column, column: str) -> Column:
    """A document's value for a typed column, null if it is absent or of another kind."""
    first, *rest = column.split("_")
    value = F.try_variant_get(document, "$." + first + "".join(map(str.capitalize, rest)), "variant")
    if column == "amount":
        return F.when(_kind(value) == "BIGINT", F.try_variant_get(value, "$", "int")).alias(column)
    text = F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if column in INSTANTS:
        return try_cast(text, "timestamp").alias(column)
    return (blank_to_null(text) if column in IDS else text).alias(column)


def parsed_documents(raw: DataFrame) -> DataFrame:
    """``id, collection, body``, with ``body`` null for documents that are no complete object."""
    body = F.try_parse_json("document")
    rows = raw.filter(F.col("collection").isin(*TABLES)).select("id", "collection", body.alias("body"))
    return rows.withColumn("body", F.when(_kind(F.col("body")).startswith("OBJECT"), F.col("body")))


def store_documents(wh: Warehouse, raw: DataFrame, synced_at: dt.datetime) -> dict[str, int]:
    """Replace the four tables by what the documents say; returns how many of each collection are unreadable.

    Null or repeated ids refuse a collection, which keeps its table, and so does an empty one.
    Unreadable documents are kept as they are in ``unreadable_documents``."""
    parsed = parsed_documents(raw)
    for collection, table in TABLES.items():
        own = raw.filter(F.col("collection") == collection)
        loads.validate_key(own, "id")
        rows = parsed.filter((F.col("collection") == collection) & F.col("body").isNotNull())
        loads.full_refresh(wh, table, rows.select("id", *(field(F.col("body"), c) for c in FIELDS[collection])), synced_at=synced_at)
    unread = parsed.filter(F.col("body").isNull()).join(raw.select("id", "collection", "document"), ["id", "collection"])
    wh.publish("unreadable_documents", unread.select("id", "collection", "document", F.lit(synced_at).alias("synced_at")))
    counts = {r.collection: r["count"] for r in wh.read("unreadable_documents").groupBy("collection").count().collect()}
    for collection, table in TABLES.items():
        LOG.info("%s: %d unreadable documents set aside", table, counts.get(collection, 0))
    return counts


def loaded_documents(wh: Warehouse) -> DataFrame:
    """The four tables as one, each row with its ``table_name`` and null in the others' columns."""
    kinds = {"amount": "int"} | dict.fromkeys(INSTANTS, "timestamp")
    columns = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in COLUMNS)
    out = wh.spark.createDataFrame([], f"id string, table_name string, {columns}, synced_at timestamp")
    for table in TABLES.values():
        rows = wh.read(table)
        if rows is not None:
            out = out.unionByName(rows.withColumn("table_name", F.lit(table)), allowMissingColumns=True)
    return out


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """References whose paid orders and completed payments don't come to the same sum.

    An order refers to a payment by ``stripe_payment_id``; orders and payments without a
    reference are held against each other as one. Both sides are stacked and summed once, so a
    reference with many rows is added up where they lie."""
    money = "decimal(18,2)"
    none = F.lit(0).cast(money)
    due = orders.filter(F.col("payment_status").isin("paid", "published")).select(
        F.col("stripe_payment_id").alias("reference"), F.lit(1).alias("order"), F.lit(0).alias("payment"),
        F.coalesce(F.round("price", 2).cast(money), none).alias("due"), none.alias("got"))
    got = payments.filter(F.col("payment_status") == "completed").select(
        F.col("payment_intent_id").alias("reference"), F.lit(0).alias("order"), F.lit(1).alias("payment"),
        none.alias("due"), F.coalesce((F.col("amount").cast("decimal(16,0)") / 100).cast(money), none).alias("got"))
    sums = due.unionByName(got).groupBy("reference").agg(
        F.sum("order").alias("orders"), F.sum("payment").alias("payments"),
        F.sum("due").cast(money).alias("expected_usd"), F.sum("got").cast(money).alias("received_usd"))
    return (sums.filter(F.col("expected_usd") != F.col("received_usd"))
            .withColumn("difference_usd", (F.col("received_usd") - F.col("expected_usd")).cast(money)))
