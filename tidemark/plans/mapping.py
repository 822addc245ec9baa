"""Typed warehouse tables from raw source documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.defaults import SYNCED_AT
from tidemark.functions.columns import blank_to_null
from tidemark.plans.billing import epoch_instant

SUBSCRIPTION_IDS = ["id", "subscription_id", "user_id", "company_id", "price_id"]
SUBSCRIPTION_EPOCHS = ["start_date", "current_period_start", "current_period_end", "canceled_at", "ended_at"]
SUBSCRIPTION_COLUMNS = ["id", "subscription_id", "user_id", "company_id", "type", "amount", "currency",
                        "interval", "stripe_status", "price_id", "cancel_at_period_end", *SUBSCRIPTION_EPOCHS,
                        "created_at", "updated_at"]


def map_subscriptions(subs: DataFrame, synced_at: dt.datetime = SYNCED_AT) -> DataFrame:
    """Epoch seconds to UTC timestamps (0 or null is unset), empty ids to null."""
    cols = []
    for c in SUBSCRIPTION_COLUMNS:
        if c in SUBSCRIPTION_IDS:
            cols.append(blank_to_null(c).alias(c))
        elif c in SUBSCRIPTION_EPOCHS:
            cols.append(epoch_instant(c).alias(c))
        else:
            cols.append(F.col(c))
    return subs.select(*cols, F.lit(synced_at).cast("timestamp").alias("synced_at"))


# Older document mapping: (source field, column, type) and the defaults an absent field
# takes (an explicit null stays null).
ACCOUNT_SPEC = [("_id", "id", "string"), ("email", "email", "string"), ("role", "role", "int"),
                ("status", "status", "int"), ("company_id", "company_id", "string"),
                ("customer_id", "customer_id", "string"), ("is_publisher", "is_publisher", "boolean"),
                ("balance", "balance", "double"), ("created_at", "created_at", "timestamp"),
                ("updated_at", "updated_at", "timestamp")]
ACCOUNT_DEFAULTS = {"is_publisher": False, "balance": 0.0}

SUBSCRIPTION_SPEC = [("_id", "id", "string"), ("user_id", "user_id", "string"), ("type", "type", "string"),
                     ("amount", "amount", "int"), ("currency", "currency", "string"),
                     ("stripe_status", "stripe_status", "string"), ("cancel_at_period_end", "cancel_at_period_end", "boolean")]
SUBSCRIPTION_DEFAULTS = {"amount": 0, "currency": "usd", "cancel_at_period_end": False}

ORDER_SPEC = [("_id", "id", "string"), ("order_id", "order_id", "bigint"), ("domain", "domain", "string"),
              ("price", "price", "double"), ("status", "status", "string"),
              ("payment_status", "payment_status", "string"), ("buyer_email", "buyer_email", "string")]
ORDER_DEFAULTS = {"price": 0.0}
