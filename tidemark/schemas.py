"""Declared schemas of the landed tables (Spark DDL), and of the warehouse tables we write."""

from __future__ import annotations

from pyspark.sql.types import StructType

REQUEST_LOG = (
    "id string, user_id string, email string, subscription_type string, method string, "
    "url string, user_agent string, ip_address string, request_body string, "
    "query_params string, response_status int, response_time_ms int, "
    "timestamp timestamp, date date")

DETAIL_OPENS = (
    "id string, user_id string, email string, domain string, type string, "
    "timestamp timestamp, date date")

ACCOUNTS = (
    "id string, email string, role int, status int, company_id string, customer_id string, "
    "is_publisher boolean, balance double, created_at timestamp, updated_at timestamp")

SUBSCRIPTIONS = (
    "id string, subscription_id string, user_id string, company_id string, type string, "
    "amount int, currency string, interval string, stripe_status string, price_id string, "
    "cancel_at_period_end boolean, start_date bigint, current_period_start bigint, "
    "current_period_end bigint, canceled_at bigint, ended_at bigint, "
    "created_at timestamp, updated_at timestamp")

MARKET_ORDERS = (
    "id string, order_id bigint, user_id string, company_id string, domain string, "
    "price double, status string, payment_status string, buyer_email string, "
    "seller_email string, stripe_payment_id string, doc_url string, "
    "created_at timestamp, updated_at timestamp")

FULFIL_TASKS = (
    "id string, name string, text_content string, url string, "
    "status struct<status: string, type: string>, "
    "creator struct<id: bigint, username: string, email: string>, "
    "assignees array<struct<username: string, email: string>>, "
    "attachments array<struct<id: string, title: string, extension: string, mimetype: string, "
    "size: bigint, url: string, date: bigint>>, "
    "comments array<struct<id: string, comment_text: string, "
    "user: struct<id: bigint, username: string, email: string>, date: bigint>>, "
    "date_created bigint, date_updated bigint, date_done bigint, fetched_at timestamp")

PROJECTS = (
    "id string, user_id string, company_id string, name string, domain string, "
    "created_at timestamp, updated_at timestamp")

PROSPECTS = (
    "id string, project_id string, user_id string, company_id string, domain string, "
    "status string, live_link string, order_price double, placed_via string, "
    "created_at timestamp, updated_at timestamp")

WEB_EVENTS = (
    "event_date string, event_timestamp bigint, event_name string, user_pseudo_id string, "
    "traffic_source struct<name: string, medium: string, source: string>, "
    "event_params array<struct<key: string, value: struct<string_value: string, "
    "int_value: bigint, double_value: double>>>, "
    "device struct<category: string, operating_system: string, browser: string>, "
    "geo struct<country: string, city: string>")

SEARCH_STATS = (
    "data_date date, site_url string, url string, query string, is_anonymized_query boolean, "
    "country string, search_type string, device string, impressions bigint, clicks bigint, "
    "sum_position double")

BEHAVIOUR_SNAPSHOTS = "snapshot_time timestamp, num_days int, payload string"

MEETINGS = (
    "recording_id bigint, title string, meeting_title string, created_at string, url string, "
    "recorded_by struct<name: string, email: string, team: string>, "
    "calendar_invitees array<struct<name: string, email: string, email_domain: string, "
    "is_external: boolean>>, "
    "transcript array<struct<speaker: struct<display_name: string, "
    "matched_calendar_invitee_email: string>, text: string, timestamp: string>>")

LANDED = {
    "request_log": REQUEST_LOG,
    "detail_opens": DETAIL_OPENS,
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "market_orders": MARKET_ORDERS,
    "fulfil_tasks": FULFIL_TASKS,
    "projects": PROJECTS,
    "prospects": PROSPECTS,
    "web_events": WEB_EVENTS,
    "search_stats": SEARCH_STATS,
    "behaviour_snapshots": BEHAVIOUR_SNAPSHOTS,
    "meetings": MEETINGS,
}

# Sync ledger of meeting recordings (one row per recording known to the index).
MEETING_LEDGER = (
    "recording_id bigint, synced_at timestamp, embedded boolean, file string, "
    "title string, date string")


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL string (parsed without a Spark session)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0].strip("`"))
            start = i + 1
    return names
