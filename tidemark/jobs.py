"""Report entry points: each takes ``(spark, root)``, reads the landed tables under
``root`` and returns the report as a DataFrame, with the default parameters of the report
and ``as_of`` set to :data:`tidemark.defaults.REPORT_AS_OF`.

Entry points that store tables (loads, indexes, exports) write below the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tidemark.defaults import REPORT_AS_OF, SYNCED_AT
from tidemark.defaults import days_before
from tidemark.plans import (activity, behaviour, billing, engagement, filters, orders, projects, searchstats,
                             mapping, marketplace, meeting_pages, publishers, store_documents, tasks, transcript_index,
                             transcripts, usage, web)
from tidemark.plans import full_sync as sync
from tidemark import schemas
from tidemark.operators import loads
from tidemark.session import ensure_utc, workspace
from tidemark.sources import documents, files, inventory
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse


LOG = logging.getLogger(__name__)

# The stored traffic reports cover the 30 days before the report date.
TRAFFIC_RANGE = (days_before(REPORT_AS_OF, 30), days_before(REPORT_AS_OF, 1))


# Report ranges loaded into the search range store, in load order.
SEARCH_RANGES = [(days_before(REPORT_AS_OF, 60), days_before(REPORT_AS_OF, 31)),
                 (days_before(REPORT_AS_OF, 45), days_before(REPORT_AS_OF, 16)),
                 (days_before(REPORT_AS_OF, 60), days_before(REPORT_AS_OF, 31))]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


# --- product usage -------------------------------------------------------------------

def user_segments(spark, root):
    return usage.user_segments(_t(spark, root, "request_log"), REPORT_AS_OF)


def feature_usage(spark, root):
    return usage.feature_usage(_t(spark, root, "request_log"), usage.FEATURE_USAGE_PATTERN, REPORT_AS_OF)


def search_actions(spark, root):
    return usage.search_actions(_t(spark, root, "request_log"), REPORT_AS_OF)


def unlock_actions(spark, root):
    return usage.unlock_actions(_t(spark, root, "request_log"), REPORT_AS_OF)


def export_formats(spark, root):
    return usage.export_formats(_t(spark, root, "request_log"), REPORT_AS_OF)


def backlink_actions(spark, root):
    return usage.backlink_actions(_t(spark, root, "request_log"), REPORT_AS_OF)


def exports_by_source(spark, root):
    return usage.exports_by_source(_t(spark, root, "request_log"), REPORT_AS_OF)


def project_actions(spark, root):
    return usage.project_actions(_t(spark, root, "request_log"), REPORT_AS_OF)


def top_urls(spark, root):
    return usage.top_urls(_t(spark, root, "request_log"))


def request_batch_sizes(spark, root):
    return usage.request_batch_sizes(_t(spark, root, "request_log"))


def limit_impact(spark, root):
    return usage.limit_impact(_t(spark, root, "request_log"), REPORT_AS_OF)


def export_attribution(spark, root):
    return usage.export_attribution(_t(spark, root, "request_log"))


def daily_cap_hits(spark, root):
    return usage.daily_cap_hits(_t(spark, root, "request_log"))


def usage_with_subscription(spark, root):
    return usage.usage_with_subscription(
        _t(spark, root, "request_log"), _t(spark, root, "accounts"), _t(spark, root, "subscriptions"))


def top_project_users(spark, root):
    return usage.top_project_users(
        _t(spark, root, "request_log"), _t(spark, root, "accounts"), _t(spark, root, "subscriptions"),
        REPORT_AS_OF)


def detail_view_usage(spark, root):
    return usage.detail_view_usage(_t(spark, root, "detail_opens"))


def url_prefix_lookup(spark, root):
    return usage.url_prefix_lookup(_t(spark, root, "request_log"), usage.URL_PREFIX)


# --- marketplace filters ---------------------------------------------------------------

def filter_usage(spark, root):
    return filters.filter_usage(_t(spark, root, "request_log"), REPORT_AS_OF)


def parameter_share(spark, root):
    return filters.parameter_share(_t(spark, root, "request_log"), filters.SHARE_PARAM, REPORT_AS_OF)


def parameter_counts(spark, root):
    return filters.parameter_counts(_t(spark, root, "request_log"), REPORT_AS_OF)


def parameters_by_tier(spark, root):
    return filters.parameters_by_tier(_t(spark, root, "request_log"), REPORT_AS_OF)


def filter_adoption_scores(spark, root):
    return filters.filter_adoption_scores(_t(spark, root, "request_log"), REPORT_AS_OF)


# --- fulfilment board and orders --------------------------------------------------------

def _board(spark, root):
    return tasks.sync_tasks(_t(spark, root, "fulfil_tasks"), SYNCED_AT)


def parse_order_titles(spark, root):
    return tasks.parse_order_titles(_t(spark, root, "fulfil_tasks"))


def _stored(spark, name: str, rows, keys: list[str]):
    """Upsert rows into a stored table, stamped with the time of the run, and return them as stored."""
    return loads.store_upsert(Warehouse(spark, workspace(spark, name)), name, rows, keys, SYNCED_AT).select(*rows.columns)


def _stored_tasks(spark, root, table: str):
    """Apply all landed fetches to an empty warehouse and return one of its tables."""
    wh = Warehouse(spark, workspace(spark, "tasks"))
    tasks.store_tasks(wh, _t(spark, root, "fulfil_tasks"), SYNCED_AT)
    return wh.read(table)


def sync_tasks(spark, root):
    return _stored_tasks(spark, root, "orders_board")


def task_change_counts(spark, root):
    return tasks.task_change_counts(_t(spark, root, "fulfil_tasks"))


def task_comments(spark, root):
    return _stored(spark, "task_comments", tasks.task_comments(_t(spark, root, "fulfil_tasks")), ["comment_id"])


def task_attachments(spark, root):
    return _stored(spark, "task_attachments", tasks.task_attachments(_t(spark, root, "fulfil_tasks")), ["attachment_id"])


def fulfilment_funnel(spark, root):
    return tasks.fulfilment_funnel(_board(spark, root))


def unified_orders(spark, root):
    return orders.unified_orders(_t(spark, root, "market_orders"), _board(spark, root))


def order_coverage(spark, root):
    return orders.order_coverage(_t(spark, root, "market_orders"), _board(spark, root))


def unmatched_orders(spark, root):
    return orders.unmatched_orders(_t(spark, root, "market_orders"), _board(spark, root))


def sample_order_id(spark, root) -> int | None:
    """The smallest order number that reached the board (a scalar for the detail view)."""
    o, b = _t(spark, root, "market_orders"), _board(spark, root)
    row = o.join(b, o.order_id == b.order_number).agg(F.min("order_id").alias("m")).first()
    return row.m


def sample_buyer(spark, root) -> str | None:
    """The buyer of the newest order that reached the board."""
    o, b = _t(spark, root, "market_orders"), _board(spark, root)
    row = (o.join(b, o.order_id == b.order_number).filter(F.col("buyer_email").isNotNull())
           .orderBy(F.col("order_id").desc()).select("buyer_email").first())
    return row.buyer_email if row else None


def order_detail(spark, root):
    return orders.order_detail(_t(spark, root, "market_orders"), _board(spark, root),
                               sample_order_id(spark, root) or 0)


def buyer_orders(spark, root):
    return orders.buyer_orders(_t(spark, root, "market_orders"), _board(spark, root),
                               sample_buyer(spark, root) or "")


def orders_by_buyer(spark, root):
    return orders.orders_by_buyer(_t(spark, root, "market_orders"))


def buyer_spend(spark, root):
    return orders.buyer_spend(_t(spark, root, "market_orders"))


def best_offers(spark, root):
    return orders.best_offers(_t(spark, root, "market_orders"))


# --- subscriptions, accounts and projects ------------------------------------------------

def mrr(spark, root):
    return billing.mrr(_t(spark, root, "subscriptions"))


def user_base(spark, root):
    return billing.user_base(_t(spark, root, "accounts"), _t(spark, root, "request_log"), REPORT_AS_OF)


def weekly_active_users(spark, root):
    return billing.weekly_active_users(_t(spark, root, "request_log"))


def rolling_active_users(spark, root):
    """Active users of every day and of the weeks and months ending with it, from the stored users of each day."""
    path, log = workspace(spark, "daily-users"), _t(spark, root, "request_log")
    activity.store_daily_users(path, log)
    return activity.rolling_active_users(spark.read.schema("email string, date date").parquet(path))


def retention_cohorts(spark, root):
    return activity.retention_cohorts(_t(spark, root, "accounts"), _t(spark, root, "request_log"))


def monthly_churn(spark, root):
    return billing.monthly_churn(_t(spark, root, "subscriptions"), REPORT_AS_OF)


def lifetime_value(spark, root):
    return billing.lifetime_value(_t(spark, root, "subscriptions"))


def churn_timing(spark, root):
    return billing.churn_timing(_t(spark, root, "subscriptions"))


def active_tenure(spark, root):
    return billing.active_tenure(_t(spark, root, "subscriptions"), REPORT_AS_OF)


def net_subscriber_change(spark, root):
    return billing.net_subscriber_change(_t(spark, root, "subscriptions"))


def subscription_history(spark, root):
    return billing.subscription_history(_t(spark, root, "subscriptions"))


def low_balance_users(spark, root):
    return projects.low_balance_users(_t(spark, root, "accounts"), _t(spark, root, "subscriptions"))


def paid_users(spark, root):
    return projects.paid_users(_t(spark, root, "accounts"), _t(spark, root, "subscriptions"),
                               _t(spark, root, "market_orders"))


def projects_overview(spark, root):
    return projects.projects_overview(_t(spark, root, "projects"), _t(spark, root, "prospects"))


def prospect_funnel(spark, root):
    return projects.prospect_funnel(_t(spark, root, "prospects"))


def project_prospect_counts(spark, root):
    return projects.project_prospect_counts(_t(spark, root, "projects"), _t(spark, root, "prospects"))


def top_project_owners(spark, root):
    return projects.top_project_owners(_t(spark, root, "accounts"), _t(spark, root, "projects"),
                                       _t(spark, root, "prospects"), _t(spark, root, "subscriptions"))


def empty_projects(spark, root):
    return projects.empty_projects(_t(spark, root, "accounts"), _t(spark, root, "projects"),
                                   _t(spark, root, "prospects"))


# --- feature engagement --------------------------------------------------------------------

def feature_matrix(spark, root):
    return engagement.feature_matrix(_t(spark, root, "request_log"), REPORT_AS_OF)


def conversion_by_feature(spark, root):
    return engagement.conversion_by_feature(_t(spark, root, "request_log"), _t(spark, root, "accounts"), _t(spark, root, "subscriptions"))


def batch_size_profile(spark, root):
    return engagement.batch_size_profile(_t(spark, root, "request_log"), REPORT_AS_OF)


def daily_volume_histogram(spark, root):
    return engagement.daily_volume_histogram(_t(spark, root, "request_log"), REPORT_AS_OF)


def active_days_histogram(spark, root):
    return engagement.active_days_histogram(_t(spark, root, "request_log"), engagement.ACTIVE_DAYS_PATTERN,
                                            REPORT_AS_OF)


def cap_pressure(spark, root):
    return engagement.cap_pressure(_t(spark, root, "request_log"), engagement.CAP_PATTERN, engagement.CAP,
                                   REPORT_AS_OF)


def view_to_unlock_ratio(spark, root):
    return engagement.view_to_unlock_ratio(_t(spark, root, "detail_opens"), _t(spark, root, "request_log"))


def power_users(spark, root):
    return engagement.power_users(_t(spark, root, "request_log"), REPORT_AS_OF)


def credit_budget(spark, root):
    return engagement.credit_budget(_t(spark, root, "accounts"), _t(spark, root, "request_log"), REPORT_AS_OF)


# --- behaviour snapshots -------------------------------------------------------------------

def _appended(spark, name: str, rows, partition_by=()):
    """Append snapshot rows to a stored table and return the table."""
    path = workspace(spark, name)
    if not loads.append_snapshot(path, rows, partition_by=partition_by):
        return rows
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def pivot_behaviour_metrics(spark, root):
    return _appended(spark, "snapshots", behaviour.pivot_behaviour_metrics(_t(spark, root, "behaviour_snapshots")))


def behaviour_breakdowns(spark, root):
    """The device, country, browser, system and page tables, each a folder ``breakdown=...`` of its own."""
    return _appended(spark, "breakdowns", behaviour.behaviour_breakdowns(_t(spark, root, "behaviour_snapshots")), ["breakdown"])


def latest_snapshot(spark, root):
    return behaviour.latest_snapshot(pivot_behaviour_metrics(spark, root))


def snapshot_trend(spark, root):
    return behaviour.snapshot_trend(pivot_behaviour_metrics(spark, root))


def top_behaviour_countries(spark, root):
    return behaviour.top_behaviour_countries(behaviour_breakdowns(spark, root))


def top_behaviour_pages(spark, root):
    return behaviour.top_behaviour_pages(behaviour_breakdowns(spark, root))


# --- web traffic and search ------------------------------------------------------------------

def daily_event_rollup(spark, root):
    return web.daily_event_rollup(_t(spark, root, "web_events"), REPORT_AS_OF)


def events_with_param(spark, root):
    return web.events_with_param(_t(spark, root, "web_events"), *web.SIGNUP_PARAM)


def traffic_daily(spark, root):
    return _stored(spark, "traffic_daily", web.traffic_daily(_t(spark, root, "web_events"), REPORT_AS_OF), ["date"])


def _stored_range(spark, name: str, report):
    """Store a report under its date range, in place of an earlier one for the same range."""
    path = workspace(spark, name)
    if not loads.replace_range(path, report, *TRAFFIC_RANGE):
        return report
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def traffic_by_source(spark, root):
    return _stored_range(spark, "traffic-sources", web.traffic_by_source(_t(spark, root, "web_events"), *TRAFFIC_RANGE))


def traffic_by_location_and_device(spark, root):
    report = web.traffic_by_location_and_device(_t(spark, root, "web_events"), *TRAFFIC_RANGE)
    return _stored_range(spark, "traffic-locations", report)


def traffic_by_place(spark, root):
    """The stored range's traffic by country, city and device category."""
    events = _t(spark, root, "web_events")
    by = [web.traffic_by_place(events, *TRAFFIC_RANGE, dimension) for dimension in ("geo.country", "geo.city", "device.category")]
    return by[0].unionByName(by[1]).unionByName(by[2])


def traffic_pages(spark, root):
    return web.traffic_pages(_t(spark, root, "web_events"), *TRAFFIC_RANGE)


def signup_paths(spark, root):
    return web.signup_paths(_t(spark, root, "web_events"))


def signup_journeys(spark, root):
    return web.signup_journeys(_t(spark, root, "web_events"))


def search_daily(spark, root):
    return _stored(spark, "search_daily", searchstats.search_daily(_t(spark, root, "search_stats"), REPORT_AS_OF), ["date"])


def search_report(spark, root):
    return searchstats.search_report(_t(spark, root, "search_stats"), "query", *searchstats.REPORT_RANGE)


# --- meeting transcripts -------------------------------------------------------------------

def _meetings(spark, root):
    return _t(spark, root, "meetings")


def load_meeting_pages(spark, root):
    """Recordings of the landed listings; listings that broke off are left out and logged."""
    pages = _t(spark, root, "meeting_pages")
    good = meeting_pages.good_pages(pages)
    path = workspace(spark, "page-places")
    meeting_pages.page_places(pages, good).write.mode("overwrite").parquet(path)
    places = spark.read.parquet(path)
    broken = meeting_pages.broken_crawls(places).agg(F.count(F.lit(1)).alias("n"), F.max("crawl_id").alias("last")).first()
    if broken.n:
        LOG.warning("%d meeting listings broke off, the latest is %s; all are in %s at place -1", broken.n, broken.last, path)
    return meeting_pages.recordings(good, places)


def ingest_new_meetings(spark, root):
    """The stored ledger of recordings; each new one also gets its transcript document."""
    meetings = _meetings(spark, root)
    ledger = _stored(spark, "meeting_ledger", transcripts.ingest_new_meetings(meetings, None, SYNCED_AT), ["recording_id"])
    path = workspace(spark, "transcript-documents")
    transcripts.render_transcripts(meetings).join(ledger.select("recording_id"), "recording_id", "left_semi").write.parquet(path)
    counts = transcripts.ingest_counts(meetings).first()
    LOG.info("%d recordings listed, %d new, %d known, %d without a transcript yet; documents are in %s",
             counts.total, counts.new, counts.skipped, counts.errors, path)
    return ledger


def filter_meetings(spark, root):
    return transcripts.filter_meetings(_meetings(spark, root), audience="external")


def render_transcripts(spark, root):
    return transcripts.render_transcripts(_meetings(spark, root))


def chunk_transcripts(spark, root):
    return transcripts.chunk_transcripts(render_transcripts(spark, root))


def embed_chunks(spark, root):
    return transcript_index.embed_chunks(chunk_transcripts(spark, root))


def _indexed(spark, root) -> Warehouse:
    wh = Warehouse(spark, workspace(spark, "transcript-index"))
    transcript_index.update_index(wh, _meetings(spark, root), SYNCED_AT)
    return wh


def update_transcript_index(spark, root):
    """The stored chunks with their vectors."""
    return transcript_index.read_index(_indexed(spark, root))


def index_status(spark, root):
    wh = _indexed(spark, root)
    ledger = wh.read("meeting_ledger")
    ledger = transcripts.empty_ledger(spark) if ledger is None else ledger
    return transcripts.index_status(ledger, transcript_index.read_index(wh))


def _hits(spark, root):
    questions = transcripts.questions_from_titles(_meetings(spark, root))
    return questions, transcript_index.search(update_transcript_index(spark, root), questions)


def search_transcripts(spark, root):
    """The chunks most like each recording's title."""
    return _hits(spark, root)[1]


def build_context(spark, root):
    questions, hits = _hits(spark, root)
    return transcripts.build_context(questions, hits)


# --- loads, sources and exports ----------------------------------------------------------

def load_store_documents(spark, root):
    """The store's payments, companies, unlocks and completed project orders, each in a table of its own."""
    wh = Warehouse(spark, workspace(spark, "documents"))
    store_documents.store_documents(wh, _t(spark, root, "raw_documents"), SYNCED_AT)
    return store_documents.loaded_documents(wh)


def reconcile_payments(spark, root):
    payments = load_store_documents(spark, root).filter(F.col("table_name") == "payments")
    return store_documents.reconcile_payments(_t(spark, root, "market_orders"), payments)


def full_sync(spark, root):
    """Rows of every warehouse table after one run over all landed tables, from an empty warehouse."""
    wh = Warehouse(spark, workspace(spark, "warehouse"))
    return sync.full_sync(wh, lambda name: _t(spark, root, name), REPORT_AS_OF, SYNCED_AT)


def refresh_accounts(spark, root):
    wh = Warehouse(spark, workspace(spark, "accounts"))
    return loads.full_refresh(wh, "accounts", _t(spark, root, "accounts"), key="id", synced_at=SYNCED_AT)


def map_subscriptions(spark, root):
    wh = Warehouse(spark, workspace(spark, "subscriptions"))
    mapped = mapping.map_subscriptions(_t(spark, root, "subscriptions"), SYNCED_AT)
    return loads.full_refresh(wh, "subscriptions", mapped, key="id")


def map_documents_with_defaults(spark, root):
    """Accounts, subscriptions and orders as a document store holds them (unset fields
    absent), mapped with the older defaults; ``collection`` says which a row is from."""
    mapped = [documents.map_documents(documents.table_as_documents(_t(spark, root, name)), spec, defaults=defaults, synced_at=SYNCED_AT)
              .withColumn("status", F.col("status").cast("string") if "status" in [t for _, t, _ in spec] else F.lit(None).cast("string"))
              .withColumn("collection", F.lit(name))
              for name, spec, defaults in (("accounts", mapping.ACCOUNT_SPEC, mapping.ACCOUNT_DEFAULTS),
                                           ("subscriptions", mapping.SUBSCRIPTION_SPEC, mapping.SUBSCRIPTION_DEFAULTS),
                                           ("market_orders", mapping.ORDER_SPEC, mapping.ORDER_DEFAULTS))]
    return mapped[0].unionByName(mapped[1], allowMissingColumns=True).unionByName(mapped[2], allowMissingColumns=True)


def table_inventory(spark, root):
    return inventory.table_inventory({name: _t(spark, root, name) for name in schemas.LANDED})


def export_results(spark, root):
    """Export the buyer spend report in the three formats; returns what each wrote."""
    base = workspace(spark, "export")
    report = orders.buyer_spend(_t(spark, root, "market_orders"))
    written = []
    for fmt in ("parquet", "csv", "json"):
        ok = files.export_results(report, f"{base}/{fmt}", fmt)
        written.append((fmt, f"{base}/{fmt}", ok))
    back = [spark.read.parquet(f"{base}/parquet").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("parquet").alias("format"), "rows")]
    if written[1][2]:
        back.append(spark.read.option("header", "true").csv(f"{base}/csv").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit("csv").alias("format"), "rows"))
    if written[2][2]:
        back.append(spark.read.json(f"{base}/json").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("json").alias("format"), "rows"))
    out = back[0]
    for b in back[1:]:
        out = out.unionByName(b)
    return out


def _task_documents(spark, root):
    """Every fetched version of a task; a page that was fetched twice counts once."""
    return documents.table_as_documents(_t(spark, root, "fulfil_tasks").dropDuplicates(["id", "fetched_at"]))


def export_documents(spark, root):
    """Export the task collection as CSV (union-of-keys header) and read it back."""
    path = workspace(spark, "documents") + "/tasks_csv"
    documents.export_documents(_task_documents(spark, root), path, "csv")
    return spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)


def profile_documents(spark, root):
    return documents.profile_documents(_task_documents(spark, root))


def replace_search_range(spark, root):
    """Load three search reports by query into an empty store: a range, an overlapping
    range, then the first range again (which replaces its earlier load)."""
    stats = _t(spark, root, "search_stats")
    path = workspace(spark, "search-ranges")
    for start, end in SEARCH_RANGES:
        report = searchstats.search_report(stats, "query", start, end, limit=None)
        loads.replace_range(path, report.withColumnRenamed("value", "query"), start, end)
    return spark.read.parquet(path).select("date_range_start", "date_range_end", "query", "clicks",
                                           "impressions", "ctr", "position")


def domain_history_lookup(spark, root):
    """The metrics over time of the most opened domain (equality filter at the scan)."""
    opens = _t(spark, root, "detail_opens")
    top = opens.groupBy("domain").count().orderBy(F.col("count").desc(), "domain").first()
    return usage.domain_lookup(_t(spark, root, "domain_history"), top.domain if top else "")


def unit_spend(spark, root):
    """Units each account spent, by action."""
    return marketplace.unit_spend(_t(spark, root, "unit_ledger"), _t(spark, root, "accounts"))


def starting_balance(spark, root):
    """What each account's balance was before it spent any units."""
    return marketplace.starting_balance(_t(spark, root, "accounts"), _t(spark, root, "unit_ledger"))


REFRESH_ACCOUNTS_SQL = f"""
SELECT *, TIMESTAMP '{SYNCED_AT.strftime('%Y-%m-%d %H:%M:%S')}' AS synced_at FROM accounts
"""

MAP_SUBSCRIPTIONS_SQL = f"""
SELECT NULLIF(id, '') AS id, NULLIF(subscription_id, '') AS subscription_id, NULLIF(user_id, '') AS user_id,
       NULLIF(company_id, '') AS company_id, type, amount, currency, interval, stripe_status,
       NULLIF(price_id, '') AS price_id, cancel_at_period_end,
       CASE WHEN start_date <> 0 THEN to_timestamp(start_date) END AS start_date,
       CASE WHEN current_period_start <> 0 THEN to_timestamp(current_period_start) END AS current_period_start,
       CASE WHEN current_period_end <> 0 THEN to_timestamp(current_period_end) END AS current_period_end,
       CASE WHEN canceled_at <> 0 THEN to_timestamp(canceled_at) END AS canceled_at,
       CASE WHEN ended_at <> 0 THEN to_timestamp(ended_at) END AS ended_at,
       created_at, updated_at, TIMESTAMP '{SYNCED_AT.strftime('%Y-%m-%d %H:%M:%S')}' AS synced_at
FROM subscriptions
"""


def _inventory_sql() -> str:
    parts = []
    for name, ddl in schemas.LANDED.items():
        cols = schemas.column_names(ddl)
        names = "[" + ", ".join(f"'{c}'" for c in cols) + "]"
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS row_count, "
                     f"CAST({len(cols)} AS INTEGER) AS column_count, {names} AS column_names FROM {name}")
    return "\nUNION ALL\n".join(parts)


TABLE_INVENTORY_SQL = _inventory_sql()

_R = sorted(set(SEARCH_RANGES))
REPLACE_SEARCH_RANGE_SQL = "\nUNION ALL\n".join(f"""
SELECT DATE '{a}' AS date_range_start, DATE '{b}' AS date_range_end, query, sum(clicks)::BIGINT AS clicks,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::DOUBLE / NULLIF(sum(impressions), 0) AS ctr,
       sum(sum_position) / NULLIF(sum(impressions), 0) + 1 AS position
FROM (SELECT DISTINCT * FROM search_stats WHERE data_date BETWEEN DATE '{a}' AND DATE '{b}') GROUP BY query"""
    for a, b in _R)


# --- marketplace catalogue -------------------------------------------------------------------

def publisher_catalogue(spark, root):
    return publishers.publisher_catalogue(_t(spark, root, "domain_history"))


def price_changes(spark, root):
    return publishers.price_changes(_t(spark, root, "domain_history"))


def missing_domains(spark, root):
    return publishers.missing_domains(_t(spark, root, "request_log"), _t(spark, root, "domain_history"))


def match_buyable(spark, root):
    """Domains submitted to the price finder that are on sale in the marketplace."""
    candidates = marketplace.searched_domains(_t(spark, root, "request_log"))
    return marketplace.match_buyable(candidates, _t(spark, root, "market_orders"))


# Catalogue filter preset: priced publishers between 50 and 500 USD on three top-level
# domains, most searched first, first page of 50.
CATALOG_FILTER = {"ranges": {"price": (50, 500)}, "multi": {"tld": ["example", "test", "invalid"]},
                  "flags": {"price": True}, "sort": [("searches", True)], "page": 1, "page_size": 50}


def filter_catalog(spark, root):
    catalog = marketplace.catalogue_from_searches(_t(spark, root, "request_log"))
    return marketplace.filter_catalog(catalog.select("domain", "price", "tld", "searches"), **CATALOG_FILTER)
