"""One run that brings every warehouse table up to date.

Each table has its own way of loading: logs are appended to, document tables are replaced once
their ids are checked, tasks and daily reports are merged by key, and reports of a date range
replace the same range. A run is named by its ``synced_at``. It records every table as soon as it
is stored, so that a run which was stopped goes on with the tables that are missing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.defaults import days_before
from tidemark.operators import loads
from tidemark.plans import behaviour, searchstats, tasks, web
from tidemark.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)
RECORD = "synced_at timestamp, table_name string, row_count long"
LOGS = ("request_log", "detail_opens")
DOCUMENTS = ("accounts", "subscriptions", "market_orders", "projects", "prospects", "unit_ledger")
SEARCHES = {"search_queries": "query", "search_pages": "url", "search_countries": "country", "search_devices": "device"}


def stored_rows(wh: Warehouse, table: str) -> int:
    """Rows of a table of either kind, 0 if it was never stored."""
    rows = wh.read(table)
    rows = wh.read_data(table) if rows is None else rows
    return 0 if rows is None else rows.count()


def sync_steps(wh: Warehouse, source: Callable[[str], DataFrame], as_of: dt.date, synced_at: dt.datetime,
               days: int = 30) -> list[tuple[tuple[str, ...], Callable[[], object]]]:
    """The tables of the warehouse, each with the load that refreshes it."""
    start, yesterday, searched = days_before(as_of, days), days_before(as_of, 1), days_before(as_of, 3)

    def append(name):
        return lambda: loads.append_after_watermark(wh, name, source(name), partition_by=["date"])

    def replace(name):
        return lambda: loads.full_refresh(wh, name, source(name), key="id", synced_at=synced_at)

    def by_range(name, report, end):
        return lambda: loads.replace_range(wh.data_path(name), report().withColumn("synced_at", F.lit(synced_at)), start, end)

    def search(dimension):
        return lambda: searchstats.search_report(source("search_stats"), dimension, start, searched, limit=None).withColumnRenamed("value", dimension)

    events = lambda: source("web_events")
    return [
        *(((name,), append(name)) for name in LOGS),
        *(((name,), replace(name)) for name in DOCUMENTS),
        (("orders_board", "task_comments", "task_attachments"), lambda: tasks.store_tasks(wh, source("fulfil_tasks"), synced_at)),
        (("traffic_daily",), lambda: loads.store_upsert(wh, "traffic_daily", web.traffic_daily(events(), as_of, days), ["date"], synced_at)),
        (("search_daily",), lambda: loads.store_upsert(wh, "search_daily", searchstats.search_daily(source("search_stats"), as_of, days), ["date"], synced_at)),
        (("traffic_by_source",), by_range("traffic_by_source", lambda: web.traffic_by_source(events(), start, yesterday), yesterday)),
        (("traffic_pages",), by_range("traffic_pages", lambda: web.traffic_pages(events(), start, yesterday), yesterday)),
        (("traffic_by_location_and_device",),
         by_range("traffic_by_location_and_device", lambda: web.traffic_by_location_and_device(events(), start, yesterday), yesterday)),
        *(((name,), by_range(name, search(dimension), searched)) for name, dimension in SEARCHES.items()),
        (("behaviour_snapshots",), lambda: loads.full_refresh(
            wh, "behaviour_snapshots", behaviour.pivot_behaviour_metrics(source("behaviour_snapshots")), synced_at=synced_at)),
        (("behaviour_breakdowns",), lambda: loads.full_refresh(
            wh, "behaviour_breakdowns", behaviour.behaviour_breakdowns(source("behaviour_snapshots")), synced_at=synced_at)),
    ]


def full_sync(wh: Warehouse, source: Callable[[str], DataFrame], as_of: dt.date, synced_at: dt.datetime, days: int = 30) -> DataFrame:
    """``table_name, row_count, synced_at``: every warehouse table with its rows after the run.

    ``source`` gives a landed table by name. A load that is refused, for instance for repeated
    ids, stops the run; the tables before it stay recorded, and the refused one as it was.
    """
    record = wh.data_path("sync_runs")

    def recorded() -> DataFrame:
        rows = wh.spark.read.schema(RECORD).parquet(record) if wh.exists(record) else wh.spark.createDataFrame([], RECORD)
        return rows.filter(F.col("synced_at") == F.lit(synced_at)).select("table_name", "row_count", "synced_at")

    done = {r.table_name for r in recorded().collect()}  # as many as the warehouse has tables
    for tables, load in sync_steps(wh, source, as_of, synced_at, days):
        if done.issuperset(tables):
            continue
        load()
        counts = [(synced_at, name, stored_rows(wh, name)) for name in tables if name not in done]
        wh.spark.createDataFrame(counts, RECORD).coalesce(1).write.mode("append").parquet(record)
        for _, name, rows in counts:
            LOG.info("%s: %d rows", name, rows)
    return recorded()
