import datetime as dt

import pytest

from tidemark import jobs
from tidemark.defaults import REPORT_AS_OF, SYNCED_AT
from tidemark.operators import loads
from tidemark.plans.full_sync import full_sync
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import Warehouse

SAME_AS = {"orders_board": jobs.sync_tasks, "task_comments": jobs.task_comments, "task_attachments": jobs.task_attachments,
           "traffic_daily": jobs.traffic_daily, "search_daily": jobs.search_daily, "traffic_by_source": jobs.traffic_by_source,
           "traffic_pages": jobs.traffic_pages, "traffic_by_location_and_device": jobs.traffic_by_location_and_device,
           "behaviour_snapshots": jobs.pivot_behaviour_metrics, "behaviour_breakdowns": jobs.behaviour_breakdowns}
SEARCHED = {"search_queries": "query", "search_pages": "url", "search_countries": "country", "search_devices": "device"}


def counts(report):
    return {r.table_name: r.row_count for r in report.collect()}


def test_a_stopped_run_goes_on_and_a_second_one_changes_no_count(spark, data_dir, scratch):
    root, wh, broken = f"{data_dir}/sf0.001", Warehouse(spark, scratch), [True]

    def source(name):
        rows = read_table(spark, root, name)
        return rows.unionAll(rows) if name == "projects" and broken[0] else rows

    with pytest.raises(loads.LoadError):  # repeated ids
        full_sync(wh, source, REPORT_AS_OF, SYNCED_AT)
    assert wh.read("accounts") is not None and wh.read("projects") is None and wh.read("orders_board") is None
    accounts, broken[0] = wh.current_path("accounts"), False
    got = counts(full_sync(wh, source, REPORT_AS_OF, SYNCED_AT))
    assert wh.current_path("accounts") == accounts  # what was stored before the stop isn't loaded again

    for name in ("request_log", "detail_opens", "accounts", "subscriptions", "market_orders", "projects", "prospects", "unit_ledger"):
        assert got.pop(name) == read_table(spark, root, name).count(), name
    for name, dimension in SEARCHED.items():
        rows = read_table(spark, root, "search_stats").where("data_date BETWEEN '2025-12-01' AND '2025-12-28'")
        assert got.pop(name) == rows.select(dimension).distinct().count(), name
    assert got == {name: job(spark, root).count() for name, job in SAME_AS.items()}

    later = SYNCED_AT + dt.timedelta(days=1)
    again = full_sync(wh, source, REPORT_AS_OF, later).collect()
    assert {r.table_name: r.row_count for r in again} == counts(full_sync(wh, source, REPORT_AS_OF, SYNCED_AT))
    assert {r.synced_at.day for r in again} == {2}


def test_an_empty_source_keeps_documents_and_counts_as_nothing_else(spark, data_dir, scratch):
    root, wh = f"{data_dir}/sf0.001", Warehouse(spark, scratch)
    loads.full_refresh(wh, "accounts", read_table(spark, root, "accounts"), "id")
    got = counts(full_sync(wh, lambda name: read_table(spark, root, name).where("false"), REPORT_AS_OF, SYNCED_AT))
    assert got.pop("accounts") == read_table(spark, root, "accounts").count()
    assert len(got) == 21 and set(got.values()) == {0}
