import datetime as dt
import json

import pandas as pd
import pytest

from tidemark import jobs
from tidemark.plans import behaviour, searchstats, web
from tests.sqlcheck import assert_same, duck

SQL_CASES = [
    (jobs.daily_event_rollup, web.DAILY_EVENT_ROLLUP_SQL),
    (jobs.events_with_param, web.EVENTS_WITH_PARAM_SQL),
    (jobs.traffic_daily, web.TRAFFIC_DAILY_SQL),
    (jobs.search_daily, searchstats.SEARCH_DAILY_SQL),
    (jobs.search_report, searchstats.SEARCH_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def _num(v, kind):
    try:
        return kind(v) if v is not None else kind(0)
    except (TypeError, ValueError):
        return kind(0)


def _pivot_by_hand(row):
    """Straightforward per-answer loop over the parsed JSON."""
    try:
        groups = json.loads(row.payload)
    except ValueError:
        return None
    if not isinstance(groups, list):
        return None
    found = {}
    for g in groups:
        info = g.get("information") or []
        if g.get("metricName") in {f[0] for f in behaviour.METRIC_FIELDS} and info:
            found[g["metricName"]] = info[0]
    if not found:
        return None
    days = 3 if pd.isna(row.num_days) else min(3, max(1, int(row.num_days)))
    out = {"period_hours": 24 * days}
    for grp, field, col, typ in behaviour.METRIC_FIELDS:
        value = (found.get(grp) or {}).get(field)
        out[col] = _num(value, int if typ == "bigint" else float)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pivot_matches_a_plain_loop(spark, data_dir, folder):
    raw = pd.read_parquet(f"{data_dir}/{folder}/behaviour_snapshots.parquet")
    want = []
    for row in raw.itertuples():
        p = _pivot_by_hand(row)
        if p is not None:
            want.append((row.snapshot_time.to_pydatetime().replace(tzinfo=None), p["period_hours"],
                         *[round(p[c], 6) for c in behaviour.SNAPSHOT_COLUMNS]))
    got = [(r.snapshot_time, r.period_hours, *[round(r[c], 6) for c in behaviour.SNAPSHOT_COLUMNS])
           for r in jobs.pivot_behaviour_metrics(spark, f"{data_dir}/{folder}").collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_breakdowns_match_a_plain_loop(spark, data_dir, folder):
    raw = pd.read_parquet(f"{data_dir}/{folder}/behaviour_snapshots.parquet")
    want = []
    for row in raw.itertuples():
        try:
            groups = json.loads(row.payload)
        except ValueError:
            continue
        for g in groups:
            name = g.get("metricName")
            if name not in behaviour.BREAKDOWNS:
                continue
            key, count = behaviour.BREAKDOWNS[name]
            for info in g.get("information") or []:
                want.append((row.snapshot_time.to_pydatetime().replace(tzinfo=None), name, info.get(key),
                             _num(info.get(count), int)))
    got = [tuple(r) for r in jobs.behaviour_breakdowns(spark, f"{data_dir}/{folder}").collect()]
    key = lambda t: (t[0], t[1], t[2] or "", t[3])
    assert sorted(got, key=key) == sorted(want, key=key)


def _snap(spark, payloads):
    rows = [(dt.datetime(2025, 1, i + 1), d, p) for i, (d, p) in enumerate(payloads)]
    return spark.createDataFrame(rows, "snapshot_time timestamp, num_days int, payload string")


def test_pivot_edge_cases(spark):
    only_scroll = json.dumps([{"metricName": "ScrollDepth", "information": [{"averageScrollDepth": "50.5"}]}])
    only_device = json.dumps([{"metricName": "Device", "information": [{"name": "PC", "sessionsCount": "3"}]}])
    repeated = json.dumps([{"metricName": "Traffic", "information": [{"totalSessionCount": "1"}]},
                           {"metricName": "Traffic", "information": [{"totalSessionCount": "2"}]},
                           {"metricName": "Traffic", "information": []}])
    out = behaviour.pivot_behaviour_metrics(_snap(spark, [(5, only_scroll), (None, only_device),
                                                          (0, repeated), (2, "[]")])).collect()
    assert len(out) == 2
    first, second = sorted(out, key=lambda r: r.snapshot_time)
    assert first.avg_scroll_depth == 50.5 and first.total_sessions == 0 and first.period_hours == 72
    assert second.total_sessions == 2 and second.period_hours == 24


def test_top_lists_rank_and_latest(spark):
    pages = lambda *kv: json.dumps([{"metricName": "Country", "information":
                                     [{"name": k, "sessionsCount": str(v)} for k, v in kv]}])
    df = behaviour.behaviour_breakdowns(_snap(spark, [(3, pages(("A", 5), ("B", 5))), (3, pages(("C", 7)))]))
    all_time = [(r.rank, r.name, r.sessions) for r in behaviour.top_behaviour_countries(df).collect()]
    assert all_time == [(1, "C", 7), (2, "A", 5), (3, "B", 5)]
    latest = [(r.rank, r.name) for r in behaviour.top_behaviour_countries(df, latest=True).collect()]
    assert latest == [(1, "C")]


@pytest.mark.parametrize("job", [jobs.latest_snapshot, jobs.snapshot_trend, jobs.top_behaviour_countries,
                                 jobs.top_behaviour_pages, jobs.traffic_by_source, jobs.traffic_pages,
                                 jobs.signup_journeys])
def test_reports_have_rows(spark, sf_dir, job):
    assert job(spark, sf_dir).count() > 0


def test_snapshots_written_out(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    metrics = spark.createDataFrame([(at(2), 24, 9, 5, 1.5, 0.0, 0.0), (at(3), 48, 7, 4, None, 0.5, 0.0), (at(1), 24, 8, 6, 2.5, 0.0, 1.0)],
                                    "snapshot_time timestamp, period_hours int, total_sessions long, distinct_users long, "
                                    "rage_click_pct double, dead_click_pct double, script_error_pct double")
    assert [tuple(r) for r in behaviour.latest_snapshot(metrics).collect()] == [(at(3), 48, 7, 4, None, 0.5, 0.0)]
    assert [tuple(r)[1:] for r in behaviour.snapshot_trend(metrics).collect()] == [
        (at(1).date(), 8, 6, 2.5), (at(2).date(), 9, 5, 1.5), (at(3).date(), 7, 4, None)]
    seen = spark.createDataFrame([(at(1), "Country", "A", 5), (at(2), "Country", "A", 1), (at(2), "Country", "B", 4), (at(1), "Country", "C", 6),
                                  (at(2), "Country", None, 99), (at(3), "PopularPages", "/x", 2)],
                                 "snapshot_time timestamp, breakdown string, name string, sessions long")
    assert [tuple(r) for r in behaviour.top_behaviour_countries(seen, 2).orderBy("rank").collect()] == [(1, "A", 6), (2, "C", 6)]
    assert [tuple(r) for r in behaviour.top_behaviour_countries(seen, latest=True).orderBy("rank").collect()] == [(1, "B", 4), (2, "A", 1)]
    assert [tuple(r) for r in behaviour.top_behaviour_pages(seen).collect()] == [(1, "/x", 2)]
