import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import loads
from tidemark.plans import mapping, usage
from tidemark.sources import documents, files
from tidemark.sources.tables import ExtractError, read_table
from tidemark.sources.warehouse import Warehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_refresh_rules(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    loads.full_refresh(wh, "t", first, key="id")
    assert loads.full_refresh(wh, "t", first.limit(0), key="id").count() == 2  # empty keeps the table
    with pytest.raises(loads.LoadError):
        loads.full_refresh(wh, "t", spark.createDataFrame([("a", 1), ("a", 3)], "id string, v int"), key="id")
    with pytest.raises(loads.LoadError):
        loads.full_refresh(wh, "t", spark.createDataFrame([(None, 1)], "id string, v int"), key="id")
    assert _rows(wh.read("t")) == [("a", 1), ("b", 2)]


def test_refresh_accounts_and_map_subscriptions(spark, sf_dir):
    acc = jobs.refresh_accounts(spark, sf_dir)
    assert acc.count() == spark.read.parquet(f"{sf_dir}/accounts.parquet").count()
    assert acc.filter(F.col("synced_at").isNull()).count() == 0
    subs = jobs.map_subscriptions(spark, sf_dir)
    raw = spark.read.parquet(f"{sf_dir}/subscriptions.parquet")
    zero_or_null = raw.filter(F.coalesce(F.col("ended_at"), F.lit(0)) == 0).count()
    assert subs.filter(F.col("ended_at").isNull()).count() == zero_or_null


def test_epoch_mapping(spark):
    from tidemark.schemas import SUBSCRIPTIONS
    rows = [(f"s{i}", "", "u", None, "standard", 1, "usd", "month", "active", "p", None, 1, 1, 1, c, 0,
             dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)) for i, c in enumerate([0, None, 86400])]
    out = mapping.map_subscriptions(spark.createDataFrame(rows, SUBSCRIPTIONS)).orderBy("id").collect()
    assert [r.canceled_at for r in out] == [None, None, dt.datetime(1970, 1, 2)]
    assert out[0].subscription_id is None


def test_absent_takes_default_but_null_stays(spark):
    docs = spark.createDataFrame([('{"_id":"a"}',), ('{"_id":"b","balance":null}',), ('{"_id":"c","balance":5}',)],
                                 "doc string")
    out = {r.id: r.balance for r in documents.map_documents(docs, mapping.ACCOUNT_SPEC,
                                                            defaults=mapping.ACCOUNT_DEFAULTS).collect()}
    assert out == {"a": 0.0, "b": None, "c": 5.0}


def test_watermark_is_strict(spark, scratch):
    wh = Warehouse(spark, scratch)
    ts = lambda h, m: dt.datetime(2025, 1, 1, h, m)
    target = spark.createDataFrame([("x", ts(10, 0))], "id string, timestamp timestamp")
    wh.publish("log", target)
    source = spark.createDataFrame([("a", ts(9, 59)), ("b", ts(10, 0)), ("c", ts(10, 1))],
                                   "id string, timestamp timestamp")
    report = loads.append_after_watermark(wh, "log", source)
    assert report["rows_loaded"] == 1
    assert sorted(r.id for r in wh.read("log").collect()) == ["c", "x"]
    assert loads.append_after_watermark(wh, "log", source)["rows_loaded"] == 0


def test_upsert_changed_versions(spark):
    stored = spark.createDataFrame([("a", 5, 0), ("b", 5, 0), ("c", 5, 0), ("d", None, 0), ("e", 5, 0)], "id string, v long, fetch int")
    incoming = spark.createDataFrame([("a", 5, 1), ("b", 4, 1), ("c", 6, 1), ("d", 4, 1), ("e", None, 1), ("f", 1, 1)],
                                     "id string, v long, fetch int")
    merged, applied, counts = loads.upsert_changed(stored, incoming, "id", "v", "fetch")
    assert sorted(r.id for r in applied.collect()) == ["c", "d", "e", "f"]
    c = counts.first()
    assert (c.new, c.updated, c.unchanged) == (1, 3, 2)
    assert {r.id: r.v for r in merged.collect()} == {"a": 5, "b": 5, "c": 6, "d": 4, "e": None, "f": 1}


def test_the_last_duplicate_wins(spark):
    rows = spark.createDataFrame([(1, "a", 3), (1, "b", 9), (1, "c", 5)], "k int, v string, at int").coalesce(1)
    assert [r.v for r in loads.upsert(None, rows, ["k"]).collect()] == ["c"]
    assert [r.v for r in loads.upsert(None, rows, ["k"], "at").collect()] == ["b"]


def test_an_extract_without_a_declared_column_is_refused(spark, scratch):
    accounts = spark.createDataFrame([("a", "a@example.com")], "id string, email string")
    accounts.write.parquet(f"{scratch}/accounts.parquet")
    with pytest.raises(ExtractError, match="balance"):
        read_table(spark, scratch, "accounts")


def test_replace_range_keeps_overlaps(spark, scratch):
    path = os.path.join(scratch, "store")
    d = dt.date
    mk = lambda q: spark.createDataFrame([(q, 1)], "query string, clicks long")
    loads.replace_range(path, mk("first"), d(2025, 1, 1), d(2025, 1, 30))
    loads.replace_range(path, mk("second"), d(2025, 1, 2), d(2025, 1, 31))
    loads.replace_range(path, mk("third"), d(2025, 1, 1), d(2025, 1, 30))
    loads.replace_range(path, mk("x").limit(0), d(2025, 1, 1), d(2025, 1, 30))
    got = sorted((r.date_range_start.day, r.query) for r in spark.read.parquet(path).collect())
    assert got == [(1, "third"), (2, "second")]


def test_export_writes_nothing_when_empty(spark, scratch):
    empty = spark.createDataFrame([], "a int")
    assert not files.export_csv(empty, os.path.join(scratch, "c"))
    assert not files.export_json(empty, os.path.join(scratch, "j"))
    assert not os.path.exists(os.path.join(scratch, "c"))


def test_document_csv_header_and_nested_text(spark, scratch):
    docs = spark.createDataFrame([('{"_id":"1","b":{"x":1},"a":[1,2]}',), ('{"_id":"2","c":null}',)], "doc string")
    rows = documents.documents_to_rows(docs)
    assert rows.columns == ["_id", "a", "b", "c"]
    got = {r["_id"]: r for r in rows.collect()}
    assert json.loads(got["1"].b) == {"x": 1} and got["2"].a is None and got["2"].c is None


def test_profile_types(spark):
    docs = spark.createDataFrame([('{"a":1,"b":"x"}',), ('{"a":2}',)], "doc string")
    got = {(r.field, r.type): r.documents for r in documents.profile_documents(docs).collect()}
    assert got == {("a", "BIGINT"): 2, ("b", "STRING"): 1}


def test_inventory(spark, sf_dir):
    inv = {r.table_name: r for r in jobs.table_inventory(spark, sf_dir).collect()}
    assert len(inv) == 12 and inv["accounts"].column_count == 10
    assert inv["accounts"].row_count == spark.read.parquet(f"{sf_dir}/accounts.parquet").count()


@pytest.mark.parametrize("job", [jobs.export_results, jobs.export_documents, jobs.profile_documents,
                                 jobs.replace_search_range, jobs.domain_history_lookup,
                                 jobs.map_documents_with_defaults])
def test_reports_have_rows(spark, sf_dir, job):
    assert job(spark, sf_dir).count() > 0


def test_domain_lookup_takes_one_domain_only(spark):
    days = spark.createDataFrame([("a.example", 1), ("a.example.org", 2), ("A.example", 3), (None, 4), ("a.example", 5)], "domain string, dr int").withColumns(
        {"date": F.current_date(), "authority_score": F.lit(1), "organic_traffic": F.lit(1), "total_traffic": F.lit(1), "ref_domains": F.lit(1),
         "best_price": F.lit(1.0), "offers": F.lit(1)})
    assert sorted(r.dr for r in usage.domain_lookup(days, "a.example").collect()) == [1, 5]
