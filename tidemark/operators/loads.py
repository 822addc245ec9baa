"""Load strategies: each is a pure ``(target, incoming) -> DataFrame`` step plus a writer.

* full refresh -- replace a table; refuse null or repeated keys; keep it on empty input.
* append after watermark -- append rows stamped strictly after the target's latest.
* backfill by day -- reload whole days from the watermark's day, replacing partitions.
* sync status -- source and target counts side by side.
* upsert -- replace whole rows by key, last incoming duplicate wins, never delete.
* upsert changed -- apply fetched versions in order, skipping those that are not newer.
* replace range -- rewrite only the partitions of one report range.
* append snapshot -- stamp rows and append them, skipping empty input.

The watermark is collected to the driver as one scalar so that it reaches the Parquet
scan of the source as a literal filter.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidemark.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)


class LoadError(ValueError):
    """A load was refused; the stored table is unchanged."""


def validate_key(df: DataFrame, key: str) -> None:
    """Fail when the key is null or repeated (one aggregation pass)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = counts.agg(F.count_if(F.col(key).isNull()).alias("nulls"),
                     F.count_if(F.col("n") > 1).alias("repeated")).first()
    if bad.nulls or bad.repeated:
        raise LoadError(f"key {key!r}: {bad.nulls} null, {bad.repeated} repeated values")


def full_refresh(wh: Warehouse, table: str, incoming: DataFrame, key: str | None = None,
                 synced_at: dt.datetime | None = None) -> DataFrame | None:
    """Replace ``table`` with ``incoming``; returns the table as stored afterwards."""
    if incoming.isEmpty():
        return wh.read(table)
    if key is not None:
        validate_key(incoming, key)
    if synced_at is not None:
        incoming = incoming.withColumn("synced_at", F.lit(synced_at).cast("timestamp"))
    wh.publish(table, incoming)
    return wh.read(table)


def rows_after_watermark(source: DataFrame, target: DataFrame | None, ts_col: str = "timestamp",
                         full: bool = False) -> tuple[DataFrame, object]:
    """Rows of ``source`` stamped strictly after ``max(target.ts)``; every row when the
    target is missing or empty or ``full``. Returns (rows, watermark)."""
    mark = None
    if target is not None and not full:
        mark = target.agg(F.max(ts_col).alias("m")).first().m
    if mark is None:
        return source, None
    return source.filter(F.col(ts_col) > F.lit(mark)), mark


def append_after_watermark(wh: Warehouse, table: str, source: DataFrame, ts_col: str = "timestamp",
                           full: bool = False, partition_by: list[str] | None = None) -> dict:
    """Append new source rows to the log table; a rerun resumes from the stored watermark.

    A missing or empty target, or ``full``, reloads everything as a new table version; an empty
    source changes nothing."""
    target = wh.read(table)
    started = time.monotonic()
    if (full or target is None) and source.isEmpty():
        return {"rows_loaded": 0, "watermark": None, "seconds": 0.0, "rows_per_second": 0.0}
    if full or target is None or target.isEmpty():
        mark, counted = None, Observation()
        wh.publish(table, source.observe(counted, F.count(F.lit(1)).alias("n")), partition_by)
    else:
        rows, mark = rows_after_watermark(source, target, ts_col)
        counted = Observation()
        writer = rows.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(wh.current_path(table))
    n = counted.get["n"]  # counted while the rows were written
    seconds = max(time.monotonic() - started, 1e-9)
    LOG.info("%s: %d rows loaded after %s, %.0f rows per second", table, n, mark, n / seconds)
    return {"rows_loaded": n, "watermark": mark, "seconds": seconds, "rows_per_second": n / seconds}


def backfill_plan(source: DataFrame, target: DataFrame | None, ts_col: str = "timestamp",
                  date_col: str = "date") -> tuple[DataFrame, object]:
    """Source rows per day from the watermark's day on (every day with no target)."""
    start = None
    if target is not None:
        # The day is taken by the session's clock, as the source's own days are, not by the driver's.
        start = target.agg(F.to_date(F.max(ts_col)).alias("day")).first().day
    rows = source if start is None else source.filter(F.col(date_col) >= F.lit(start))
    return rows.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows")).orderBy(date_col), start


def backfill_by_day(wh: Warehouse, table: str, source: DataFrame, ts_col: str = "timestamp",
                    date_col: str = "date") -> DataFrame:
    """Reload whole days from the watermark's day: each day partition of the target is
    replaced by the source rows of that day, so every source row is stored once.
    Returns the per-day plan that was loaded."""
    target = wh.read(table)
    plan, start = backfill_plan(source, target, ts_col, date_col)
    for day in plan.toLocalIterator():  # one row per day
        LOG.info("%s: %s has %d rows to load", table, day[date_col], day.rows)
    if target is None:
        wh.publish(table, source, partition_by=[date_col])
        return plan
    rows = source if start is None else source.filter(F.col(date_col) >= F.lit(start))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(wh.current_path(table)))
    return plan


def sync_status(pairs: Sequence[tuple[str, DataFrame, DataFrame | None]], ts_col: str = "timestamp") -> DataFrame:
    """Per (name, source, target): counts, source time range and rows behind."""
    parts = []
    for name, source, target in pairs:
        s = source.agg(F.count(F.lit(1)).alias("source_rows"), F.min(ts_col).alias("min_ts"),
                       F.max(ts_col).alias("max_ts")).withColumn("table_name", F.lit(name))
        t = (target.agg(F.count(F.lit(1)).alias("target_rows")) if target is not None
             else source.sparkSession.range(1).select(F.lit(0).cast("long").alias("target_rows")))
        parts.append(s.crossJoin(t))  # two one-row tables
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    behind = F.col("source_rows") - F.col("target_rows")
    return out.select("table_name", "source_rows", "min_ts", "max_ts", "target_rows", behind.alias("behind"),
                      (behind <= 0).alias("in_sync"))


def upsert(target: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
           order_col: str | None = None, synced_at: dt.datetime | None = None) -> DataFrame:
    """Replace whole rows by key; the last incoming duplicate wins, by ``order_col`` or else as
    the rows arrive; rows absent from ``incoming`` stay."""
    arrival = F.monotonically_increasing_id() if order_col is None else F.col(order_col)
    last = Window.partitionBy(*keys).orderBy(F.col("_arrival").desc())
    incoming = (incoming.withColumn("_arrival", arrival).withColumn("_n", F.row_number().over(last))
                .filter("_n = 1").drop("_n", "_arrival"))
    if synced_at is not None:
        incoming = incoming.withColumn("synced_at", F.lit(synced_at).cast("timestamp"))
    if target is None:
        return incoming
    kept = target.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)


def store_upsert(wh: Warehouse, table: str, incoming: DataFrame, keys: Sequence[str],
                 synced_at: dt.datetime | None = None) -> DataFrame:
    """Upsert rows into a stored table and return it as stored."""
    wh.publish(table, upsert(wh.read(table), incoming, keys, synced_at=synced_at))
    return wh.read(table)


def label_versions(versions: DataFrame, key: str, version_col: str, order_col: str,
                   stored: DataFrame | None = None) -> DataFrame:
    """Each fetched version with ``change``: what happens when all are applied in order.

    A version is ``new`` if its key isn't stored yet, ``unchanged`` if both it and the stored one
    have a ``version_col`` and the stored one isn't older, and ``updated`` otherwise. ``stored``
    holds ``key`` and ``version_col`` of the table before the first fetch; a repeated fetch of a
    key counts once. All is found in one pass per key: a version without ``version_col`` resets
    the comparison, and up to the next one the stored value is the largest so far."""
    versions = versions.dropDuplicates([key, order_col])
    if stored is None:
        versions = versions.withColumns({"_held": F.lit(None).cast(versions.schema[version_col].dataType), "_had": F.lit(None).cast("boolean")})
    else:
        held = stored.select(F.col(key), F.col(version_col).alias("_held"), F.lit(True).alias("_had"))
        versions = versions.join(held, key, "left")
    by_key, version = Window.partitionBy(key).orderBy(order_col), F.col(version_col)
    versions = versions.withColumns({"_resets": F.count_if(version.isNull()).over(by_key), "_first": F.row_number().over(by_key) == 1})
    so_far = Window.partitionBy(key, "_resets").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    current = F.greatest(F.max(version).over(so_far), F.when(F.col("_resets") == 0, F.col("_held")))
    change = (F.when(F.col("_first") & F.col("_had").isNull(), "new")
              .when(F.coalesce(current >= version, F.lit(False)), "unchanged").otherwise("updated"))
    return versions.withColumn("change", change).drop("_held", "_had", "_resets", "_first")


def last_applied(labelled: DataFrame, key: str, order_col: str) -> DataFrame:
    """The version of each key that is stored once all are applied, without keys that didn't change."""
    latest = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return (labelled.filter(F.col("change") != "unchanged").withColumn("_n", F.row_number().over(latest))
            .filter("_n = 1").drop("_n"))


def upsert_changed(target: DataFrame | None, incoming: DataFrame, key: str, version_col: str, order_col: str):
    """Apply fetched versions to a table, skipping those that aren't newer.

    Returns (merged table, applied incoming rows, counts row of new/updated/unchanged)."""
    labelled = label_versions(incoming, key, version_col, order_col, target)
    applied = last_applied(labelled, key, order_col).drop("change")
    counts = labelled.agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("new", "updated", "unchanged")])
    return upsert(target, applied, [key], order_col), applied, counts


def replace_range(path: str, incoming: DataFrame, start: dt.date, end: dt.date,
                  start_col: str = "date_range_start", end_col: str = "date_range_end") -> bool:
    """Store a report for one (start, end) range, replacing only that range's partition;
    other ranges, overlapping or not, stay. Empty input changes nothing."""
    if incoming.isEmpty():
        return False
    rows = (incoming.withColumn(start_col, F.lit(start).cast("date"))
            .withColumn(end_col, F.lit(end).cast("date")))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(start_col, end_col).parquet(path))
    return True


def append_snapshot(path: str, rows: DataFrame, snapshot_time: dt.datetime | None = None,
                    partition_by: Sequence[str] = ()) -> int:
    """Stamp and append rows with no de-duplication; empty input is skipped."""
    if snapshot_time is not None:
        rows = rows.withColumn("snapshot_time", F.lit(snapshot_time).cast("timestamp"))
    if rows.isEmpty():
        return 0
    counted = Observation()
    rows.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy(*partition_by).parquet(path)
    return counted.get["n"]
