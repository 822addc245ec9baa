"""Search-engine performance from the raw search export.

Rows are (day, url, query, country, device) with impressions, clicks and the sum over
impressions of the zero-based rank. CTR is a ratio of sums and position is
impression-weighted, one-based. Identical exported rows count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.defaults import REPORT_AS_OF, days_before

DIMENSIONS = ("query", "url", "country", "device")


def _measures():
    return [F.sum("clicks").cast("long").alias("clicks"), F.sum("impressions").cast("long").alias("impressions"),
            F.sum("sum_position").alias("_pos")]


def _finish(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, "clicks", "impressions",
                     F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("ctr"),
                     (F.try_divide(F.col("_pos"), F.col("impressions")) + F.lit(1.0)).alias("position"))


def search_daily(stats: DataFrame, as_of: dt.date, days: int = 30, lag: int = 3) -> DataFrame:
    """Clicks, impressions, CTR and position per day over [as_of - days, as_of - lag]."""
    rows = stats.filter(F.col("data_date").between(days_before(as_of, days), days_before(as_of, lag))).distinct()
    out = rows.groupBy(F.col("data_date").alias("date")).agg(*_measures())
    return _finish(out, "date")


def search_report(stats: DataFrame, dimension: str, start: dt.date, end: dt.date,
                  contains: str | None = None, limit: int | None = 25000) -> DataFrame:
    """Measures by one dimension over [start, end], optionally only queries containing
    a text; the ``limit`` rows with most clicks."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}")
    rows = stats.filter(F.col("data_date").between(start, end))
    if contains is not None:
        rows = rows.filter(F.col("query").contains(contains))
    out = _finish(rows.distinct().groupBy(F.col(dimension).alias("value")).agg(*_measures()), "value")
    out = out.orderBy(F.col("clicks").desc(), F.col("impressions").desc(), F.col("value").asc_nulls_first())
    return out.limit(limit) if limit is not None else out


REPORT_RANGE = (days_before(REPORT_AS_OF, 30), days_before(REPORT_AS_OF, 3))

SEARCH_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM search_stats
           WHERE data_date BETWEEN DATE '{days_before(REPORT_AS_OF, 30)}' AND DATE '{days_before(REPORT_AS_OF, 3)}')
SELECT data_date AS date, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::DOUBLE / NULLIF(sum(impressions), 0) AS ctr,
       sum(sum_position) / NULLIF(sum(impressions), 0) + 1 AS position
FROM r GROUP BY data_date
"""

SEARCH_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM search_stats
           WHERE data_date BETWEEN DATE '{REPORT_RANGE[0]}' AND DATE '{REPORT_RANGE[1]}')
SELECT query AS value, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::DOUBLE / NULLIF(sum(impressions), 0) AS ctr,
       sum(sum_position) / NULLIF(sum(impressions), 0) + 1 AS position
FROM r GROUP BY query
ORDER BY clicks DESC, impressions DESC, value ASC NULLS FIRST LIMIT 25000
"""
