"""De-duplication of landed rows.

Extracts repeat rows: the request log re-delivers whole rows (same id), fetch pages are
fetched twice, and exports repeat identical rows. Every plan filters and prunes first and
only then de-duplicates, so the shuffle carries the few columns and rows a report needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def unique_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
              where: Column | None = None) -> DataFrame:
    """One row per key, for tables whose rows sharing the key are copies.

    ``where`` and ``columns`` are applied before the shuffle: filtering and projecting
    commute with removing copies, and Spark pushes both into the Parquet scan. As copies
    agree on every column, grouping on the projected columns removes them; that plans as
    a hash aggregation with map-side combining (``dropDuplicates`` would keep a ``first``
    buffer per string column and fall back to a sort-based aggregation)."""
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        return df.select(*dict.fromkeys([*keys, *columns])).distinct()
    return df.dropDuplicates(list(keys))


def unique_rows(df: DataFrame, columns: Sequence[str] | None = None,
                where: Column | None = None) -> DataFrame:
    """Identical rows once. Needs every column of the row, so project afterwards."""
    if where is not None:
        df = df.filter(where)
    df = df.distinct()
    if columns is not None:
        df = df.select(*columns)
    return df
