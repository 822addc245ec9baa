"""Top-k with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` (which must be a total order), numbered from 1.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps only its own k
    best rows, so nothing larger than k rows per task ever moves. The rank is computed
    on those k rows only."""
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in head.columns])
