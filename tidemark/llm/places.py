"""Numbering the rows of each group from 0 without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def store_in_order(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Store rows sorted by ``order`` within their partitions, nulls first.

    ``_part`` is a row's partition and ``_row`` a number that rises by one from row to row of it.
    Once stored they no longer change, whichever tasks are run again.
    """
    rows.sortWithinPartitions(*order).withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def in_groups(stored: DataFrame, group: str) -> DataFrame:
    """Adds ``place``, a row's number within its group, and ``members``, the group's size.

    ``stored`` comes from ``store_in_order`` with ``group``, which is never null, first in the order.
    A group's rows follow each other within a partition, so a row's place is what earlier
    partitions hold of the group plus its distance from the first one here. Only one row per
    group and partition takes part in the sums.
    """
    firsts = stored.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(group, "_part", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_size").over(whole).alias("members"))
    return stored.join(firsts, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_shift")
