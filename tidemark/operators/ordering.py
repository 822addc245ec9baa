"""Skew-safe "previous row" within large groups.

``lag(...).over(partitionBy(g).orderBy(o))`` sends a whole group to one task. When one
account holds a large share of the log that task holds it all. Here each group is split
into ordered slices (for instance the hour of the timestamp), the lag runs per slice, and
the first row of every slice takes the last value of the nearest earlier non-empty slice
of its group. Only one row per slice is joined, so the join is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str,
                   out: str, slice_of: Column) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row in ``order`` within ``groups``.

    ``slice_of`` must be non-decreasing along ``order`` within a group (for example the
    hour of the timestamp when ordering by timestamp), and ``order`` must be total.

    One window pass per slice gives each row its in-slice predecessor and tags the slice's
    first row with the slice's last value. A second window runs over those first rows
    only (one per slice) to hand each slice the last value of the slice before it. Both
    branches read the same shuffled input, which Spark reuses."""
    sliced = df.withColumn("_slice", slice_of)
    in_slice = Window.partitionBy(*groups, "_slice").orderBy(*order)
    whole = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sliced = (sliced.withColumn(out, F.lag(value).over(in_slice))
              .withColumn("_first", F.lag(F.lit(1)).over(in_slice).isNull())
              .withColumn("_slice_last", F.last(value).over(whole)))
    firsts = (sliced.filter(F.col("_first"))
              .withColumn(out, F.lag("_slice_last").over(Window.partitionBy(*groups).orderBy("_slice"))))
    rest = sliced.filter(~F.col("_first"))
    return firsts.unionByName(rest).drop("_slice", "_first", "_slice_last")
