"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and it.

    Large stars move a node's larger neighbours, small stars its smaller ones.
    """
    both = edges.unionByName(edges.selectExpr("b AS a", "a AS b")) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = both.join(least, "a")
    if large:
        return moved.where("b > a").selectExpr("b AS a", "root AS b").distinct()
    return moved.selectExpr("b AS a", "root AS b").unionByName(least.selectExpr("a", "root AS b")).where("a <> b").distinct()


def component_roots(edges: DataFrame, folder: str) -> DataFrame:
    """``a, b``: every node of ``edges (a, b)`` that isn't the smallest of its component, with that smallest.

    Each round is written below ``folder``, which all executors share, so a lost executor
    costs a round at most. The edges that remain link each node straight to its root.
    """
    spark = edges.sparkSession
    edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct().write.parquet(f"{folder}/0")
    state, step = None, 0
    while True:
        now = spark.read.parquet(f"{folder}/{step}")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now
        state, step = seen, step + 1
        _stars(_stars(now, large=True), large=False).write.parquet(f"{folder}/{step}")
