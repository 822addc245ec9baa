"""Dealing records to weighted shards so that few of them move when shards are added.

Rendezvous hashing: each shard draws a number for a record's key, an exponential one with the
shard's weight as its rate, and the smallest wins. A shard therefore gets its weight's share of
the keys. What a shard draws depends on the key and its own number alone, so a new shard takes
only the records for which it draws the smallest number, and all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import read_documents, text_bytes
from tidemark.llm.places import in_groups, store_in_order
from tidemark.session import workspace

SHARDS = 16
FILE_BYTES = 512 << 20


def shard_of(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes a record with these key columns; weights are above 0.

    Records with equal keys share a shard, and so do those whose keys are all null.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")

    def draw(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*(F.col(f"`{k}`") for k in keys), shard), 12)
        return F.struct((-F.log((bits + 0.5) / float(1 << 52)) / weight).alias("drawn"), shard.alias("shard"))

    return F.array_min(F.transform(F.array(*map(F.lit, map(float, weights))), draw))["shard"]


def number_in_shards(rows: DataFrame) -> DataFrame:
    """Adds ``slot``, which counts each shard's rows from 0 without gaps; ``rows`` has a column ``shard``."""
    stored = store_in_order(rows, ["shard"], workspace(rows.sparkSession, "shards"))
    return in_groups(stored, "shard").withColumnRenamed("place", "slot").drop("_part", "_row", "members")


def write_shards(docs: DataFrame, folder: str, keys: Sequence[str] = ("doc_id",), weights: Sequence[float] = (1.0,) * SHARDS) -> None:
    """Write whole rows as Parquet below ``folder/shard=0``, ``folder/shard=1`` and so on.

    Repeated rows are all kept. Each shard is dealt out to as many tasks as its share of the
    text needs at half a GB a file, also where one key holds most rows. A column of ``docs``
    that is called ``shard`` is replaced. An empty table writes no shard.
    """
    files = max(1, round(text_bytes(docs) / len(weights) / FILE_BYTES))
    dealt = docs.withColumns({"shard": shard_of(keys, weights), "_file": F.pmod(F.monotonically_increasing_id(), F.lit(files))})
    dealt.repartition(files * len(weights), "shard", "_file").drop("_file").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 16, its place there, and its shard if there were 17.

    ``size`` counts the text's UTF-8 bytes and one more; a null text is empty. Repeated rows get
    slots of their own, documents without a number share a shard, an empty table gives an empty
    result. Which rows share a shard depends on ``doc_id`` alone; equal texts may part.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, folder).select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumns({"law": F.lit("key"), "shard": shard_of(["doc_id"], [1.0] * SHARDS), "grown_shard": shard_of(["doc_id"], [1.0] * (SHARDS + 1))})
    return number_in_shards(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
