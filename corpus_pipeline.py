"""From raw documents to packed training sequences, in stages that are stored one by one.

    import corpus_pipeline
    pieces = corpus_pipeline.run(spark, "/data/corpus")  # documents.parquet and labels.parquet

Each stage works on all that the one before it kept, written as Parquet in the shared
checkpoint folder, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import line_dedup, packing, simhash_dedup, suffix_dedup, toxicity
from tidemark.llm.blocks import read_documents
from tidemark.llm.pieces import tokenizer_file
from tidemark.session import workspace


def _slim(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as ``row``, so that none of their names is in the way."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), *more)


def _whole(rows: DataFrame, columns: list[str], removed: str = "0") -> DataFrame:
    """Rows with their own columns and the present text, whose length is counted anew if it lost something.

    Rows that lost all of their text go.
    """
    shorter = F.expr(f"{removed} > 0")
    values = {"text": F.col("text")}
    if "n_chars" in columns:
        values["n_chars"] = F.when(shorter, F.char_length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return rows.where(~shorter | (F.trim("text") != "")).select(*(values.get(c, F.col("row").getField(c)).alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't call toxic; texts without words stay."""
    model = toxicity.fit_toxicity(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return _whole(toxicity.score(_slim(docs), model).where("toxicity < 0.5"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the line blocks that an earlier one has; copies of which nothing is left go."""
    return _whole(line_dedup.remove_shared_lines(_slim(docs)), docs.columns, "_lines.n_removed")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest number of each near-duplicate group, one without a number only if none has one.

    Rows are numbered and stored first, so different texts with one ``doc_id`` are never mixed up.
    """
    numbered = workspace(spark, "numbered")
    _slim(docs, F.monotonically_increasing_id().alias("number")).write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    groups = simhash_dedup.near_duplicates(rows.select(F.col("number").alias("doc_id"), "text")).selectExpr("doc_id AS number", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    leaders = groups.join(rows.select("number", "doc_id"), "number").groupBy("component_id").agg(F.min_by("number", order).alias("number"))
    return _whole(rows.join(leaders, "number", "left_semi"), docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without byte strings of 400 and more that occur again; those of which nothing is left go.

    Null texts are empty from here on.
    """
    return _whole(suffix_dedup.remove_repeated_bytes(docs).select(F.col("kept_text").alias("text"), "row", "n_removed"), docs.columns, "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens that mix the sources as the corpus does."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed pieces of the documents in ``folder`` that pass all stages."""
    docs, shared = read_documents(spark, folder), workspace(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{shared}/{number}")
        docs = spark.read.parquet(f"{shared}/{number}")
    return docs
