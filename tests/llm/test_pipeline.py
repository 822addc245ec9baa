import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_pass_their_rows_on(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).cache()
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
    assert docs.select("doc_id").distinct().count() == before


def test_run_packs_every_document_that_is_left(spark, sf_dir):
    pieces = corpus_pipeline.run(spark, sf_dir)
    assert pieces.columns == ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    total, sequences = pieces.selectExpr("sum(length)", "max(sequence_id) + 1").first()
    assert sequences == -(-total // 2048)


def test_near_copies_are_told_apart_by_number_and_text(spark):
    rng = random.Random(3)
    one, two, three = (" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(80)) for _ in range(3))
    rows = [(1, one), (1, two), (1, two), (2, one), (None, one), (None, three), (None, three), (None, three.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text.lower()) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect())
    assert got == sorted([(1, one), (1, two), (0, three)])


def test_no_column_or_document_is_lost(spark, scratch):
    """Columns named like the stages' own, null and empty texts, a repeated number, and no rows at all."""
    rng = random.Random(8)
    rows = [(k % 19, " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(40)), 0.7, "x", k, k, 280) for k in range(20)]
    rows += [(30, None, 0.1, None, 1, 1, None), (None, "a text without a number", None, "y", 1, 1, 23)]
    schema = "doc_id long, text string, toxicity double, _doc string, number int, row int, n_chars long"
    docs = spark.createDataFrame(rows, schema).withColumn("source", F.lit("web"))
    spark.createDataFrame([(1, 0, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for few in (docs, docs.where("false")):
        kept = few
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, scratch)
            assert kept.columns == docs.columns
        got = sorted(((r.doc_id, r.text or None, *r[2:]) for r in kept.collect()), key=str)
        assert got == sorted(((r.doc_id, r.text, *r[2:]) for r in few.collect()), key=str)
    assert corpus_pipeline.run(spark, scratch).agg({"doc_tokens": "max"}).first()[0] > 0
