import math
import os
import zlib

import xxhash

from tidemark.llm.sharding import number_in_shards, shard_of, sharded_documents, write_shards

SCHEMA = "doc_id long, text string, shard string, slot int"


def expected(key: int, weights: list[float]) -> int:
    """The rule in plain Python: the shard with the smallest weighted draw."""
    def drawn(shard):
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        bits = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
        return -math.log((bits + 0.5) / 2**52) / weights[shard]
    return min(range(len(weights)), key=drawn)


def test_shards_equal_the_plain_rule_and_follow_the_weights(spark):
    weights = [1.0, 2.0, 1.0, 4.0]
    rows = spark.range(-3000, 5000).withColumnRenamed("id", "doc_id").select("doc_id", shard_of(["doc_id"], weights).alias("shard")).collect()
    assert all(r.shard == expected(r.doc_id, weights) for r in rows)
    held = [sum(r.shard == k for r in rows) for k in range(4)]
    assert all(abs(n - 1000 * w) < 150 for n, w in zip(held, weights, strict=True))


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(shard_of(["id"], [1.0] * 16).alias("a"), shard_of(["id"], [1.0] * 17).alias("b")).collect()
    moved = [r for r in rows if r.a != r.b]
    assert {r.b for r in moved} == {16} and abs(len(moved) - 20_000 / 17) < 200


def test_slots_have_no_gaps_with_a_hot_key_nulls_and_repeated_rows(spark):
    rows = [(k, "t", "x", 1) for k in range(300)] + [(7, "same", "x", 1)] * 500 + [(None, None, None, None)] * 50
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = number_in_shards(docs.drop("shard", "slot").withColumn("shard", shard_of(["doc_id"], [1.0] * 5))).collect()
    assert len(got) == len(rows) and len({r.shard for r in got if r.doc_id is None}) == 1
    for shard in range(5):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_written_shards_hold_all_rows(spark, scratch):
    docs = spark.createDataFrame([(k % 40, f"text {k}", "clash", k) for k in range(200)] + [(None, None, None, None)], SCHEMA)
    write_shards(docs, f"{scratch}/out", weights=[1.0] * 3)
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted((r.doc_id or -1, r.text or "") for r in back.collect()) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    assert back.select("doc_id", "shard").distinct().count() == 41
    assert len([f for f in os.listdir(f"{scratch}/out") if f.startswith("shard=")]) == 3


def test_documents_and_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([(5, "é", "s", 1), (6, None, "s", 1), (6, "", "s", 1)], SCHEMA)
    docs.write.parquet(f"{scratch}/a/documents.parquet")
    got = {(r.doc_id, r.size, r.text_crc32, r.law) for r in sharded_documents(spark, f"{scratch}/a").collect()}
    assert got == {(5, 3, zlib.crc32("é".encode()), "key"), (6, 1, 0, "key")}
    docs.where("false").write.parquet(f"{scratch}/b/documents.parquet")
    assert sharded_documents(spark, f"{scratch}/b").collect() == []
