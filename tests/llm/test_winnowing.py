import hashlib
import random

from pyspark.sql import functions as F

from tidemark.llm import winnowing
from tidemark.llm.winnowing import edited_fingerprints, places, winnow

SCHEMA = "doc_id long, text string, next string"


def test_windows_keep_their_minimum_with_its_rightmost_place(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice("abcd") for _ in range(rng.randrange(60))), None) for i in range(40)] + [(50, "a " * 100, None), (51, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    # Hashes of the runs themselves come from Spark; choosing among them is done by hand.
    runs = {r.doc_id: r.runs for r in docs.select("doc_id", F.split("text", " +").alias("t")).select("doc_id", F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("t") - 3, F.lit(0))), lambda i: F.shiftright(F.xxhash64(F.get("t", i), F.get("t", i + 1), F.get("t", i + 2)), 24)).alias("runs")).collect()}
    for r in winnow(docs, "text", "marks", gram=3, window=8).select("doc_id", "text", places("marks").alias("got")).collect():
        words = (r.text or "").split()
        hashed = runs[r.doc_id][:max(1, len(words) - 2)] if words else []
        want = {max(range(a, min(a + 8, len(hashed))), key=lambda i: (-hashed[i], i)) for a in range(max(1, len(hashed) - 7))} if hashed else set()
        assert [(x.hash, x.position) for x in r.got] == [(hashed[i], i) for i in sorted(want)]


def test_edited_texts_across_slices(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "SLICE_BYTES", 300)
    rng = random.Random(9)
    rows = [(i * i, "é🙂 ".join(rng.choice(["one", "two", "six"]) for _ in range(rng.randrange(40))), "x") for i in range(30)]
    rows += [(7, None, None), (8, "", None), (10, "long " * 30_000, None), (None, "last", None)]
    got = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    for (doc, text, _), (_, after, _) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert (got[doc].n_chars, got[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[doc].near_next <= 1 and (got[doc].near_edited == 1 or edited != text)
    assert len(got) == len(rows) and got[7].fingerprint == "" == got[8].fingerprint


def test_short_texts_that_share_a_few_words_share_a_hash(spark):
    rows = [(n, f"{a} five words that stay here {b}", "") for n, (a, b) in enumerate(zip("abcdefghijkl", "mnopqrstuvwx", strict=True))]
    assert all(r.near_next > 0 for r in edited_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect())


def test_passages_without_spaces_share_a_hash_at_any_distance(spark):
    rng = random.Random(10)
    for first, size in ((0x4E00, 5000), (0x0E01, 40), (0x61, 26)):
        def text(n, first=first, size=size):
            return "".join(chr(first + rng.randrange(size)) for _ in range(n))
        passage = text(14)
        rows = [(n, text(20 + n) + passage + text(20), "") for n in range(9)]
        assert all(r.near_next > 0 for r in edited_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect())


def test_slices_are_even_where_numbers_and_lengths_are_not(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "SLICE_BYTES", 3000)
    rows = [(n, "word " * (20 if n < 50 else 2), "") for n in range(1000)] + [(1 << 60, "word", "")]
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text")
    sizes = winnowing.in_slices(docs, sum(len(t) for _, t, _ in rows)).groupBy("_slice").agg(F.sum(F.length("text"))).collect()
    assert len(sizes) > 3 and max(r[1] for r in sizes) < 4000


def test_equal_texts_have_equal_fingerprints_and_one_row_follows_itself(spark):
    rows = edited_fingerprints(spark.createDataFrame([(1, "a b c d e f g h", ""), (1, "a b c d e f g h", "")], SCHEMA)).collect()
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1
    assert edited_fingerprints(spark.createDataFrame([(1, "a b", "")], SCHEMA)).first().near_next == 1
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []
