import math
import random
import re

from tidemark import jobs
from tidemark.plans import transcript_index as ti
from tidemark.schemas import MEETINGS
from tidemark.sources.warehouse import Warehouse


def meeting(key, *lines):
    """A made-up recording."""
    turns = [(("A", None), line, f"00:00:{i:02d}") for i, line in enumerate(lines)]
    return (key, f"Call {key}", None, "2025-03-01T10:00:00Z", "u", ("R", "r@example.com", "t"), [], turns)


def test_one_new_meeting_embeds_only_itself(spark, scratch):
    wh = Warehouse(spark, scratch)
    old = [meeting(1, "the budget", "is spent"), meeting(2, "links"), meeting(3)]
    ti.update_index(wh, spark.createDataFrame(old, MEETINGS))
    assert sorted(r.recording_id for r in ti.read_index(wh).collect()) == [1, 2]
    # The text of an indexed meeting has changed, but it isn't read again, unlike one that had no transcript.
    new = [meeting(1, "another text"), meeting(3, "late transcript"), meeting(4, "fresh")]
    ti.update_index(wh, spark.createDataFrame(new, MEETINGS))
    segment = spark.read.parquet(f"{wh.data_path('transcript_chunks')}/segment=1")
    assert sorted(r.recording_id for r in segment.collect()) == [3, 4]
    version = wh.current_path("meeting_ledger")
    ti.update_index(wh, spark.createDataFrame(new, MEETINGS))
    assert wh.current_path("meeting_ledger") == version
    ti.update_index(wh, spark.createDataFrame(new, MEETINGS), force=True)
    got = {r.recording_id: r.text for r in ti.read_index(wh).collect()}
    assert sorted(got) == [1, 2, 3, 4] and "another text" in got[1] and "links" in got[2]


def plain_search(chunks, question, k):
    """Every chunk scored against the question."""
    words = lambda t: set(re.findall(r"\w+", t.lower()))
    q, scored = words(question), []
    for key, no, text in chunks:
        c = words(text)
        if q & c:
            scored.append((-round(len(q & c) / math.sqrt(len(q) * len(c)), 6), key, no))
    return [(key, no, -s) for s, key, no in sorted(scored)[:k]]


def test_hits_equal_a_search_of_all_chunks(spark):
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    chunks = [(i // 3, i % 3, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 30)))) for i in range(400)] + [(900, 0, ""), (901, 0, None)]
    asked = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 8)))) for i in range(60)] + [(90, ""), (91, None), (92, "nobody said this")]
    index = ti.embed_chunks(spark.createDataFrame(chunks, "recording_id long, chunk_no int, text string")
                            .selectExpr("*", "'m' AS meeting", "'d' AS date", "'f' AS source_file"))
    got = {}
    for r in ti.search(index, spark.createDataFrame(asked, "question_id long, question string"), k=4).orderBy("question_id", "rank").collect():
        got.setdefault(r.question_id, []).append((r.recording_id, r.chunk_no, r.score))
    texts = [(a, b, t or "") for a, b, t in chunks]
    assert got == {i: hits for i, q in asked if (hits := plain_search(texts, q or "", 4))}


def test_a_common_word_is_not_compared_with_every_chunk(spark, monkeypatch):
    chunks = [(i, 0, f"client w{i % 100} " + " ".join(f"x{i}y{j}" for j in range(i % 40))) for i in range(300)]
    asked = [(i, f"client w{i}") for i in range(100)] + [(i, f"client {i}") for i in range(100, 200)]
    index = ti.embed_chunks(spark.createDataFrame(chunks, "recording_id long, chunk_no int, text string")
                            .selectExpr("*", "'m' AS meeting", "'d' AS date", "'f' AS source_file"))
    scored, pairs = ti._scored, []
    monkeypatch.setattr(ti, "_scored", lambda first, *more: pairs.append(first.count()) or scored(first, *more))
    got = {}
    for r in ti.search(index, spark.createDataFrame(asked, "question_id long, question string"), k=4).orderBy("question_id", "rank").collect():
        got.setdefault(r.question_id, []).append((r.recording_id, r.chunk_no, r.score))
    assert got == {i: plain_search(chunks, q, 4) for i, q in asked}
    assert sum(pairs) < 2000  # of 60,000


def test_status_counts_the_stored_index(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    status, chunks = jobs.index_status(spark, root).collect(), jobs.chunk_transcripts(spark, root).count()
    assert {r.total_chunks for r in status} == {chunks} == {sum(r.chunks for r in status)}
    assert all(r.embedded and r.chunks for r in status) and {r.pending for r in status} == {0}
