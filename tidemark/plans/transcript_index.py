"""A stored index of transcript chunks that grows by new meetings, and exact search without all pairs.

A chunk's vector is the set of its words, as hashes; the cosine of two such sets is the number of
words in common over the root of the product of their sizes. All of it runs in built-in functions.

Each update writes the chunks of new recordings as a segment of its own. The ledger says which
segment holds a recording, so an update neither reads nor rewrites older ones, and indexing a
recording anew just points to another segment.

A search first scores the k shortest chunks that hold each word of a question. No other chunk with
only one word in common can be better. The k-th best of them tells how short any better chunk must
be for the words it can share, and only chunks that short are scored for their rarer words.
Questions with the same known words are answered together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.defaults import SYNCED_AT
from tidemark.operators import loads
from tidemark.plans import transcripts
from tidemark.session import workspace
from tidemark.sources.warehouse import Warehouse

CHUNK = "recording_id long, chunk_no int, text string, meeting string, date string, source_file string, vector array<long>, segment int"


def word_vector(text: Column) -> Column:
    """Hashes of a text's different words, in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}_]+"), "")
    return F.coalesce(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.array().cast("array<long>"))


def embed_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("vector", word_vector(F.col("text")))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = workspace(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def update_index(wh: Warehouse, meetings: DataFrame, synced_at: dt.datetime = SYNCED_AT, force: bool = False, size: int = 15) -> None:
    """Index recordings that have a transcript and aren't in the index yet, or all with ``force``.

    The segment is written before the ledger names it, so a stopped update leaves no trace and is
    done again by the next one."""
    stored = wh.read("meeting_ledger")
    ledger = transcripts.ingest_new_meetings(meetings, stored and stored.drop("segment"), synced_at, force)
    fresh = _stored(ledger.filter(~F.col("embedded")), "pending-meetings")
    if fresh.isEmpty():
        return
    segment = 0 if stored is None else stored.agg(F.max("segment")).first()[0] + 1
    docs = transcripts.render_transcripts(meetings.join(fresh.select("recording_id"), "recording_id", "left_semi"))
    embed_chunks(transcripts.chunk_transcripts(docs, size)).write.mode("overwrite").parquet(f"{wh.data_path('transcript_chunks')}/segment={segment}")
    loads.store_upsert(wh, "meeting_ledger", fresh.withColumns({"embedded": F.lit(True), "segment": F.lit(segment)}), ["recording_id"])


def read_index(wh: Warehouse) -> DataFrame:
    """The current chunks of all indexed recordings."""
    ledger = wh.read("meeting_ledger")
    if ledger is None:
        return wh.spark.createDataFrame([], CHUNK).drop("segment")
    chunks = wh.spark.read.schema(CHUNK).parquet(wh.data_path("transcript_chunks"))
    return chunks.join(ledger.select("recording_id", "segment"), ["recording_id", "segment"], "left_semi").drop("segment")


def _scored(pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Pairs of ``asked`` words and a chunk, with the words in common and how close that is.

    ``closeness`` orders chunks as their cosine does: of the question's length it leaves out, which is the same for all."""
    common = F.filter("asked", lambda w: F.array_contains("vector", w))  # few words are asked, so no set is built
    return (pairs.join(chunks, ["recording_id", "chunk_no"]).withColumns({"common": common, "shared": F.size(common)}).drop("vector")
            .withColumn("closeness", F.col("shared") * F.col("shared") / F.col("size")))


def search(index: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """For each ``question_id`` the k chunks whose words are most like the ``question``'s.

    Returns ``question_id, recording_id, chunk_no, text, meeting, date, score, rank``. Chunks
    without a word in common are no hits, equally similar ones come in the order of the index.
    The places of their words and what the first look finds are stored in the shared checkpoint folder."""
    questions = questions.select("question_id", word_vector(F.col("question")).alias("words"))
    chunks = index.select("recording_id", "chunk_no", "vector", F.size("vector").alias("size"))
    words = questions.select("words").distinct().select("words", F.explode("words").alias("word"))
    # Chunks hold many words that nobody asks for; the others are looked through three times.
    postings = _stored(chunks.select("recording_id", "chunk_no", "size", F.explode("vector").alias("word"))
                       .join(words.select("word").distinct(), "word", "left_semi"), "search-postings")
    held = postings.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    # Questions differ for a search only in the words that some chunk holds, here from the rarest on.
    known = _stored(words.join(held, "word").groupBy("words").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("held", "word"))), lambda w: w.word).alias("asked")), "search-words")
    asked = known.select("asked").distinct()

    def best(*order: str | Column) -> Column:
        return F.row_number().over(Window.partitionBy("asked").orderBy(*order, "recording_id", "chunk_no"))

    shortest = postings.withColumn("place", F.row_number().over(Window.partitionBy("word").orderBy("size", "recording_id", "chunk_no"))).filter(F.col("place") <= k)
    pairs = asked.select("asked", F.explode("asked").alias("word")).join(shortest, "word").select("asked", "recording_id", "chunk_no").distinct()
    ranked = _scored(pairs, chunks).withColumn("rank", best(F.col("closeness").desc())).filter(F.col("rank") <= k)
    first = _stored(ranked.drop("common"), "search-first")

    # With fewer than k chunks found, there are no others. A chunk whose rarest common word has ``left`` words from it on shares no more than these.
    reached = first.filter(F.col("rank") == k).select("asked", F.col("closeness").alias("reached"))
    left = F.size("asked") - F.col("place")
    open_words = reached.select("asked", "reached", F.posexplode("asked").alias("place", "word")).filter(left >= 2).select(
        "asked", "reached", "word", (left * left / F.col("reached") + 1e-6).alias("longest"))
    pairs = open_words.join(postings, "word").filter(F.col("size") <= F.col("longest")).select("asked", "reached", "word", "recording_id", "chunk_no")
    second = _scored(pairs, chunks).filter((F.col("common")[0] == F.col("word")) & (F.col("shared") >= 2) & (F.col("closeness") >= F.col("reached")))
    found = ["asked", "recording_id", "chunk_no", "size", "shared", "closeness"]
    settled = first.join(reached, "asked", "left").filter((F.col("shared") == 1) | F.col("reached").isNull())
    hits = settled.select(found).unionByName(second.select(found)).withColumn("rank", best(F.col("closeness").desc())).filter(F.col("rank") <= k)

    texts = hits.join(index.select("recording_id", "chunk_no", "text", "meeting", "date"), ["recording_id", "chunk_no"])
    score = F.round(F.col("shared") / F.sqrt(F.col("size").cast("double") * F.size("words")), 6)
    return questions.join(known, "words").join(texts, "asked").select(
        "question_id", "recording_id", "chunk_no", "text", "meeting", "date", score.alias("score"), "rank")
