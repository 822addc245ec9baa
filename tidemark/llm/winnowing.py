"""Document fingerprints by winnowing, in built-in functions only.

Every run of ``gram`` tokens is hashed; of each ``window`` neighbouring hashes the smallest is
kept, the rightmost of equal ones, with its position. Two texts that share a run of
``gram + window - 1`` tokens therefore share a fingerprint, wherever the run stands.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import read_documents, text_bytes

GRAM = 2
WINDOW = 4
SLICE_BYTES = 32 << 20
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese are written without spaces between words.
LETTER = r"[^\s\x{e00}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}\x{3400}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{3ffff}]"
WORD = f"(?<!{LETTER}){LETTER}{{1,24}}+(?!{LETTER})"
TOKEN = rf"(?=({WORD}|\S{{1,4}}))(?:{WORD}|\S)"
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1


def winnow(docs: DataFrame, text: str, out: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add ``out``: the selected hashes of column ``text``, each with its place, as one number.

    The upper 40 bits are the hash, the lower 24 count back from the largest place, so the
    smaller of two numbers has the smaller hash or, if equal, the later place. Tokens are words
    of up to 24 characters; in longer ones, and in scripts without spaces, a token of up to four
    characters starts at every character, so a copied passage has the same tokens anywhere. Texts with fewer tokens than ``gram`` are
    one run, those with fewer runs than ``window`` one window; null texts and texts without
    tokens have none. ``window`` is a power of two.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(1))
    docs = docs.withColumn("_tokens", tokens)
    runs = F.size("_tokens") - gram + 1

    def packed(i: Column) -> Column:
        run = F.xxhash64(*(F.get(F.col("_tokens"), i + k) for k in range(gram)))
        return run.bitwiseAND(F.lit(~PLACES)).bitwiseOR(F.lit(PLACES) - F.pmod(i, F.lit(PLACES + 1)))

    places = F.when(F.size("_tokens") > 0, F.sequence(F.lit(0), F.greatest(runs, F.lit(1)) - 1)).otherwise(F.array().cast("array<int>"))
    docs = docs.withColumn(out, F.transform(places, packed)).drop("_tokens")
    step = 1
    while step < window:  # minima of 2, 4, 8 ... neighbours
        docs = docs.withColumn(out, F.transform(out, lambda x, i: F.least(x, F.get(F.col(out), i + step))))
        step *= 2
    return docs.withColumn(out, F.array_distinct(F.slice(out, 1, F.greatest(F.size(out) - window + 1, F.lit(1)))))


def hashes(marks: str) -> Column:
    """The different hashes of a fingerprint, without their places."""
    return F.array_distinct(F.transform(marks, lambda x: F.shiftright(x, PLACE_BITS)))


def places(marks: str) -> Column:
    """Hash and token position of each selected run, in the order of the text."""
    return F.transform(marks, lambda x: F.struct(F.shiftright(x, PLACE_BITS).alias("hash"), (F.lit(PLACES) - x.bitwiseAND(F.lit(PLACES))).alias("position")))


def likeness(a: str, b: str) -> Column:
    """Shared hashes among all of two fingerprints; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    both = F.size(a) + F.size(b) - shared
    return F.when(both == 0, 1.0).otherwise(shared / both)


def in_slices(docs: DataFrame, total_bytes: int) -> DataFrame:
    """Deal rows out by ranges of ``doc_id`` with about equal text, such that each row's follower is in the same slice.

    Rows follow each other by descending ``doc_id``, null ones last, and the last by the first.
    The first rows of a slice also go to the one before it, as guests; these rows are looked up
    in a table of one row of numbers for each ``SLICE_BYTES`` of text.
    """
    own, slices = F.lit(0), 2 * math.ceil(total_bytes / SLICE_BYTES)
    if slices > 2:
        # A row counts once and once more for each mean length, so neither many rows nor long ones fill a slice.
        weight = 1 + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / F.lit(total_bytes / docs.count()))
        spread = docs.where("doc_id IS NOT NULL").select(F.explode(F.array_repeat("doc_id", weight.cast("int"))).alias("doc_id"))
        found = spread.agg(F.percentile_approx("doc_id", [k / slices for k in range(1, slices)], 20 * slices)).first()[0]
        borders = sorted(set(found or []))
        steps = F.lit([1 << k for k in reversed(range(len(borders).bit_length()))] or [0])
        own = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(  # binary search
            F.get(F.lit(borders or [0]), at + step - 1) <= F.col("doc_id"), step).otherwise(0))
    own = F.when(F.col("doc_id").isNull(), -1).otherwise(own)
    ranges = docs.groupBy(own.alias("_slice")).agg(F.max("doc_id").alias("_head"))
    down = Window.orderBy(F.desc("_slice"))  # one row per slice
    last = F.first("_slice").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = ranges.select(F.col("_slice").alias("_from"), F.coalesce(F.lag("_slice").over(down), last).alias("_before"), "_head")
    placed = docs.withColumn("_from", own).join(F.broadcast(heads), "_from")
    guest = F.when(F.col("doc_id").eqNullSafe(F.col("_head")), F.array(F.col("_from"), F.col("_before"))).otherwise(F.array("_from"))
    return placed.select(*docs.columns, F.posexplode(guest).alias("_guest", "_slice")).repartition("_slice")


def with_next(sliced: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, ``columns`` of the following row, to rows from ``in_slices``; equal numbers are ordered by text."""
    order = Window.partitionBy("_slice").orderBy("_guest", F.desc_nulls_last("doc_id"), "text")
    return sliced.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("_guest = 0").drop("_slice", "_guest")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of the text with its second half replaced by the next document's start.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. A null text is empty; rows are kept one to one; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    marked = winnow(in_slices(texts, text_bytes(docs)), "text", "marks").withColumn("own", hashes("marks")).drop("marks")
    rows = with_next(marked, ["text", "own"]).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next.text", F.lit(1), half))
    rows = rows.select("doc_id", "n_chars", "own", F.col("next.own").alias("following"), edited.alias("edited"))
    rows = winnow(rows.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "marks").withColumn("changed", hashes("marks"))

    def line(column: str) -> Column:
        return F.array_join(F.transform(column, lambda x: F.lower(F.substring(F.hex(x), -10, 10))), " ")

    return rows.select("doc_id", "n_chars", "edited_sha256", line("own").alias("fingerprint"), line("changed").alias("edited_fingerprint"),
                       likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they hold up when half a text is replaced."""
    return edited_fingerprints(read_documents(spark, folder))
