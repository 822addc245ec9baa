"""Removal of line blocks that a later document shares with an earlier one.

Documents that overlap are found through runs of lines that are just long enough to be removed:
from each line on, and up to each line. Every line of a shared block is in such a run, and each
run leads to the first document that has it. It leads to one document only, so groups of copies
give no pairs among themselves. Each pair is aligned by patience diff, and aligned blocks go from
the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import read_documents

MIN_CHARS = 50
SHARES = 64
MATCHES = 1 << 16
LAST = (1 << 63) - 1
BASE = 0x9E3779B97F4A7C15


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, which are ordered by their second number, that rises in the first."""
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(ends, i)
        before[k] = last[at - 1] if at else -1
        ends[at:at + 1], last[at:at + 1] = [i], [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def _common_lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each start of ``b``, 64 places at a time."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    every = free = (1 << len(b)) - 1
    for x in a:
        if hit := free & places.get(x, 0):
            free = (free + hit | free - hit) & every
    bits = np.frombuffer((every ^ free).to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.r_[0, np.cumsum(np.unpackbits(bits, count=len(b), bitorder="little"), dtype=np.int64)]


def longest_common(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence; texts with many equal lines are halved until few pairs are left."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        low, high, start, end = todo.pop()
        where: dict[int, list[int]] = {}
        for i in range(high - 1, low - 1, -1):
            where.setdefault(a[i], []).append(i)
        if high - low < 2 or sum(len(where.get(x, ())) for x in b[start:end]) <= MATCHES:
            out += _rising([(i, j) for j in range(start, end) for i in where.get(b[j], ())])
            continue
        half = (low + high) // 2
        ahead, behind = _common_lengths(a[low:half], b[start:end]), _common_lengths(a[half:high][::-1], b[start:end][::-1])
        cut = start + int(np.argmax(ahead + behind[::-1]))
        todo += [(low, half, start, cut), (half, high, cut, end)]
    return sorted(out)


def aligned(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Patience diff: places of equal lines in two texts, rising in both.

    Lines that are unique in both texts are matched first; what lies between two of them is
    aligned in the same way, and equal lines at its edges are matched as they stand. Where no
    line is unique in both, the longest common subsequence is matched.
    """
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        low, high, start, end = todo.pop()
        while low < high and start < end and a[low] == b[start]:
            out.append((low, start))
            low, start = low + 1, start + 1
        while low < high and start < end and a[high - 1] == b[end - 1]:
            high, end = high - 1, end - 1
            out.append((high, end))
        if low == high or start == end:
            continue
        in_a, in_b = Counter(a[low:high]), Counter(b[start:end])
        place = {a[i]: i for i in range(low, high) if in_a[a[i]] == 1}
        chain = _rising([(place[b[j]], j) for j in range(start, end) if in_b[b[j]] == 1 and b[j] in place])
        for i, j in chain:
            todo.append((low, i, start, j))
            out.append((i, j))
            low, start = i + 1, j + 1
        if chain:
            todo.append((low, high, start, end))
        else:
            out += [(low + i, start + j) for i, j in longest_common(a[low:high], b[start:end])]
    return sorted(out)


def shared_blocks(a: Sequence[int], b: Sequence[int], sizes: Sequence[int], least: int) -> list[tuple[int, int]]:
    """Stretches of ``b`` aligned without a gap with ``a`` that have at least ``least`` characters."""
    blocks: list[list[int]] = []
    for i, j in aligned(a, b):
        if blocks and blocks[-1][1] == j and blocks[-1][2] == i:
            blocks[-1][1:] = [j + 1, i + 1]
        else:
            blocks.append([j, j + 1, i + 1])
    return [(x, y) for x, y, _ in blocks if sum(sizes[x:y]) >= least]


def shortest_runs(hashes: np.ndarray, sizes: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shortest runs of ``least`` characters from and up to each line, and the text each is in.

    ``hashes`` and ``sizes`` hold the lines of all texts, ``counts`` how many each text has.
    """
    text, edge = np.repeat(np.arange(counts.size), counts), np.r_[0, np.cumsum(counts)]
    total, at = np.r_[0, np.cumsum(sizes, dtype=np.int64)], np.arange(hashes.size)
    end = np.searchsorted(total, total[:-1] + least)
    start = np.searchsorted(total, total[1:] - least, "right") - 1
    onward, back = end <= edge[text + 1], start >= edge[text]
    back &= end[start] != at + 1  # else it is also the run from its first line on
    start, end = np.r_[at[onward], start[back]], np.r_[end[onward], at[back] + 1]
    # Sums of hashes times powers of an odd number, which has an inverse, don't depend on the place.
    power, inverse = (np.cumprod(np.r_[np.uint64(1), np.full(hashes.size, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 1 << 64)))
    summed = np.r_[np.uint64(0), np.cumsum(hashes.view(np.uint64) * power[:-1])]
    return ((summed[end] - summed[start]) * inverse[start]).view(np.int64), np.r_[text[onward], text[back]]


def _runs(batches):
    for batch in batches:
        hashes, sizes = (batch[c].flatten().to_numpy() for c in ("hashes", "sizes"))
        run, text = shortest_runs(hashes, sizes, batch["hashes"].value_lengths().to_numpy(), MIN_CHARS)
        yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(text)), pa.array(run)], ["doc", "run"])


def _blocks(batches):
    for batch in batches:
        at, doc, start, end = [], batch["doc"], [], []
        for k, (a, b, sizes) in enumerate(zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["sizes"].to_pylist(), strict=True)):
            for x, y in shared_blocks(a, b, sizes, MIN_CHARS):
                at.append(k)
                start.append(x)
                end.append(y)
        yield pa.RecordBatch.from_arrays([doc.take(pa.array(at, pa.int32())), batch["first"].take(pa.array(at, pa.int32())),
                                          pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["doc", "first", "start", "end"])


def remove_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the line blocks of earlier documents, and ``_lines``, what was done to each row.

    ``_lines`` has ``n_lines``, ``n_removed`` and ``overlaps``, the earlier documents a row was
    cut against. Lines end at ``\\n``. A block counts from ``MIN_CHARS`` characters on, so a short
    phrase in common stays. Documents are ordered by ``doc_id``; a null one comes last, and of
    different texts with one ``doc_id`` an arbitrary but fixed one counts as earlier. Repeated
    rows are one document and stay alike. Null and empty texts have one empty line and stay.
    """
    def marked(part: DataFrame) -> DataFrame:
        name = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.xxhash64("text").alias("tag"))
        return part.withColumn("_doc", name).withColumn("_split", F.split(F.coalesce("text", F.lit("")), "\n"))

    lines = marked(docs.select("doc_id", "text")).select(
        F.col("_doc").alias("doc"), F.transform("_split", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform("_split", lambda x: F.char_length(x)).alias("sizes"))
    # A run may stand in most documents, so it and the first one are dealt out to up to SHARES tasks by the later ones.
    each = lines.mapInArrow(_runs, "doc struct<id: long, tag: long>, run long").withColumn("share", F.pmod(F.xxhash64("doc"), F.lit(SHARES)).cast("int"))
    found = (each.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.bit_or(F.expr("shiftleft(1L, share)")).alias("shares"))
             .where("first < last").select("run", "first", F.explode(F.filter(
                 F.sequence(F.lit(0), F.lit(SHARES - 1)), lambda k: F.getbit("shares", k) == 1)).alias("share")))
    pairs = each.join(found, ["run", "share"]).where("first < doc").select("doc", "first", "share").distinct()
    firsts = pairs.select("first", "share").distinct().join(lines.select(F.col("doc").alias("first"), F.col("hashes").alias("a")), "first")
    blocks = (pairs.join(lines.select("doc", F.col("hashes").alias("b"), "sizes"), "doc")
              .join(firsts, ["first", "share"]).select("doc", "first", "a", "b", "sizes")
              .mapInArrow(_blocks, "doc struct<id: long, tag: long>, first struct<id: long, tag: long>, start int, end int"))
    cuts = blocks.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("_cuts"), F.collect_set("first.id").alias("_with"))
    joined = marked(docs).join(cuts.withColumnRenamed("doc", "_doc"), "_doc", "left")
    kept = F.filter("_split", lambda x, i: ~F.exists("_cuts", lambda c: (i >= c["start"]) & (i < c["end"])))
    joined = joined.withColumn("_kept", F.when(F.col("_cuts").isNotNull(), kept))
    summary = F.struct(F.size("_split").cast("long").alias("n_lines"),
                       F.when(F.col("_kept").isNull(), 0).otherwise(F.size("_split") - F.size("_kept")).cast("long").alias("n_removed"),
                       F.coalesce(F.array_sort("_with"), F.array().cast("array<long>")).alias("overlaps"))
    text = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns), summary.alias("_lines"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that an earlier one has in the same order, and what is left of the text."""
    return remove_shared_lines(read_documents(spark, folder)).select(
        "doc_id", "_lines.n_lines", "_lines.n_removed", "_lines.overlaps", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
