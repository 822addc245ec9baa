"""Packing documents into full sequences whose tokens keep a given mix of sources.

Each source's documents form a queue, cut wherever a sequence is full. The sequences are the
rounds of a deficit round-robin: in each, a source is due its share of the window and what it
is still owed from before; whole tokens go to those that are owed most, and the rest is carried
on. What each queue has given after any number of tokens has a closed form (the h smallest of
the moments at which tokens fall due), so every task continues the rounds, deficits included,
from wherever its own documents stand in their queues.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import read_documents
from tidemark.llm.byte_pair import PATTERN, read_ranks
from tidemark.llm.pieces import Remembered, in_small_batches, split_words, tokenizer_file
from tidemark.session import workspace

WINDOW = 2048
END_OF_TEXT = 1
BROADCAST_ROWS = 500_000
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Rounds:
    """How many tokens each queue has given when ``h`` tokens are packed.

    Queues last as long as their tokens and ``weights`` allow; once one is empty, the others
    share its part by their weights. Between two such moments the mix is constant.
    """

    def __init__(self, sizes: list[int], weights: list[float] | None = None):
        left, weight = np.array(sizes, np.int64), np.array(weights or [max(s, 1) for s in sizes], float)
        self.total, self.begin, self.given, self.phase = int(left.sum()), [0], [np.zeros_like(left)], []
        while left.any():
            lasts = np.where(left > 0, left / weight, np.inf)
            part = np.minimum(left, np.rint(weight * lasts.min()).astype(np.int64))
            part[lasts <= lasts.min() * (1 + 1e-12)] = left[lasts <= lasts.min() * (1 + 1e-12)]
            self.phase.append(part)
            self.begin.append(self.begin[-1] + int(part.sum()))
            self.given.append(self.given[-1] + part)
            left = left - part

    @staticmethod
    def _due(part: np.ndarray, packed: np.ndarray) -> np.ndarray:
        """Tokens given by each queue within a phase: the first ``packed`` ones to fall due."""
        live = np.flatnonzero(part)
        size, out = part[live].astype(float), np.zeros((packed.size, part.size), np.int64)
        count = np.minimum(np.floor(packed[:, None] / part.sum() * size + 0.5), size)
        rows = np.arange(packed.size)
        while True:
            last = np.where(count > 0, (count - 0.5) / size, -np.inf)
            following = np.where(count < size, (count + 0.5) / size, np.inf)
            # Of equal moments the first queue's comes first.
            latest = live.size - 1 - last[:, ::-1].argmax(1)
            earliest = following.argmin(1)
            more = packed - count.sum(1)
            a, b = last[rows, latest], following[rows, earliest]
            swap = (more == 0) & ((b < a) | ((b == a) & (earliest < latest)))
            if not (swap.any() or more.any()):
                break
            np.subtract.at(count, (rows, latest), ((more < 0) | swap).astype(float))
            np.add.at(count, (rows, earliest), ((more > 0) | swap).astype(float))
        out[:, live] = count.astype(np.int64)
        return out

    def __call__(self, packed: np.ndarray) -> np.ndarray:
        packed = np.minimum(packed, self.total)
        phase = np.clip(np.searchsorted(self.begin, packed, "right") - 1, 0, max(0, len(self.phase) - 1))
        out = np.zeros((packed.size, len(self.given[0])), np.int64)
        for k in np.unique(phase).tolist() if self.phase else []:
            own = phase == k
            out[own] = self.given[k] + self._due(self.phase[k], packed[own] - self.begin[k])
        return out

    def sequence_of(self, queue: int, token: int, window: int) -> int:
        """The sequence that takes a queue's token with this number."""
        low, high = 0, max(0, -(-self.total // window) - 1)
        while low < high:
            middle = (low + high) // 2
            if self(np.array([(middle + 1) * window]))[0, queue] > token:
                high = middle
            else:
                low = middle + 1
        return low


class Encoder:
    """Ids of whole texts by a rank file, remembered by word; names of special tokens are ordinary text."""

    def __init__(self, content: bytes):
        library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})

        def encode(text: str) -> bytes:
            return np.array(library.encode_ordinary(text), "<i4").tobytes()

        self.first, self.later = encode, Remembered(lambda word: encode(" " + word), 250_000)

    def __call__(self, text: str, end: int) -> np.ndarray:
        first, *later = split_words(text)
        return np.frombuffer(self.first(first) + b"".join(map(self.later.__getitem__, later)) + end.to_bytes(4, "little"), "<i4")


@lru_cache(2)
def encoder(content: bytes) -> Encoder:
    """The encoder of a rank file, kept by the Python worker for its next task."""
    return Encoder(content)


def queued_tokens(docs: DataFrame, rank_file: str, end: int) -> DataFrame:
    """``doc_id, source, part, ahead, size, ids``: each row's tokens, and how many tokens of
    its source stand before it in the same ``part`` (the task that encoded it)."""
    with open(rank_file, "rb") as file:
        content = file.read()

    def run(batches):
        encode, part, queued = encoder(content), TaskContext.get().partitionId(), {}
        for batch in in_small_batches(batches):
            ids, ahead, sources = [encode(t or "", end) for t in batch["text"].to_pylist()], [], batch["source"].to_pylist()
            for source, own in zip(sources, ids, strict=True):
                ahead.append(queued.get(source, 0))
                queued[source] = ahead[-1] + own.size
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([part] * len(ids), pa.int32()), pa.array(ahead, pa.int64()),
                 pa.array([x.size for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "source", "part", "ahead", "size", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text").mapInArrow(
        run, "doc_id long, source string, part int, ahead long, size long, ids binary")


def _pieces(rows: list[tuple], queue: int, rounds: Rounds, window: int) -> list[tuple]:
    """Cut documents that follow each other in a queue where the sequences end."""
    first = rounds.sequence_of(queue, rows[0][1], window)
    last = rounds.sequence_of(queue, rows[-1][1] + rows[-1][2].size - 1, window)
    given = rounds(np.arange(first, last + 2) * window)
    ends, ahead = given[1:, queue], np.diff(given, axis=0)[:, :queue].sum(1)
    out, k = [], 0
    for doc, begin, ids in rows:
        at = 0
        while at < ids.size:
            while ends[k] <= begin + at:
                k += 1
            size = int(min(ids.size - at, ends[k] - begin - at))
            out.append((doc, at, size, ids[at:at + size].tobytes(), ids.size, first + k, int(ahead[k] + begin + at - given[k, queue])))
            at += size
    return out


def pack(docs: DataFrame, rank_file: str, window: int = WINDOW, weights: dict[str | None, float] | None = None,
         end: int = END_OF_TEXT) -> DataFrame:
    """Pieces of documents with their places in sequences of ``window`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: ``length`` tokens
    from ``start`` of a document of ``doc_tokens`` (with the ``end`` token after its text)
    stand at ``offset`` of a sequence; ``ids`` holds them as little-endian 32-bit numbers. All
    sequences but the last are full. ``weights`` gives the sources' shares, their token counts
    by default, so that every sequence mixes them as the corpus does; sources it doesn't name
    weigh 1. A null text is empty and takes one token; rows without a source share a queue;
    repeated rows are packed each. One number per source is held in each task. An empty table
    gives an empty result.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "packing")
    queued_tokens(docs, rank_file, end).write.parquet(folder)  # parts and places stay as they are from here on
    rows = spark.read.parquet(folder)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    totals = sorted(map(tuple, rows.groupBy("source").agg(F.sum("size")).collect()), key=lambda x: (x[0] is not None, x[0]))
    queues = {source: k for k, (source, _) in enumerate(totals)}
    rounds = Rounds([n for _, n in totals], weights and [weights.get(source, 1.0) for source, _ in totals])

    def run(batches):
        for batch in batches:
            by_queue: dict[int, list[tuple]] = {}
            for doc, source, begin, ids in zip(batch["doc_id"].to_pylist(), batch["source"].to_pylist(), batch["begin"].to_pylist(),
                                               batch["ids"], strict=True):
                by_queue.setdefault(queues[source], []).append((doc, begin, np.frombuffer(ids.as_buffer(), "<i4")))
            out = []
            for queue, own in by_queue.items():
                own.sort(key=lambda x: x[1])
                step = [0, *(i for i in range(1, len(own)) if own[i][1] > own[i - 1][1] + own[i - 1][2].size), len(own)]
                for a, b in zip(step[:-1], step[1:], strict=True):  # stretches without a gap
                    out += _pieces(own[a:b], queue, rounds, window)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                             ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    if parts.count() <= BROADCAST_ROWS:  # about 100 bytes each; the join is the same without it, but sorts all tokens
        parts = F.broadcast(parts)
    placed = rows.alias("r").join(parts.alias("p"), (F.col("r.part") == F.col("p.part")) & F.col("r.source").eqNullSafe(F.col("p.source")))
    return placed.select("doc_id", "r.source", (F.col("ahead") + F.col("earlier")).alias("begin"), "ids").mapInArrow(run, PIECE)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in 2,048-token sequences, with a checksum of their ids."""
    return pack(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
