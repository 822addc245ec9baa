"""Which tokens of two tokenizers stand for each other, by where they end in the text.

Both tokenizers cut the same bytes. Where a token of each ends at one place, the text falls into
groups that cover the same bytes, and the two tokens that end there are linked. How often a link
joins the same two ids in the whole corpus tells how well a vocabulary can be carried over.

A batch of texts is worked on as Arrow arrays: lists of ids are flattened beside the numbers of
their documents, running sums of token lengths give the ends, a hash join on document and end finds
the links, and a grouping counts them. Spark adds up the counts of all batches and sends each one the
totals of the pairs it has.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import read_documents
from tidemark.llm.byte_pair import PATTERN, read_ranks
from tidemark.llm.pieces import id_lists, tokenizer_file
from tidemark.session import workspace

BATCH_BYTES = 4 << 20
# Rows are documents, with ``links``, or pairs of ids, with ``pair``.
LINKED = "block long, doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, links binary, pair int, a int, b int, n long"
SCHEMA = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[kind])
                    for name, kind in map(str.split, LINKED.split(","))])
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """Ids of the same texts by a rank file (A) and a piece model (B), and the bytes of each id.

    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, rank_file: bytes, piece_model: bytes):
        ranks = read_ranks(rank_file)
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        own = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            own[i] = token
        pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        self.bytes_a, self.bytes_b = pa.array(own, pa.binary()), pa.array(pieces, pa.binary())
        names = [[str(i) for i in range(n)] for n in (len(own), len(pieces))]
        # Each id as it is written in a group list: before another of its kind, and last of its kind.
        self.written = pa.array([n + end for kind, ends in zip(names, (",|", ",;"), strict=True) for end in ends for n in kind])

    def __call__(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of a space and each text, by both; empty texts have none."""
        return (id_lists([np.array(self.library.encode_ordinary(" " + t) if t else [], np.int32) for t in texts]),
                id_lists([np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]))


@lru_cache(1)
def tokenizers(rank_file: bytes, piece_model: bytes) -> Tokenizers:
    """Kept by the Python worker for its next task."""
    return Tokenizers(rank_file, piece_model)


def _bounds(joined: pa.Array, places: np.ndarray) -> tuple[list[int], bytes]:
    """Where the values at ``places`` begin in the bytes of all values, and these bytes."""
    if not len(joined):
        return [0] * places.size, b""
    return np.frombuffer(joined.buffers()[1], np.int32)[places].tolist(), joined.buffers()[2].to_pybytes()


def _equal(lists: pa.ListArray, token_bytes: pa.Array, texts: list[str]) -> list[bool]:
    """Whether each list's tokens give a space and the text, byte for byte."""
    at, data = _bounds(pc.take(token_bytes, pc.list_flatten(lists)), lists.offsets.to_numpy())
    return [data[a:b] == (b" " + text.encode() if text else b"") for a, b, text in zip(at[:-1], at[1:], texts, strict=True)]


def _ends(lists: pa.ListArray, token_bytes: pa.Array, name: str) -> pa.Table:
    """Each token's id, number in the batch, document, and end in the document's bytes."""
    ids, doc = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ends = pc.cumulative_sum(pc.take(pc.binary_length(token_bytes), ids).cast(pa.int64()))
    before = pa.array(np.r_[0, ends.to_numpy()][lists.offsets.to_numpy()[:-1]])
    return pa.table({"doc": doc, "end": pc.subtract(ends, pc.take(before, doc)), name: ids, f"{name}_row": pa.array(np.arange(len(ids), dtype=np.int32))})


def _group_hashes(a: pa.Array, b: pa.Array, last_a: np.ndarray, last_b: np.ndarray, sizes: np.ndarray, both: Tokenizers) -> list[str]:
    """Hash of each document's groups, written as ``a1,a2|b1;a3|b2,b3``; the k-th one ends with tokens ``last_a[k]`` and ``last_b[k]``."""
    mark_a, mark_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    mark_a[last_a], mark_b[last_b] = True, True
    # A group's A tokens come first, so each token is shifted by the other kind's tokens before it.
    place_a = np.arange(len(a)) + np.r_[0, last_b + 1][np.cumsum(mark_a) - mark_a]
    place_b = np.arange(len(b)) + np.r_[last_a + 1, 0][np.cumsum(mark_b) - mark_b]
    order, names_a, names_b = np.empty(len(a) + len(b), np.int64), len(both.bytes_a), len(both.bytes_b)
    order[place_a] = a.to_numpy() + mark_a * names_a
    order[place_b] = b.to_numpy() + mark_b * names_b + 2 * names_a
    text = pc.take(both.written, pa.array(order))
    at, data = _bounds(text, np.r_[0, np.cumsum(sizes)])
    return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(at[:-1], at[1:], strict=True)]


def align_batch(doc_ids: pa.Array, texts: list[str | None], both: Tokenizers) -> tuple[pa.Table, pa.Table]:
    """The documents' counts, group hashes and links, and how often each pair of ids is linked.

    ``links`` holds for each link the number of its pair as a little-endian 32-bit number.
    """
    texts = [t or "" for t in texts]
    ids_a, ids_b = both(texts)
    same = [x and y for x, y in zip(_equal(ids_a, both.bytes_a, texts), _equal(ids_b, both.bytes_b, texts), strict=True)]
    if not all(same):
        ids_a, ids_b = both([t if ok else "" for t, ok in zip(texts, same, strict=True)])
    a, b = _ends(ids_a, both.bytes_a, "a"), _ends(ids_b, both.bytes_b, "b")
    links = a.join(b, ["doc", "end"], join_type="inner", use_threads=False)
    pair = pc.add(pc.multiply(links["a"].cast(pa.int64()), len(both.bytes_b)), links["b"]).combine_chunks().dictionary_encode()
    counts = pa.table({"pair": pair.indices}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
    linked_a, linked_b = np.divmod(pair.dictionary.to_numpy()[counts["pair"].to_numpy()], len(both.bytes_b))
    # The join gives links in any order; from here on they stand as in the texts.
    row_b, row_pair = np.full(a.num_rows, -1), np.zeros(a.num_rows, "<i4")
    row_b[links["a_row"].to_numpy()], row_pair[links["a_row"].to_numpy()] = links["b_row"].to_numpy(), pair.indices.to_numpy()
    last_a = np.flatnonzero(row_b >= 0)
    size_a, size_b = np.diff(ids_a.offsets.to_numpy()), np.diff(ids_b.offsets.to_numpy())
    n_links = np.bincount(links["doc"].to_numpy(), minlength=len(texts))
    held = pa.py_buffer(row_pair[last_a].tobytes())
    documents = pa.table({
        "doc_id": doc_ids, "n_a": size_a, "n_b": size_b, "n_links": n_links,
        "groups_sha256": _group_hashes(pc.list_flatten(ids_a), pc.list_flatten(ids_b), last_a, row_b[last_a], size_a + size_b, both),
        "links": pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((np.r_[0, np.cumsum(n_links)] * 4).astype(np.int32)), held])})
    return documents, pa.table({"pair": counts["pair"], "a": linked_a, "b": linked_b, "n": counts["count_all"]})


def _slices(batch: pa.RecordBatch):
    """Rows in runs of about BATCH_BYTES of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    edges = [0, *(np.flatnonzero(np.diff(size // BATCH_BYTES)) + 1).tolist(), batch.num_rows]
    return [batch.slice(x, y - x) for x, y in zip(edges[:-1], edges[1:], strict=True) if y > x]


def _summed(documents: pa.Table, totals: pa.Table) -> pa.Table:
    """Adds up, over each document's links, what their pairs have in the whole corpus."""
    links = np.frombuffer(b"".join(documents["links"].to_pylist()), "<i4")
    ends, pair = np.r_[0, np.cumsum(documents["n_links"].to_numpy())], totals["pair"].to_numpy()
    out = documents.select(["doc_id", "n_a", "n_b", "n_links", "n_links", "groups_sha256"]).rename_columns(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    for place, (name, value) in enumerate((("n_best", "best"), ("count_sum", "total")), 5):
        of_pair = np.zeros(pair.max(initial=-1) + 1, np.int64)
        of_pair[pair] = totals[value].to_numpy()
        out = out.add_column(place, name, pa.array(np.diff(np.r_[0, np.cumsum(of_pair[links])][ends])))
    return out


def link_tokens(docs: DataFrame, rank_file: str, piece_model: str) -> DataFrame:
    """Aligned texts, stored: a row for each document, and one for each pair of ids that a batch of
    documents (a ``block``) links, with how often it does."""
    content = []
    for path in (rank_file, piece_model):
        with open(path, "rb") as file:
            content.append(file.read())

    def run(batches):
        both, block = tokenizers(*content), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _slices(batch):
                for table in align_batch(part["doc_id"], part["text"].to_pylist(), both):
                    columns = {"block": pa.array(np.full(table.num_rows, block)), **{c: table[c] for c in table.column_names}}
                    missing = pa.nulls(table.num_rows)
                    yield from pa.table([columns.get(f.name, missing) for f in SCHEMA], SCHEMA.names).cast(SCHEMA).combine_chunks().to_batches()
                block += 1

    folder = workspace(docs.sparkSession, "alignment")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, LINKED).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def pair_counts(linked: DataFrame) -> DataFrame:
    """``a, b, total, best``: how often two ids are linked in all texts, and whether no other ``a`` is
    linked to ``b`` more often. This maps one vocabulary to the other."""
    pairs = linked.where("pair IS NOT NULL").groupBy("a", "b").agg(F.sum("n").alias("total"))
    return pairs.withColumn("best", (F.col("total") == F.max("total").over(Window.partitionBy("b"))).cast("int"))


def align_tokens(docs: DataFrame, rank_file: str, piece_model: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``, one row per row of ``docs``.

    Texts are encoded with a space before them, which the piece model adds by itself. ``n_best``
    counts the links whose pair is the most frequent one of its B id, ``count_sum`` adds up how
    often the links' pairs occur in the corpus. A text that is null or empty, or whose tokens of
    either kind don't give it back byte for byte, has no tokens: zeros and an empty hash. Repeated
    rows count each; an empty table gives an empty result.
    """
    linked = link_tokens(docs, rank_file, piece_model)
    own = linked.where("pair IS NOT NULL").select(F.col("block").alias("batch"), "pair", "a", "b")
    totals = own.join(pair_counts(linked), ["a", "b"]).select("batch", "pair", "total", "best")
    documents = linked.where("links IS NOT NULL").select("block", "doc_id", "n_a", "n_b", "n_links", "links", "groups_sha256")
    return documents.groupBy("block").cogroup(totals.groupBy("batch")).applyInArrow(_summed, ALIGNED)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece vocabulary meet in every document."""
    return align_tokens(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
