"""Encoding texts to byte-level BPE tokens and decoding them again."""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import read_documents
from tidemark.llm.merge_transducer import MergeTransducer
from tidemark.llm.pieces import id_lists, in_small_batches, split_words, tokenizer_file

# The split pattern that belongs to the rank files: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DECODE_STEP = 4096
REMEMBERED = 400_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of base64 text and number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Encoder:
    """Token ids of whole texts; what a word encodes to is remembered for the next one like it."""

    def __init__(self, content: bytes):
        self.transducer, self.split = MergeTransducer(read_ranks(content)), regex.compile(PATTERN).findall
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def _learn(self, known: dict[str, bytes], words: set[str], before: str) -> None:
        """Add the tokens of words with the text before them to those known."""
        new = {w: self.split(before + w) for w in words - known.keys()}
        parts = list({p for own in new.values() for p in own})
        ids = dict(zip(parts, self.transducer.encode_all([p.encode() for p in parts]), strict=True))
        known.update((w, b"".join([ids[p] for p in own])) for w, own in new.items())

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.first) + len(self.later) > REMEMBERED:
            self.first, self.later = {}, {}
        words = [split_words(t) for t in texts]
        self._learn(self.first, {w[0] for w in words}, "")
        self._learn(self.later, {x for w in words for x in w[1:]}, " ")
        return [np.frombuffer(self.first[w[0]] + b"".join(map(self.later.__getitem__, w[1:])), "<i4") for w in words]


@lru_cache(2)
def encoder(content: bytes) -> Encoder:
    """The encoder of a rank file, kept by the Python worker for its next task."""
    return Encoder(content)


def decode_stream(ids: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of ids; a character split between tokens waits for its last byte."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for part in ids:
        yield machine.decode(b"".join(map(tokens.__getitem__, part.tolist())))
    yield machine.decode(b"", final=True)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids``: the tokens of each row's text, without special tokens.

    The result equals that of the tokenizer the rank file belongs to, for any text. Null and
    empty texts have no tokens. Other columns are ignored, rows are kept one to one.
    """
    with open(rank_file, "rb") as file:
        content = file.read()

    def run(batches):
        encode = encoder(content)
        for batch in in_small_batches(batches):
            ids = encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], id_lists(ids)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the text that the ids stand for; null ids give an empty text.

    Bytes that form no character become U+FFFD; an id that the file lacks is an error.
    """
    with open(rank_file, "rb") as file:
        content = file.read()

    def run(batches):
        tokens = {i: t for t, i in read_ranks(content).items()}
        for batch in in_small_batches(batches):
            texts = []
            for row in batch["ids"]:
                ids = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
                texts.append("".join(decode_stream((ids[k:k + DECODE_STEP] for k in range(0, ids.size, DECODE_STEP)), tokens)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
