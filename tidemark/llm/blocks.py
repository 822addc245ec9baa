"""Splitting a corpus into blocks of bounded size that exchange packed messages.

De-duplication has to compare every passage with every other one, which takes one small
record per word or byte. Sent as rows these records would outweigh the texts many times
over. Here a task holds a block of whole documents, packs its records into one binary per
destination tile, and the tile answers with one packed binary per block. Both block and
tile numbers follow from the corpus size, so no task's share grows with the data.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 6 << 20
MESSAGE = "tile int, block int, body binary"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(docs: DataFrame, total_bytes: int, block_bytes: int = BLOCK_BYTES, carry: bool = False) -> DataFrame:
    """``doc_id, text, block``: every row with the block it belongs to; a null text is empty.

    ``carry`` adds ``row``, all columns but the text.

    The block depends on the row's content alone, so each pass finds the same documents.
    """
    blocks = max(1, math.ceil(total_bytes / block_bytes))
    rest = [F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")] if carry else []
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *rest, F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed binary; ``unpack`` needs their types in the same order."""
    sizes = np.array([a.size for a in arrays], np.int64).tobytes()
    return zstandard.compress(sizes + b"".join(np.ascontiguousarray(a).tobytes() for a in arrays), 1)


def unpack(body: bytes, *types) -> list[np.ndarray]:
    raw = zstandard.decompress(body)
    at, out = 8 * len(types), []
    for size, kind in zip(np.frombuffer(raw, np.int64, len(types)), types, strict=True):
        out.append(np.frombuffer(raw, kind, int(size), at))
        at += int(size) * np.dtype(kind).itemsize
    return out


def messages(tiles, blocks, bodies) -> pa.Table:
    return pa.table({"tile": pa.array(tiles, pa.int32()), "block": pa.array(blocks, pa.int32()),
                     "body": pa.array(bodies, pa.binary())})


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values, and the length of the array at the end."""
    if not sorted_values.size:
        return np.zeros(1, np.int64)
    return np.r_[0, np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, sorted_values.size]


def mix(values: np.ndarray, salt: int) -> np.ndarray:
    """A second hash of 64-bit hashes (multiply and fold, twice)."""
    x = (values ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
