"""Near-duplicate groups by SimHash, with a search that fits the fingerprints' own statistics.

Fingerprints that differ in at most ``distance`` bits are linked. If the 64 bits are split into
parts with thresholds t whose sum over t + 1 is ``distance`` + 1, a linked pair differs in at
most t bits in at least one part. Parts and thresholds are chosen from counts over all
fingerprints: correlated bits go together, and the thresholds are those for which dynamic
programming expects the least work. Equal parts with a threshold of 0 are one of the choices.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import read_documents, runs
from tidemark.llm.components import component_roots
from tidemark.session import workspace

BITS = 64
HASH_SEED = 42
BUCKET_ROWS = 100_000
LONG_RUN = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set if more than half of the text's shingle hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    windows = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) > shingle else [words]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = (digest(join(w), HASH_SEED) for w in windows)
    counts, n = np.zeros(BITS, np.int64), 0
    while (part := np.fromiter(itertools.islice(hashes, 1 << 18), ">u8")).size:
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
        n += part.size
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, print``: the fingerprint of each row as a signed number."""
    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "print": pa.array(prints, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, print long")


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype(">i8").view(np.uint8)).reshape(-1, BITS)


def together(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both of two bits, for all pairs of bits; one's own count on the diagonal."""
    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            x = _bits(batch["print"].to_numpy()).astype(np.float32)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.ravel()], pa.list_(pa.float64()))})

    rows = prints.select("print").mapInArrow(count, "counts array<double>").select(F.posexplode("counts")).groupBy("pos").sum("col")
    out = np.zeros(BITS * BITS)
    for pos, value in rows.collect():  # 4,096 rows
        out[pos] = value
    return out.reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Bits in groups of nearly equal size; each bit joins those it is most correlated with."""
    share = both.diagonal() / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    link = np.abs((both / total - np.outer(share, share)) / np.outer(spread, spread))
    left, out = list(range(BITS)), []
    for k in range(parts):
        own = [max(left, key=lambda b: link[b][left].sum())]
        left.remove(own[0])
        while len(own) < (BITS + k) // parts:
            own.append(max(left, key=lambda b: link[b][own].sum()))
            left.remove(own[-1])
        out.append(sorted(own))
    return out


def expected_work(bits: list[int], both: np.ndarray, total: int, distance: int) -> list[float]:
    """Rows and candidate pairs of a part for each threshold from -1 (unused) to ``distance``."""
    share = both.diagonal() / total
    spread = np.zeros(len(bits) + 1)  # chance that two fingerprints differ in so many of the bits
    spread[0] = 1.0
    for b in bits:
        differ = 2 * share[b] * (1 - share[b])
        spread = spread * (1 - differ) + np.r_[0, spread[:-1]] * differ
    within = np.cumsum(spread)
    return [0.0] + [total * math.comb(len(bits), t) + total * total / 2 * within[t] * math.comb(len(bits), t)
                    for t in range(distance + 1)]


def thresholds(work: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest threshold for each part such that those above -1 add up to ``distance`` + 1 steps."""
    best = {0: (0.0, [])}
    for costs in work:
        reach: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for step, more in enumerate(costs[:distance + 2 - used]):
                if used + step not in reach or cost + more < reach[used + step][0]:
                    reach[used + step] = (cost + more, [*chosen, step - 1])
        best = reach
    return best[distance + 1]


def search_plan(both: np.ndarray, total: int, distance: int) -> list[int]:
    """Bit masks to compare under: fingerprints within ``distance`` agree under at least one of them."""
    options = []
    for count in range(2, distance + 2):
        parts = correlated_parts(both, total, count)
        cost, chosen = thresholds([expected_work(p, both, total, distance) for p in parts], distance)
        options.append((cost, parts, chosen))
    _, parts, chosen = min(options, key=lambda x: x[0])
    return [sum(1 << (BITS - 1 - b) for b in bits if b not in free)
            for bits, t in zip(parts, chosen, strict=True) if t >= 0 for free in itertools.combinations(bits, t)]


def _compare(prints: np.ndarray, keys: np.ndarray, distance: int, split: bool = True) -> list[np.ndarray]:
    """Pairs within ``distance`` among rows of equal key, as two columns of row numbers."""
    order = np.argsort(keys, kind="stable")
    at = runs(keys[order])
    size, found = np.diff(at), []
    if split:  # pairs of a long run agree in one of more blocks than bits that may differ
        for r in np.flatnonzero(size > LONG_RUN).tolist():
            rows, blocks = order[at[r]:at[r + 1]], distance + 1
            for k in range(blocks):
                low, high = BITS * k // blocks, BITS * (k + 1) // blocks
                block = prints[rows] >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)
                found += [rows[x] for x in _compare(prints[rows], block, distance, split=False)]
        keep = np.repeat(size <= LONG_RUN, size)
        order, size = order[keep], size[size <= LONG_RUN]
    left = np.repeat(np.cumsum(size), size) - np.arange(order.size)  # rows to the end of the run, itself included
    rows, step = np.flatnonzero(left > 1), 1
    values = prints[order]
    while rows.size:
        near = rows[np.bitwise_count(values[rows] ^ values[rows + step]) <= distance]
        if near.size:
            found.append(np.stack([order[near], order[near + step]], 1))
        step += 1
        rows = rows[left[rows] > step]
    return found


def _roots(pairs: np.ndarray, size: int) -> np.ndarray:
    """The smallest row number that each row is connected with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        for side in (0, 1):
            np.minimum.at(new, pairs[:, side], low)
            np.minimum.at(new, root[pairs[:, side]], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links(prints: DataFrame, masks: list[int], total: int, distance: int) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints within ``distance``; no pair beyond is linked.

    Each bucket returns a star for every group it finds, never all pairs of the group.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    buckets = max(1, math.ceil(total * len(masks) / BUCKET_ROWS))
    keyed = prints.select("print", F.posexplode(F.array(*(F.lit(m).cast("long") for m in signed))).alias("mask", "bits")).select(
        "print", "mask", F.pmod(F.xxhash64("mask", F.col("print").bitwiseAND(F.col("bits"))), F.lit(buckets)).cast("int").alias("bucket"))
    wanted = np.array(masks, np.uint64)

    def compare(table: pa.Table) -> pa.Table:
        values, row = np.unique(table["print"].to_numpy().view(np.uint64), return_inverse=True)
        mask = table["mask"].to_numpy()
        found = []
        for m in np.unique(mask).tolist():
            own = np.unique(row[mask == m])
            found += [own[x] for x in _compare(values[own], values[own] & wanted[m], distance)]
        root = _roots(np.concatenate(found), values.size) if found else np.arange(values.size)
        moved = root != np.arange(values.size)
        return pa.table({"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)})

    return keyed.groupBy("bucket").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    The fingerprint of the lower-cased words (A-Z only) comes from the XXH64 hashes of their
    ``shingle``-word sequences, repeats included; shorter texts are one sequence, texts
    without words and null texts have fingerprint 0. Fingerprints that differ in at most
    ``distance`` bits are linked, and ``component_id`` is the smallest ``doc_id`` that links
    lead to, the row's own included (null if all are null). Rows with equal texts always
    share a component. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{folder}/prints")
    rows = spark.read.parquet(f"{folder}/prints")
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    total = distinct.count()
    masks = search_plan(together(distinct), total, distance) if total else [0]
    roots = component_roots(links(distinct, masks, total, distance), f"{folder}/components")
    placed = distinct.join(roots.selectExpr("a AS print", "b AS root"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    component = placed.join(placed.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("print", "component_id")
    return rows.join(component, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_documents(spark, folder))
