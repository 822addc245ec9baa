"""Removal of word sequences that an earlier document already holds.

A window is a run of consecutive words of one document. Exact grouping of all windows would
shuffle a record for each word of the corpus, though most windows occur once. A count-min
sketch decides which ones need it:

1. Each block of documents hashes its windows into the cells of a sketch with two rows. The
   sketch is cut into tiles; each tile adds up what the blocks sent and answers for which of
   their cells the total is two or more. A count can only be too high, so no repeat is lost.
2. Only windows whose cells are repeated in both rows are grouped, by a 96-bit hash and
   exactly, to find the smallest ``doc_id`` that holds each.

Cells grow with the corpus, so the share of needless windows in step 2 stays as it is.
"""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.blocks import MESSAGE, in_blocks, messages, mix, pack, read_documents, runs, text_bytes, unpack

TILE_CELLS = 1 << 24
ROWS = (0x51ED270B, 0x2545F491)
LAST = np.iinfo(np.int64).max
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _doc_ids(table: pa.Table) -> np.ndarray:
    """Document numbers; a null one counts as the latest."""
    return table["doc_id"].fill_null(LAST).to_numpy()


class _Windows:
    """Hashes of all windows of a block's documents, and where they start."""

    def __init__(self, table: pa.Table, width: int):
        self.words = [t.encode().split() for t in table["text"].to_pylist()]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        flat = np.fromiter(itertools.chain.from_iterable(self.words), object, int(self.lengths.sum()))
        hashed = pd.util.hash_array(flat, categorize=False) if flat.size else np.zeros(0, np.uint64)
        row = np.repeat(np.arange(len(self.words)), self.lengths)
        n = max(0, flat.size - width + 1)
        inside = row[:n] == row[width - 1:]
        self.start = np.flatnonzero(inside)
        self.doc = _doc_ids(table)[row[self.start]]
        self.first = self._combined(hashed, width, n, 0x9E3779B97F4A7C15)[inside]
        self.second = (self._combined(mix(hashed, 7), width, n, 0xC2B2AE3D27D4EB4F)[inside] >> np.uint64(32)).astype(np.uint32)

    @staticmethod
    def _combined(hashed: np.ndarray, width: int, n: int, factor: int) -> np.ndarray:
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total *= np.uint64(factor)
            total += hashed[k:k + n]
        return total ^ (total >> np.uint64(29))

    def cells(self, salt: int, tiles: int) -> np.ndarray:
        """Tile and cell of every window in one row of the sketch, as one number."""
        value = mix(self.first, salt)
        return (value >> np.uint64(24)) % np.uint64(tiles) * np.uint64(TILE_CELLS) + value % np.uint64(TILE_CELLS)


def _sketch(table: pa.Table, width: int, tiles: int) -> pa.Table:
    """One block's part of the sketch: for each tile, its cells in order, repeats included."""
    windows, block = _Windows(table, width), table["block"][0].as_py()
    out = []
    for row, salt in enumerate(ROWS):
        cells = np.sort(windows.cells(salt, tiles))
        tile = cells // np.uint64(TILE_CELLS)
        at = runs(tile)
        for a, b in zip(at[:-1], at[1:], strict=True):
            steps = np.diff(cells[a:b] % np.uint64(TILE_CELLS), prepend=np.uint64(0)).astype(np.uint32)
            out.append((row * tiles + int(tile[a]), block, pack(steps)))
    return messages(*zip(*out, strict=True)) if out else messages([], [], [])


def _merge(table: pa.Table) -> pa.Table:
    """Add up a tile of the sketch; tell each block which of its cells count two or more."""
    counts, sent = np.zeros(TILE_CELLS, np.uint8), table["body"].to_pylist()
    for body in sent:
        cells = np.cumsum(unpack(body, np.uint32)[0])
        at = runs(cells)
        own = cells[at[:-1]]
        counts[own] = np.minimum(counts[own] + np.minimum(np.diff(at), 2), 2)
    answers = [pack(np.packbits(counts[np.cumsum(unpack(body, np.uint32)[0])] > 1)) for body in sent]
    return messages(table["tile"], table["block"], answers)


def _suspects(table: pa.Table, answers: pa.Table, width: int, tiles: int, groups: int) -> pa.Table:
    """One block's windows that the sketch holds for repeated, with the smallest document of each."""
    if not table.num_rows:
        return messages([], [], [])
    windows = _Windows(table, width)
    told = dict(zip(answers["tile"].to_pylist(), answers["body"].to_pylist(), strict=True))
    repeated = np.ones(windows.start.size, bool)
    for row, salt in enumerate(ROWS):
        cells = windows.cells(salt, tiles)
        order = np.argsort(cells)
        tile = cells[order] // np.uint64(TILE_CELLS)
        at = runs(tile)
        for a, b in zip(at[:-1], at[1:], strict=True):
            bits = np.unpackbits(unpack(told[row * tiles + int(tile[a])], np.uint8)[0], count=int(b - a))
            repeated[order[a:b]] &= bits.astype(bool)
    first, second, doc = windows.first[repeated], windows.second[repeated], windows.doc[repeated]
    order = np.lexsort((doc, second, first, first % np.uint64(groups)))
    first, second, doc = first[order], second[order], doc[order]
    new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][:first.size]
    first, second, doc = first[new], second[new], doc[new]
    group = first % np.uint64(groups)
    at, block = runs(group), table["block"][0].as_py()
    spans = list(zip(at[:-1], at[1:], strict=True)) if first.size else []
    return messages([int(group[a]) for a, _ in spans], [block] * len(spans),
                    [pack(first[a:b], second[a:b], doc[a:b]) for a, b in spans])


def _earliest(table: pa.Table) -> pa.Table:
    """Group equal windows; tell each block which of its windows start in an earlier document elsewhere."""
    parts = [unpack(body, np.uint64, np.uint32, np.int64) for body in table["body"].to_pylist()]
    first, second, doc = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((doc, second, first))
    new = np.r_[True, (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])]
    least = np.empty_like(doc)
    least[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    ends = np.cumsum([p[0].size for p in parts])
    later = [np.flatnonzero(least[e - p[0].size:e] < p[2]) for p, e in zip(parts, ends, strict=True)]
    return messages(table["tile"], table["block"], [pack(p[0][i], p[1][i]) for p, i in zip(parts, later, strict=True)])


def _covered(windows: _Windows, answers: pa.Table, width: int) -> np.ndarray:
    """Whether each word of the block lies in a window that an earlier document holds."""
    order = np.lexsort((windows.doc, windows.second, windows.first))
    first, second, doc = windows.first[order], windows.second[order], windows.doc[order]
    new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][:first.size]
    at = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    hit = doc > doc[at][group] if at.size else np.zeros(0, bool)
    parts = [unpack(body, np.uint64, np.uint32) for body in answers["body"].to_pylist()]
    if parts and at.size:
        told = np.zeros(at.size, bool)
        key, low = (np.concatenate(x) for x in zip(*parts, strict=True))
        place = np.searchsorted(first[at], key)
        while place.size:  # equal first hashes stand together: step on to the one with the same second hash
            same = second[at][place] == low
            told[place[same]] = True
            place, low = place[~same] + 1, low[~same]
        hit |= told[group]
    edge = np.zeros(int(windows.lengths.sum()) + 1, np.int64)
    begins = windows.start[order[hit]]
    edge[begins] += 1
    np.subtract.at(edge, begins + width, 1)
    return np.cumsum(edge)[:-1] > 0


def _cut(table: pa.Table, answers: pa.Table, width: int) -> pa.Table:
    windows = _Windows(table, width)
    keep = (~_covered(windows, answers, width)).tolist()
    kept, at = [], 0
    for words in windows.words:
        kept.append(b" ".join(itertools.compress(words, keep[at:at + len(words)])))
        at += len(words)
    ends = np.r_[0, np.cumsum(keep)][np.r_[0, np.cumsum(windows.lengths)]]
    return pa.table({
        "doc_id": table["doc_id"], "n_words": pa.array(windows.lengths), "n_removed": pa.array(windows.lengths - np.diff(ends)),
        "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
        "kept_text": pa.array([x.decode() for x in kept], pa.string())})


def remove_repeated_windows(docs: DataFrame, width: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text``, one row per row of ``docs``.

    A word goes if a window of ``width`` words over it also starts in a document with a smaller
    ``doc_id``. Words are runs of characters other than space and the ASCII controls 9 to 13;
    kept words are joined by one space. Null and empty texts have no words. Rows that share a
    ``doc_id`` don't affect each other; a null ``doc_id`` counts as larger than all others.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    total = text_bytes(docs)
    tiles, groups = max(1, math.ceil(total / TILE_CELLS)), max(1, math.ceil(total / (16 << 20)))
    blocks = in_blocks(docs, total)
    sketch = blocks.groupBy("block").applyInArrow(lambda t: _sketch(t, width, tiles), MESSAGE)
    repeated = sketch.groupBy("tile").applyInArrow(_merge, MESSAGE)
    suspects = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        lambda t, a: _suspects(t, a, width, tiles, groups), MESSAGE)
    earlier = suspects.groupBy("tile").applyInArrow(_earliest, MESSAGE)
    return blocks.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(lambda t, a: _cut(t, a, width), RESULT)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document once 13-word passages of earlier documents are removed."""
    return remove_repeated_windows(read_documents(spark, folder)).drop("kept_text")
