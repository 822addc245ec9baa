"""Quality decisions from rule statistics by an isolation forest.

The forest splits random statistics at random values. Documents with common statistics need
many splits to stand alone, odd ones few. Labelled documents decide how few is too few, and
which statistics to split by: one that is odd in good documents too only hides the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import mix, read_documents, runs
from tidemark.llm.labelled import labelled_rows
from tidemark.llm.pieces import in_small_batches

SPACES, SYMBOLS, DIGITS, STOPS = b" \t\n\r\x0b\f", b"#*$%&|<>", b"0123456789", b".!?"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_digits", "n_stops"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LABELLED_ROWS = 20_000


def _removed(data: bytes, letters: bytes) -> int:
    return len(data) - len(data.translate(None, letters))


def _repeat_words(words: list[list[bytes]]) -> np.ndarray:
    """Words of each text in 3-word windows that the text holds at least twice."""
    sizes = np.array([len(w) for w in words], np.int64)
    flat = np.fromiter((x for w in words for x in w), object, int(sizes.sum()))
    if flat.size < 3:
        return np.zeros(len(words), np.int64)
    row, hashed = np.repeat(np.arange(sizes.size), sizes), pd.util.hash_array(flat, categorize=False)
    key = mix(mix(mix(hashed[:-2], 1) + hashed[1:-1], 2) + hashed[2:], 3) + row[:-2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    start = np.flatnonzero(row[:-2] == row[2:])
    order = start[np.argsort(key[start])]
    size = np.diff(runs(key[order]))
    again = order[np.repeat(size > 1, size)] if order.size else order
    covered = np.zeros(flat.size, bool)
    for k in range(3):
        covered[again + k] = True
    return np.bincount(row[covered], minlength=sizes.size)


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``COUNTS`` for each text."""
    data = [(t or "").encode() for t in texts]
    words, out = [d.split() for d in data], np.zeros((len(texts), len(COUNTS)), np.int64)
    for i, (text, raw) in enumerate(zip(texts, data, strict=True)):
        lines = [x for x in raw.split(b"\n") if x.strip()]
        out[i] = (len(words[i]), len(text or "") - _removed(raw, SPACES), _removed(raw, SYMBOLS), len(lines) - len(set(lines)), 0,
                  len(lines), _removed(raw, DIGITS), _removed(raw, STOPS))
    out[:, 4] = _repeat_words(words)
    return out


def features(counts: np.ndarray) -> np.ndarray:
    """Statistics as shares, which texts of any length can be compared by."""
    words, chars, symbols, same, repeat, lines, digits, stops = np.maximum(counts, 0).astype(float).T
    some = np.maximum(words, 1)
    return np.stack([chars / some, symbols / some, same / np.maximum(lines, 1), repeat / some, digits / some, stops / some], 1)


@dataclass
class Forest:
    """Trees as arrays: the column to test at a node (-1: none), its limit, and the path length at a leaf."""

    column: np.ndarray
    limit: np.ndarray
    length: np.ndarray
    usual: float
    threshold: float = 1.0
    used: tuple[int, ...] = ()

    def scores(self, values: np.ndarray) -> np.ndarray:
        """0 to 1; higher for documents that fewer splits set apart. ``values`` has all features."""
        values = values[:, self.used] if self.used else values
        total, depth = np.zeros(len(values)), int(np.log2(self.column.shape[1] + 1))
        rows = np.arange(len(values))
        for column, limit, length in zip(self.column, self.limit, self.length, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(depth - 1):
                test = column[node]
                node = np.where(test < 0, node, 2 * node + 1 + (values[rows, test] >= limit[node]))
            total += length[node]
        return 2.0 ** (-total / len(self.column) / self.usual)


def _usual_length(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` values."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def fit_forest(values: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 7) -> Forest:
    rng, depth = np.random.default_rng(seed), int(np.ceil(np.log2(rows)))
    nodes = 2 ** (depth + 1) - 1
    column, limit, length = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        todo = [(0, rng.choice(len(values), min(rows, len(values)), replace=False), 0)]
        while todo:
            node, own, level = todo.pop()
            low, high = (values[own].min(0), values[own].max(0)) if own.size else (np.zeros(1), np.zeros(1))
            open_columns = np.flatnonzero(high > low)
            if level == depth or not open_columns.size:
                length[tree, node] = level + _usual_length(own.size)
                continue
            k = rng.choice(open_columns)
            column[tree, node], limit[tree, node] = k, rng.uniform(low[k], high[k])
            right = values[own, k] >= limit[tree, node]
            todo += [(2 * node + 1, own[~right], level + 1), (2 * node + 2, own[right], level + 1)]
    return Forest(column, limit, length, max(_usual_length(min(rows, len(values))), 1.0))


def calibrated(scores: np.ndarray, good: np.ndarray) -> tuple[float, int]:
    """The score from which on rejecting makes the fewest errors among labelled documents, and their number."""
    order = np.argsort(-scores, kind="stable")
    right = np.r_[0, np.cumsum(np.where(good[order], -1, 1))]
    cuts = np.r_[True, np.diff(scores[order]) != 0, True]  # equal scores are treated alike
    best = int(np.where(cuts, right, -len(scores) - 1).argmax())
    errors = int((~good).sum() - right[best])
    if best == 0:
        return float("inf"), errors
    return (float(scores[order[best - 1]] + scores[order[best]]) / 2 if best < scores.size else float(scores[order[-1]])), errors


def best_forest(values: np.ndarray, good: np.ndarray) -> Forest:
    """Add statistics to split by, the most useful first, while they lead to fewer errors."""
    best, fewest = None, len(good) + 1
    while True:
        used, tried = best.used if best else (), []
        for column in sorted(set(range(values.shape[1])) - set(used)):
            forest = fit_forest(values[:, (*used, column)])
            forest.used = (*used, column)
            forest.threshold, errors = calibrated(forest.scores(values), good)
            tried.append((errors, column, forest))
        if not tried or min(tried)[0] >= fewest:
            return best
        fewest, _, best = min(tried)


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Forest | None:
    """A forest over at most ``rows`` labelled documents that pass the base rules; None without any."""
    def run(batches):
        for batch in in_small_batches(batches):
            counts = statistics(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(counts.tolist(), pa.list_(pa.int64())), batch["label"]], ["counts", "label"])

    known = labelled_rows(docs, labels, "quality", rows).select("text", "label").mapInArrow(run, "counts array<long>, label int").collect()
    counts = np.array([r.counts for r in known], np.int64).reshape(-1, len(COUNTS))
    order = np.lexsort(counts.T)  # rows arrive in any order
    counts, good = counts[order], np.array([r.label > 0 for r in known], bool)[order]
    passed = ~base_failed(counts)
    return best_forest(features(counts[passed]), good[passed]) if passed.any() else None


def judge(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """``doc_id``, ``n_words`` and the rule counts, ``base_failed``, ``kept`` and ``oddness`` of each row.

    Null and empty texts have no words and fail the base rules. Without a forest only the base
    rules decide. Other columns are ignored, rows are kept one to one.
    """
    names = COUNTS[:5]

    def run(batches):
        for batch in in_small_batches(batches):
            counts = statistics(batch["text"].to_pylist())
            failed = base_failed(counts)
            odd = forest.scores(features(counts)) if forest else np.zeros(len(counts))
            kept = ~failed & (odd < forest.threshold if forest else True)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(counts[:, k]) for k in range(5)), pa.array(failed), pa.array(kept),
                                              pa.array(odd)], ["doc_id", *names, "base_failed", "kept", "oddness"])

    schema = f"doc_id long, {', '.join(f'{n} long' for n in names)}, base_failed boolean, kept boolean, oddness double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = read_documents(spark, folder)
    return judge(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
