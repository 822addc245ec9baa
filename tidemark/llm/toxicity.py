"""Toxicity of documents by a support vector machine over a subsequence string kernel.

Two words are alike if they share subsequences of three characters; one that is stretched over
more characters weighs less, so ``idiot`` is still seen in ``i.d.i.o.t`` and ``idioot``. The
kernel is approximated by its values at landmark words (Nyström). As it is a sum over
subsequences, the trained machine becomes one weight for each, and a word costs a few table
look-ups. A document is as toxic as its worst word.

Labels belong to whole documents. Training looks for the word to blame in each toxic document,
with the machine trained so far, and learns it against the words of clean ones.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.blocks import read_documents
from tidemark.llm.labelled import labelled_rows
from tidemark.llm.pieces import in_small_batches

SPAN = 5
DECAY = 0.7
LETTER_BITS = 7
LANDMARKS = 256
TRAINING_ROWS = 4_000
STEMS = 5
REMEMBERED = 400_000
#: Letters from, to and onwards of each subsequence in a stretch of SPAN, with its weight.
GAPS = [(j, k, DECAY ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]
_SPELLED = re.compile(r"(?<!\w)\w(?:[ .*_-]\w){3,}(?!\w)")


def words_of(text: str | None) -> set[str]:
    """Different lower-case words; letters that stand alone in a row also count as one word."""
    text = (text or "").lower()
    return {*text.split(), *(re.sub(r"\W|_", "", m) for m in _SPELLED.findall(text))}


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, code and weight of every subsequence; weights are scaled to the word."""
    sizes = np.array([len(w) + SPAN for w in words], np.int64)
    letters = np.frombuffer("".join(w + "\0" * SPAN for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letters = np.where(letters > 0, letters % ((1 << LETTER_BITS) - 1) + 1, 0)
    word, n = np.repeat(np.arange(sizes.size), sizes), letters.size - SPAN + 1
    rows, codes, weights = [], [], []
    for j, k, weight in GAPS:
        code = (letters[:n] << 2 * LETTER_BITS) | (letters[j:n + j] << LETTER_BITS) | letters[k:n + k]
        real = np.flatnonzero((letters[:n] > 0) & (letters[k:n + k] > 0))  # words are further apart than a stretch
        rows.append(word[real])
        codes.append(code[real])
        weights.append(np.full(real.size, weight))
    rows, codes, weights = (np.concatenate(x) for x in (rows, codes, weights))
    norm = np.sqrt(np.bincount(rows, weights ** 2, sizes.size))
    return rows, codes, weights / norm[rows]


@dataclass
class Model:
    """Weights of subsequences, and the logistic curve from a document's worst word to a probability."""

    codes: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def table(self) -> np.ndarray:
        out = np.zeros(1 << 3 * LETTER_BITS, np.float32)
        out[self.codes] = self.weights
        return out


class Scorer:
    """Scores words by a model's table, and remembers them."""

    def __init__(self, model: Model):
        self.table, self.known = model.table(), {}

    def worst(self, texts: list[set[str]]) -> list[tuple[float, str]]:
        """The highest score among each text's words, with the word; texts without words get the lowest."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*texts) - self.known.keys())
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            rows, codes, weights = subsequences(part)
            self.known.update(zip(part, np.bincount(rows, weights * self.table[codes], len(part)).tolist(), strict=True))
        get = self.known.__getitem__
        return [(get(w := max(sorted(t), key=get)), w) if t else (-9.0, "") for t in texts]


def _stems(word: str) -> list[str]:
    return [word[i:i + STEMS] for i in range(max(1, len(word) - STEMS + 1))]


def _first_guess(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """For each toxic text the word with the stem that most sets toxic texts apart."""
    bad, good = Counter(), Counter()
    for text, y in zip(texts, toxic, strict=True):
        if y:
            bad.update({s for w in text for s in _stems(w)})
    for text, y in zip(texts, toxic, strict=True):
        if not y:
            good.update(bad.keys() & {s for w in text for s in _stems(w)})
    n_bad, n_good = toxic.sum(), (~toxic).sum()

    def contrast(stem: str) -> float:
        share = (bad[stem] + good[stem]) / (n_bad + n_good)
        return (bad[stem] / n_bad - good[stem] / max(n_good, 1)) / np.sqrt(share * (1 - share + 1e-9) + 1e-9)

    value = {s: contrast(s) for s in bad}
    return [max(sorted(t), key=lambda w: max(value[s] for s in _stems(w))) if t else "" for t, y in zip(texts, toxic, strict=True) if y]


def _machine(landmarks: list[str], words: list[str], signs: np.ndarray, weight: np.ndarray) -> Model:
    """A linear machine with squared hinge loss over the Nyström features, as subsequence weights."""
    rows, codes, values = subsequences(landmarks)
    used, column = np.unique(codes, return_inverse=True)
    base = np.zeros((used.size, len(landmarks)), np.float32)
    np.add.at(base, (column, rows), values)

    own, codes, values = subsequences(words)
    place = np.minimum(np.searchsorted(used, codes), used.size - 1)
    real = used[place] == codes
    grams = np.zeros((len(words), used.size), np.float32)
    np.add.at(grams, (own[real], place[real]), values[real])
    among, vectors = np.linalg.eigh((base.T @ base).astype(float))
    keep = among > 1e-4 * among.max()
    root = vectors[:, keep] / np.sqrt(among[keep])
    seen = np.c_[grams @ base @ root, np.ones(len(words))]
    w = np.zeros(seen.shape[1])
    for _ in range(30):  # Newton steps on the rows within the margin
        inside = signs * (seen @ w) < 1
        x = seen[inside] * weight[inside, None]
        new = np.linalg.solve(seen[inside].T @ x + np.diag([*[1.0] * (w.size - 1), 1e-3]), x.T @ signs[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return Model(used, (base @ (root @ w[:-1])).astype(np.float32))


def _curve(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve; the middle is where fewest texts fall on the wrong side."""
    order = np.argsort(scores)
    wrong = np.r_[0, np.cumsum(np.where(toxic[order], 1, -1))]
    best = np.flatnonzero(wrong == wrong.min())
    cut = best[len(best) // 2]
    middle = scores[order][max(0, cut - 1):cut + 1].mean()
    return 4.0 / max(1e-6, scores[toxic].mean() - scores[~toxic].mean()), float(middle)


def fit(words: list[set[str]], toxic: np.ndarray, rounds: int = 4) -> Model:
    """A model of labelled texts, each as its words; without both labels it scores all texts as the one there is."""
    if toxic.all() or not toxic.any():
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 1.0, -1.0 if toxic.any() else 1.0)
    rng = np.random.default_rng(3)
    clean = [w for w, y in zip(words, toxic, strict=True) if not y]
    common = [w for w, _ in Counter(w for t in clean for w in t).most_common(LANDMARKS // 4)]
    vocabulary = sorted(set().union(*clean))
    usual = [vocabulary[i] for i in rng.choice(len(vocabulary), min(3000, len(vocabulary)), replace=False)] if vocabulary else []
    blamed, hard = _first_guess(words, toxic), {}
    for _ in range(rounds):
        counts = Counter(filter(None, blamed))
        landmarks = list(dict.fromkeys([w for w, _ in counts.most_common(LANDMARKS // 2)] + common + sorted(hard, key=lambda w: (-hard[w], w))[:LANDMARKS // 4]))
        against = sorted({*usual, *common, *hard})
        sample = [*counts, *against]
        signs = np.r_[np.ones(len(counts)), -np.ones(len(against))]
        model = _machine(landmarks, sample, signs, np.r_[np.array(list(counts.values()), float), np.full(len(against), 2.0)])
        worst = Scorer(model).worst(words)
        blamed = [w for (_, w), y in zip(worst, toxic, strict=True) if y]
        hard |= {w: s for (s, w), y in zip(worst, toxic, strict=True) if not y and w}
    model.slope, model.middle = _curve(np.array([s for s, _ in worst]), toxic)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1. Null and empty texts have no words and score lowest.

    All columns are kept; one that is called ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a weight for each subsequence of the landmarks

    def run(batches):
        scorer = Scorer(sent.value)
        for batch in in_small_batches(batches):
            worst = np.array([s for s, _ in scorer.worst([words_of(t) for t in batch["text"].to_pylist()])])
            value = 1 / (1 + np.exp(np.clip(-sent.value.slope * (worst - sent.value.middle), -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("toxicity", DoubleType())]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model of at most ``rows`` labelled documents."""
    known = []
    for r in labelled_rows(docs, labels, "toxic", rows).toLocalIterator():
        known.append((r.doc_id, r.label, {sys.intern(w) for w in words_of(r.text)}))
    known.sort(key=lambda x: (x[0], len(x[2])))
    return fit([w for *_, w in known], np.array([y > 0 for _, y, _ in known], bool))


def held_out(doc_id: str = "doc_id"):
    """One document in five, by a checksum of its number; null numbers aren't held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents that aren't held out."""
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    scored = score(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), fit_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
