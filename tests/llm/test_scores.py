import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import quality_rules, toxicity

SCHEMA = "doc_id long, text string, toxicity string, label string"
LABELS = "doc_id long, toxic int, quality int, text string"


def prose(rng, words=80):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "san", "du"]) for _ in range(rng.randrange(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Invented prose; the insults and the symbol junk are made up for the test."""
    rng, rows, labels = random.Random(6), [], []
    for doc in range(600):
        text, toxic, good = prose(rng), doc % 4 == 0, doc % 7 != 0
        if toxic:
            insult = rng.choice(["blockhead", "nitwit", "b.l.o.c.k.h.e.a.d", "niitwit", "nitwitte"])
            text = text.replace(" ", f" {insult} ", 1)
        rows.append((doc, text if good else text.replace(" ", "%$# "), "x", "y"))
        labels.append((doc, int(toxic), int(good), "z"))
    odd = [(None, "no number", None, None), (1000, None, None, None), (1001, "", None, None), (1002, "\n " * 9, None, None), (1003, "mi " * 90_000, None, None)]
    return rows + odd + rows[:2], [*labels, (None, 1, 1, None), (5000, None, None, None), labels[3]]


def test_toxicity_of_documents_not_learnt_from(spark, corpus):
    docs, labels = spark.createDataFrame(corpus[0], SCHEMA), spark.createDataFrame(corpus[1], LABELS)
    scored = toxicity.score(docs, toxicity.fit_toxicity(docs, labels.where("doc_id < 400")))
    assert scored.columns == ["doc_id", "text", "label", "toxicity"] and scored.count() == len(corpus[0])
    got = {r.doc_id: r.toxicity for r in scored.collect()}
    truth = {d: t for d, t, *_ in corpus[1] if d is not None and 400 <= d < 600}
    assert np.mean([(got[d] >= 0.5) == (t > 0) for d, t in truth.items()]) > 0.95
    assert got[1000] == got[1001] == got[1002] < 0.5


def test_toxicity_with_one_label_only():
    assert toxicity.fit([{"a"}], np.array([False])).middle > 0 > toxicity.fit([{"a"}], np.array([True])).middle


def test_counts_equal_their_definition():
    rng = random.Random(2)
    texts = ["\n".join(" ".join(rng.choice("ab#é%") for _ in range(rng.randrange(5))) for _ in range(rng.randrange(8))) for _ in range(200)]
    for text, got in zip(texts, quality_rules.statistics(texts).tolist(), strict=True):
        words, lines = text.split(), [x for x in text.split("\n") if x.split()]
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        assert got[:5] == [len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)]


def test_odd_documents_are_rejected(spark, corpus):
    docs, labels = spark.createDataFrame(corpus[0], SCHEMA), spark.createDataFrame(corpus[1], LABELS)
    rows = quality_rules.judge(docs, quality_rules.fit_quality(docs, labels.where("doc_id < 400"))).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(corpus[0])
    assert np.mean([got[d].kept == bool(q) for d, _, q, _ in corpus[1] if d is not None and 400 <= d < 600]) > 0.95
    assert all(got[d].base_failed and not got[d].kept for d in (None, 1000, 1001, 1002, 1003))
    assert not any(r.kept != (not r.base_failed) for r in quality_rules.judge(docs, quality_rules.fit_quality(docs, labels.limit(0))).collect())


def test_empty_table(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    assert quality_rules.judge(docs, quality_rules.fit_quality(docs, labels)).collect() == []
    assert toxicity.score(docs, toxicity.fit_toxicity(docs, labels)).collect() == []


def test_subsequences_equal_a_plain_loop():
    words = ["idiot", "i.d.i.o.t", "aaaaaa", "ab", "", "été", "xyz"]
    rows, codes, weights = toxicity.subsequences(words)
    for number, word in enumerate(words):
        want = Counter()
        for a in range(len(word)):
            for b in range(a + 1, len(word)):
                for c in range(b + 1, min(len(word), a + toxicity.SPAN)):
                    x, y, z = (ord(word[i]) % 127 + 1 for i in (a, b, c))
                    want[x * 2 ** 14 + y * 2 ** 7 + z, round(toxicity.DECAY ** (c - a - 2), 9)] += 1
        norm = np.sqrt(sum(n * w * w for (_, w), n in want.items()))
        own = rows == number
        assert Counter((int(c), round(float(w * norm), 9)) for c, w in zip(codes[own], weights[own], strict=True)) == want


def test_path_lengths_equal_a_plain_walk():
    values = np.random.default_rng(5).normal(size=(60, 3)).round(1)
    values[0] = 9
    forest = quality_rules.fit_forest(values, trees=20, rows=60)
    lengths = np.zeros(len(values))
    for column, limit in zip(forest.column, forest.limit, strict=True):
        leaves = []
        for row in values:
            node, steps = 0, 0
            while column[node] >= 0:
                node, steps = 2 * node + 1 + int(row[column[node]] >= limit[node]), steps + 1
            leaves.append((node, steps))
        together = Counter(leaves)
        for number, leaf in enumerate(leaves):
            n = together[leaf]
            lengths[number] += leaf[1] + (0 if n < 2 else 1 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n)
    usual = 2 * (np.log(59) + np.euler_gamma) - 2 * 59 / 60
    got = forest.scores(values)
    assert np.allclose(got, 2 ** (-lengths / 20 / usual)) and got.argmax() == 0
