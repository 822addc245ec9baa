import itertools
import random
import re

import numpy as np
import xxhash

from tidemark.llm import simhash_dedup
from tidemark.llm.components import component_roots
from tidemark.llm.simhash_dedup import near_duplicates, search_plan
from tidemark.session import workspace

SCHEMA = "doc_id long, text string, print string"


def by_hand(rows):
    prints = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            group = [group[i] if g == group[j] else g for g in group]
    least = {}
    for (doc, *_), g in zip(rows, group, strict=True):
        if doc is not None:
            least[g] = min(least.get(g, doc), doc)
    return sorted([(r[0], f"{p:016x}", least.get(g)) for r, p, g in zip(rows, prints, group, strict=True)], key=str)


def test_equals_brute_force_with_odd_rows(spark, monkeypatch):
    rng = random.Random(2)
    rows = []
    for _ in range(25):
        words = [rng.choice(["The", "a", "of", "Ünd", "x1", "tree"]) + str(rng.randrange(9)) for _ in range(rng.randrange(1, 400))]
        for _ in range(4):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "edit"
            rows.append((len(rows) + 5, " \n".join(copy), "p"))
    rows += [(1, None, None), (2, "", None), (3, " \t", None), (None, rows[3][1], None), (None, "lonely words", None), (9, rows[4][1], "p"),
             (4, "long " * 60_000, None)]
    want = by_hand(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == want
    monkeypatch.setattr(simhash_dedup, "LONG_RUN", 3)
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == want


def test_every_close_pair_shares_a_mask():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 500).astype(np.int64)
    bits = simhash_dedup._bits(prints).astype(float)
    for size in (500, 10**7, 10**11):  # the plan changes with the number of fingerprints
        masks = search_plan(bits.T @ bits / 500 * size, size, 3)
        for free in itertools.islice(itertools.combinations(rng.permutation(64).tolist(), 3), 3000):
            changed = sum(1 << b for b in free)
            assert any(not changed & m for m in masks)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = component_roots(spark.createDataFrame(edges, "a long, b long"), workspace(spark, "test")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(1, 41)] + [(i, 100) for i in range(101, 150)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
