import hashlib
import random
import re

from tidemark.llm.substring_dedup import remove_repeated_windows

SCHEMA = "doc_id long, text string, block string"


def by_hand(rows, width):
    """The rule itself: look every window up among those of smaller documents."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows]
    least = {}
    for (doc, _, _), w in zip(rows, words, strict=True):
        for i in range(len(w) - width + 1):
            key = tuple(w[i:i + width])
            least[key] = min(least.get(key, 10**9), 10**9 if doc is None else doc)
    out = []
    for (doc, _, _), w in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(w) - width + 1):
            if least[tuple(w[i:i + width])] < (10**9 if doc is None else doc):
                gone.update(range(i, i + width))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(out, key=str)


def test_equals_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    passage = [f"w{i}" for i in range(40)]
    rows = []
    for doc in range(60):
        own = [rng.choice("abcdefgh") for _ in range(rng.randrange(0, 30))]
        at = rng.randrange(0, 30)
        rows.append((doc, "\n ".join(own + passage[at:at + rng.randrange(0, 20)] + own[:5]), "x"))
    rows += [(70, None, None), (71, "", None), (72, " \t\n", None), (None, rows[5][1], None), (5, rows[5][1], "x"),
             (80, "é ü " * 30, None), (81, "é ü " * 14, None), (82, "q " * 50_000, None), (83, "q " * 20, None)]
    for width in (4, 13):
        got = remove_repeated_windows(spark.createDataFrame(rows, SCHEMA).repartition(3), width).collect()
        assert sorted(map(tuple, got), key=str) == by_hand(rows, width)


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], SCHEMA)).collect() == []
