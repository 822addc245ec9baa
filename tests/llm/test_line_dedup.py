import random

import pytest

from tidemark.llm import line_dedup
from tidemark.llm.line_dedup import aligned, longest_common, remove_shared_lines, shared_blocks

SCHEMA = "doc_id long, text string, line string, first string"


def line(n):
    return f"line number {n} with enough words to count as a block of its own"


def test_alignment_is_common_and_rises_in_both():
    rng = random.Random(1)
    for _ in range(300):
        a = [rng.randrange(12) for _ in range(rng.randrange(20))]
        b = [x for x in a if rng.random() < 0.8] + [rng.randrange(20) for _ in range(rng.randrange(4))]
        got = aligned(a, b)
        assert all(a[i] == b[j] for i, j in got)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(got, got[1:], strict=False))
    assert aligned([1, 2, 3, 4, 5], [1, 9, 3, 4, 8, 5]) == [(0, 0), (2, 2), (3, 3), (4, 5)]
    assert aligned([7, 1, 7], [7, 7]) == [(0, 0), (2, 1)]


@pytest.mark.parametrize("matches", [1 << 16, 5])
def test_lines_that_occur_twice_are_aligned_too(monkeypatch, matches):
    monkeypatch.setattr(line_dedup, "MATCHES", matches)
    assert shared_blocks([1, 2, 3, 4], [5, 2, 3, 6, 2, 3, 7], [60] * 7, 50) in ([(1, 3)], [(4, 6)])
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(30))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        got = longest_common(a, b)
        assert len(got) == best[-1][-1] and all(a[i] == b[j] for i, j in got)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(got, got[1:], strict=False))


def test_later_documents_lose_blocks_of_earlier_ones(spark):
    text = "\n".join(map(line, range(20)))
    rows = [(1, text), (2, "\n".join(["new start", *map(line, range(5, 9)), "yes", "new end"])), (3, text), (3, text), (4, "yes\nother"),
            (5, None), (6, ""), (None, line(3) + "\nmine"), (7, "\n".join(map(line, range(100, 3000)))), (8, line(2999) + "\n" + line(50))]
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], SCHEMA).repartition(3)
    got = remove_shared_lines(docs)
    assert got.columns == [*docs.columns, "_lines"]
    out = {(r.doc_id): (r.text, r._lines.n_removed, list(r._lines.overlaps)) for r in got.collect()}
    assert out == {1: (text, 0, []), 2: ("new start\nyes\nnew end", 4, [1]), 3: ("", 20, [1]), 4: ("yes\nother", 0, []), 5: (None, 0, []),
                   6: ("", 0, []), None: ("mine", 1, [1]), 7: (rows[8][1], 0, []), 8: (line(50), 1, [7])}
    assert got.count() == len(rows)


def test_every_shared_passage_goes_whichever_document_has_it(spark):
    short = [f"short line {n}" for n in range(12)]
    rows = [(1, line(1) + "\nrare"), (2, line(2) + "\n" + short[1]), (3, line(3)), (4, "\n".join(short)), (5, "\n".join([line(3), "tail", "end"])),
            (10, "\n".join([line(1), "mine", line(2), "rare", line(3), "own"])), (11, "\n".join(["top", *short[:6], "low"])),
            (12, "\n".join(["top", line(3), "tail", "end", "low"])), (13, line(2)), (14, line(2))]
    docs = spark.createDataFrame([(d, t, "", "") for d, t in rows], SCHEMA).repartition(3)
    out = {r.doc_id: (r.text, list(r._lines.overlaps)) for r in remove_shared_lines(docs).collect()}
    assert [out[n] for n in (10, 11, 12, 13, 14)] == [
        ("mine\nrare\nown", [1, 2, 3]), ("top\nlow", [4]), ("top\nlow", [3, 5]), ("", [2]), ("", [2])]


def test_empty_table(spark):
    assert remove_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []
