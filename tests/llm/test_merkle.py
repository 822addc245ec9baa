import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.merkle import KnownTree, build_manifest, fold, leaf_hash, missing_nodes, prove, tampering_report

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place string, members int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def hashed(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over nodes, and for each node the hashes beside its path, by the plainest way."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(at):
            beside[k] += "".join(nodes[p // 16 * 16:p]) + "".join(nodes[p + 1:p // 16 * 16 + 16])
        nodes, at = [digest("".join(nodes[a:a + 16])) for a in range(0, len(nodes), 16)], [p // 16 for p in at]
    return nodes[0], beside


def expected(rows) -> set:
    """(doc_id, leaf, subroot, root, proof hash) of every row, by the plainest way."""
    def order(row):
        return (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, hashed(row))
    sources = [[(r[0], hashed(r)) for r in own] for _, own in groupby(sorted(rows, key=order), key=lambda r: r[1])]
    trees = [tree([leaf for _, leaf in own]) for own in sources]
    root, above = tree([subroot for subroot, _ in trees])
    return {(doc, leaf, subroot, root, digest(beside + upper)) for own, (subroot, proofs), upper in zip(sources, trees, above, strict=True)
            for (doc, leaf), beside in zip(own, proofs, strict=True)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sizes = {None: 3, "": 1, "web": 700, "Éa": 17, "z": 16, **{f"s{k}": 2 for k in range(30)}}
    rows = [(k * 1000 + i, s, rng.choice(["en", None]), i, rng.choice(["Some Text", "é", "", None])) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    return rows + [(None, "web", None, None, None), rows[9], rows[9], (rows[9][0], "web", "xx", 1, "another row of this number")]


def test_report_equals_the_plain_tree(spark, scratch, rows):
    spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = tampering_report(spark, scratch).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected(rows)
    import zlib
    changed = {r[0] for r in rows if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[4] == "Some Text"}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_some_leaves_are_proved_without_the_others(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    manifest = build_manifest(docs.select("doc_id", "source", leaf_hash("doc_id", "source", "lang", "n_chars", "text").alias("leaf")))
    some = manifest.leaves.where("doc_id % 50 = 7").withColumn("presented", F.when(F.expr("doc_id % 100 = 7"), F.col("leaf")).otherwise(F.sha2(F.lit("x"), 256)))
    got = prove(manifest, some).collect()
    assert len(got) == len([r for r in rows if r[0] is not None and r[0] % 50 == 7])
    assert all(r.verified == (r.doc_id % 100 == 7) for r in got)


def test_missing_nodes_are_the_fewest_that_prove_the_leaves():
    leaves = [digest(str(k)) for k in range(300)]
    root, _ = tree(leaves)
    own = [0, 1, 17, 299]
    missing = {(level, p) for level, places in missing_nodes(np.array(own), 300) for p in places.tolist()}
    # Leaves 2-15, 16 and 18-31, 288-298, and of the 19 runs all but 0, 1 and 18; of the two above none.
    assert len(missing) == 14 + 15 + 11 + 16
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][a:a + 16])) for a in range(0, len(levels[-1]), 16)])
    known = KnownTree({k: leaves[k] for k in own}, 300, {(a, b): levels[a][b] for a, b in missing})
    assert known.root == root and all(fold(leaves[k], known.path(k)) == root for k in own)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(docs.select("doc_id", "source", F.lit("x").alias("leaf"), F.lit("x").alias("presented")))
    assert manifest.root is None and prove(manifest, manifest.leaves).collect() == []
