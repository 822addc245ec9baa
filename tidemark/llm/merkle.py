"""A manifest of a table that proves what each row was: hash trees over its rows.

Each row is hashed to a leaf. A source's leaves are ordered by number, and every 16 neighbours
become one node by the hash of their hashes, level by level up to the source's root. The source
roots are joined to the root of the whole table in the same way. A row is proved by the hashes
beside its path: folded with the row's own hash they must give the root again.

Proofs overlap almost wholly, so they are not built one by one. A task holds a block of leaves and
lists the nodes that it can't work out from them, which is the smallest set that proves all of
them together. These are fetched once, the inner nodes that the leaves share are worked out once,
and each row's own proof is read off them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.blocks import read_documents
from tidemark.llm.places import in_groups, store_in_order
from tidemark.session import workspace

RUN = 16
BLOCK_LEAVES = 8192
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = "top"  # the tree of the sources' roots; no source's tree has this name
NEED = "part long, tree string, level int, place long"
PROOF = "doc_id long, leaf string, presented string, subroot string, root string, proof string, folded_root string, verified boolean"


def leaf_hash(*fields: Column | str) -> Column:
    """Hash of a row's values: each with its length in bytes before it, ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@dataclass
class Manifest:
    """``leaves``: the rows with their places; ``nodes``: ``tree, level, place, members, hash``,
    where ``members`` counts the level's nodes; ``root``: the hash of it all, None without rows."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def _ordered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Rows with ``place`` and ``members`` within their tree, dealt out by ranges of the order."""
    return in_groups(store_in_order(rows.repartitionByRange("tree", *order), ["tree", *order], folder), "tree")


def _levels(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes of the trees; each level is stored before the next one is made from it."""
    spark = leaves.sparkSession
    leaves.select("tree", F.lit(0).alias("level"), "place", "members", F.col("leaf").alias("hash")).write.parquet(f"{folder}/0")
    stored = [spark.read.parquet(f"{folder}/0")]
    largest = stored[0].agg(F.max("members")).first()[0] or 0
    while largest > 1:
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda node: node.hash)
        above = (stored[-1].where("members > 1").groupBy("tree", F.expr("level + 1 AS level"), F.expr(f"place DIV {RUN} AS place"),
                                                         F.expr(f"(members + {RUN - 1}) DIV {RUN} AS members"))
                 .agg(F.sha2(F.array_join(run, ""), 256).alias("hash")))
        above.write.parquet(f"{folder}/{len(stored)}")
        stored.append(spark.read.parquet(f"{folder}/{len(stored)}"))
        largest = -(-largest // RUN)
    return reduce(DataFrame.union, stored)


def build_manifest(rows: DataFrame) -> Manifest:
    """The trees over ``rows``, which hold ``doc_id, source, leaf`` and any other columns.

    Sources are ordered by their bytes, rows by number, both with null first; rows that share a
    number are ordered by their hashes. Equal rows are leaves of their own. The trees are stored
    in the shared checkpoint folder, where a copy can be kept as the table's manifest.
    """
    spark, folder = rows.sparkSession, workspace(rows.sparkSession, "manifest")
    # Names of trees keep the order of the sources.
    named = rows.withColumns({"tree": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")), "_copy": F.monotonically_increasing_id()})
    named.write.parquet(f"{folder}/rows")
    leaves = _ordered(spark.read.parquet(f"{folder}/rows"), ["doc_id", "leaf", "_copy"], f"{folder}/leaves").drop("_copy")
    nodes = _levels(leaves, f"{folder}/nodes")
    subroots = nodes.where("members = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), F.col("hash").alias("leaf"))
    tops = _ordered(subroots, ["name"], f"{folder}/subroots")
    above = _levels(tops, f"{folder}/top")
    root = above.where("members = 1").first()
    tops = tops.select(F.col("name").alias("tree"), F.col("place").alias("top_place"), F.col("members").alias("top_members"))
    return Manifest(leaves.join(tops, "tree"), nodes.union(above), root and root.hash)


def missing_nodes(places: np.ndarray, members: int):
    """``(level, places)`` of the nodes that the leaves at ``places`` leave unknown below the root."""
    known, level = np.unique(places), 0
    while members > 1:
        runs = np.unique(known // RUN)
        wanted = (runs[:, None] * RUN + np.arange(RUN)).ravel()
        yield level, np.setdiff1d(wanted[wanted < members], known, assume_unique=True)
        known, members, level = runs, -(-members // RUN), level + 1


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class KnownTree:
    """The nodes of a tree that follow from some leaves and the missing ones."""

    def __init__(self, leaves: dict[int, str], members: int, missing: dict[tuple[int, int], str]):
        self.levels: list[tuple[dict[int, str], int]] = []
        beside: dict[int, dict[int, str]] = {}
        for (level, place), value in missing.items():
            beside.setdefault(level, {})[place] = value
        while members > 1:
            known = leaves | beside.get(len(self.levels), {})
            self.levels.append((known, members))
            leaves = {run: _hash("".join(known[k] for k in range(run * RUN, min(members, run * RUN + RUN)))) for run in {p // RUN for p in leaves}}
            members = -(-members // RUN)
        self.root = next(iter(leaves.values()))
        self.upper = cache(lambda level, place: self.path(place, level))

    def path(self, place: int, level: int = 0) -> list[tuple[str, str]]:
        """The hashes left and right of a node, and so on for those above it."""
        if level == len(self.levels):
            return []
        known, members = self.levels[level]
        run = place // RUN
        nodes = [known[k] for k in range(run * RUN, min(members, run * RUN + RUN))]
        return [("".join(nodes[:place % RUN]), "".join(nodes[place % RUN + 1:])), *self.upper(level + 1, run)]


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the hashes beside its path."""
    for left, right in path:
        leaf = _hash(left + leaf + right)
    return leaf


def _by_tree(rows: pa.Table):
    """Each tree's name, place among the sources and size, with the numbers of its rows."""
    trees = rows["tree"].combine_chunks().dictionary_encode()
    codes = trees.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    for name, own in zip(trees.dictionary.to_pylist(), np.split(order, np.flatnonzero(np.diff(codes[order])) + 1), strict=False):
        yield name, own, *(rows[c][int(own[0])].as_py() for c in ("members", "top_place", "top_members"))


def _needs(rows: pa.Table) -> pa.Table:
    place, out, tops, among = rows["place"].to_numpy(), [], [], 0
    for name, own, members, top_place, among in _by_tree(rows):
        tops.append(top_place)
        out += [(name, level, p) for level, places in missing_nodes(place[own], members) for p in places.tolist()]
    out += [(TOP, level, p) for level, places in missing_nodes(np.array(tops), among) for p in places.tolist()]
    tree, level, place = zip(*out, strict=True) if out else ((), (), ())
    return pa.table({"part": pa.array([rows["part"][0].as_py()] * len(out), pa.int64()), "tree": pa.array(tree, pa.string()),
                     "level": pa.array(level, pa.int32()), "place": pa.array(place, pa.int64())})


def _proofs(rows: pa.Table, fetched: pa.Table, root: str) -> pa.Table:
    missing: dict[str, dict] = {}
    for tree, level, place, value in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "hash")), strict=True):
        missing.setdefault(tree, {})[level, place] = value
    place, leaf, presented = (rows[c].to_pylist() for c in ("place", "leaf", "presented"))
    trees, tops, among = [], {}, 1
    for name, own, members, top_place, among in _by_tree(rows):
        tree = KnownTree({place[i]: leaf[i] for i in own.tolist()}, members, missing.get(name, {}))
        trees.append((own.tolist(), tree, top_place))
        tops[top_place] = tree.root
    top = KnownTree(tops, among, missing.get(TOP, {}))
    subroot, proof, folded = ([None] * len(leaf) for _ in range(3))
    for own, tree, top_place in trees:
        for i in own:
            path = tree.path(place[i]) + top.upper(0, top_place)
            subroot[i], proof[i], folded[i] = tree.root, "".join(map("".join, path)), fold(presented[i], path)
    return pa.table({"doc_id": rows["doc_id"], "leaf": rows["leaf"], "presented": rows["presented"], "subroot": subroot,
                     "root": pa.array([root] * len(leaf), pa.string()), "proof": pa.array(proof, pa.large_string()).cast(pa.string()),
                     "folded_root": folded, "verified": [f == root for f in folded]})


def prove(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Proofs of some or all of a manifest's leaves, and whether presented rows pass them.

    ``leaves`` are rows of ``manifest.leaves`` with a column ``presented``, the hash of the row as
    it is now. Returns ``doc_id, leaf, presented, subroot, root, proof, folded_root, verified``:
    ``proof`` holds the hashes beside the row's path, from its level up and from left to right,
    and ``folded_root`` what they give with the presented hash. No leaves give an empty result.
    """
    rows = leaves.select("doc_id", "leaf", "presented", "tree", "place", "members", "top_place", "top_members", F.expr(f"_row DIV {BLOCK_LEAVES} AS part"))
    spots = rows.select("part", "tree", "place", "members", "top_place", "top_members")
    needs = spots.groupBy("part").applyInArrow(_needs, NEED)
    fetched = needs.join(manifest.nodes.select("tree", "level", "place", "hash"), ["tree", "level", "place"])
    root = manifest.root
    return rows.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(lambda r, f: _proofs(r, f, root), StructType.fromDDL(PROOF))


def tampering_report(spark: SparkSession, folder: str) -> DataFrame:
    """Proves every document after some of them were altered: one in five has its capitals A to Z lowered.

    ``proof_sha256`` is the hash of the row's proof. Altered rows fail, unless they had no capitals.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    changed = [F.translate("text", capitals, capitals.lower()) if f == "text" else F.col(f) for f in FIELDS]
    docs = read_documents(spark, folder)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", leaf_hash(*FIELDS).alias("leaf"),
                       F.when(altered, leaf_hash(*changed)).alias("presented"))
    manifest = build_manifest(rows.withColumn("presented", F.coalesce("presented", "leaf")))
    return prove(manifest, manifest.leaves).select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
