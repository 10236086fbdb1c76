"""A hash tree over a dataset, and proofs that a row belongs to it.

Every row is a leaf.  The leaves of each source form a tree in which three neighbours at
a time are hashed together, and the sources' roots form a last tree above them.  Anyone
who holds the root can check a single row with the hashes beside its way up.

A tree is stored in aligned subtrees of 729 leaves.  Inside one, nodes lie in the van Emde
Boas order: the upper half of its levels first, then each subtree of the lower half, both
laid out alike.  So a way up touches few regions of memory, whatever the size of a cache
line.  The subtrees' roots are the leaves of the next level of subtrees, which repeats
until one is left.  So no task ever sees more than one subtree, however large a source is.

* A null value is hashed as ``-``; others carry their length, so no two rows read alike.
* Rows are ordered by id.  Rows equal in it are ordered by their hash, and repeated rows are
  leaves of their own.  A null id or source comes first.
* A source with a single row has that leaf as its root.  An empty table has no rows and
  the root ``None``.
* Further columns are carried along; the names listed at :func:`place_leaves` are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tripgrid.llm.ordering import in_order
from tripgrid.llm.tables import stored

#: Neighbours that are hashed together.
FANOUT = 3
#: Levels of hashing in one stored subtree.
HEIGHT = 6
LEAVES = FANOUT ** HEIGHT
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column) -> Column:
    """The SHA-256 of a row's values, as bytes."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, fields)), 256))


# -- one subtree ---------------------------------------------------------------------

def joined_digest(digests: list[bytes]) -> bytes:
    """The hash of several hashes, each written as hexadecimal text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def nodes_in(levels: int) -> int:
    """The number of nodes of a full tree with that many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where each node of a full tree lies: one array for each level, from the root down."""
    if levels == 1:
        return (np.zeros(1, int),)
    upper, lower = levels // 2, levels - levels // 2
    starts = nodes_in(upper) + nodes_in(lower) * np.arange(FANOUT ** upper)
    return addresses(upper) + tuple((starts[:, None] + below).ravel() for below in addresses(lower))


def height_of(leaves: int) -> int:
    """How often ``leaves`` nodes are hashed together until one is left."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def build_subtree(leaves: list[bytes], height: int) -> bytes:
    """The nodes over ``leaves`` in stored order; places without a node hold zeros."""
    places, nodes = addresses(height + 1), bytearray(nodes_in(height + 1) * DIGEST)
    level = leaves
    for depth in range(height, -1, -1):
        for place, digest in zip(places[depth].tolist(), level):
            nodes[place * DIGEST:(place + 1) * DIGEST] = digest
        if depth:
            level = [joined_digest(level[i:i + FANOUT]) for i in range(0, len(level), FANOUT)]
    return bytes(nodes)


def way_up(nodes: bytes, height: int, leaves: int, leaf: int) -> bytes:
    """The proof of one leaf inside its subtree.

    For each level, two bytes say how many siblings stand before and after the node;
    their hashes follow.
    """
    places, steps = addresses(height + 1), []
    for depth in range(height, 0, -1):
        first = leaf - leaf % FANOUT
        run = range(first, min(first + FANOUT, leaves))
        steps.append(bytes([leaf - first, run.stop - leaf - 1]))
        for sibling in run:
            if sibling != leaf:
                at = int(places[depth][sibling]) * DIGEST
                steps.append(nodes[at:at + DIGEST])
        leaf, leaves = leaf // FANOUT, -(-leaves // FANOUT)
    return b"".join(steps)


def follow(leaf: bytes, proof: bytes) -> tuple[bytes, list[bytes]]:
    """The root that ``leaf`` leads to with ``proof``, and the proof's hashes in order."""
    at, siblings = 0, []
    while at < len(proof):
        before, after = proof[at], proof[at + 1]
        run = [proof[i:i + DIGEST] for i in range(at + 2, at + 2 + (before + after) * DIGEST, DIGEST)]
        leaf = joined_digest([*run[:before], leaf, *run[before:]])
        siblings += run
        at += 2 + (before + after) * DIGEST
    return leaf, siblings


# -- trees of any size ---------------------------------------------------------------

@dataclass
class HashTrees:
    """Stored subtrees of many trees, from the leaves' level up.

    Each level has ``tree, block, leaves, height, nodes, root``, where ``block`` counts the
    subtrees of a tree and, on the next level, is the number of a leaf.
    """

    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """``tree, root`` of every tree."""
        return self.levels[-1].select("tree", "root")


def build_trees(leaves: DataFrame) -> HashTrees:
    """Hash trees over ``tree, number, size, leaf``: the leaf's place and the tree's leaves."""
    @F.pandas_udf("nodes binary, root binary")
    def hashed(parts: pd.Series, heights: pd.Series) -> pd.DataFrame:
        rows = [build_subtree([joined[i:i + DIGEST] for i in range(0, len(joined), DIGEST)], height)
                for joined, height in zip(parts, heights)]
        return pd.DataFrame({"nodes": rows, "root": [nodes[:DIGEST] for nodes in rows]}, columns=["nodes", "root"])

    heights, levels, rest = F.array(*(F.lit(height_of(n)) for n in range(LEAVES + 1))), [], leaves
    while True:
        # A subtree is full unless it is the whole tree or its end, so its height follows from the tree's size.
        parts = F.transform(F.array_sort(F.collect_list(F.struct("number", "leaf"))), lambda node: node["leaf"])
        blocks = (rest.groupBy("tree", F.floor(F.col("number") / LEAVES).alias("block"))
                  .agg(F.max("size").alias("size"), F.count("*").alias("leaves"), parts.alias("parts"))
                  .withColumn("height", F.get(heights, F.least("size", F.lit(LEAVES)).cast("int")))
                  .withColumn("joined", F.aggregate("parts", F.lit(b""), lambda all_, one: F.concat(all_, one)))
                  .withColumn("hashed", hashed("joined", "height")))
        level = stored(blocks.select("tree", "block", "size", "leaves", "height", "hashed.*"), "subtrees")
        levels.append(level)
        if (level.agg(F.max("size")).first()[0] or 0) <= LEAVES:
            return HashTrees(levels)
        rest = level.select("tree", F.col("block").alias("number"), F.ceil(F.col("size") / LEAVES).alias("size"), F.col("root").alias("leaf"))


def prove(leaves: DataFrame, trees: HashTrees, above: DataFrame | None = None) -> DataFrame:
    """``leaves`` with ``proof``, the way from each leaf to the root of its tree.

    ``above`` has ``tree, proof``: a way on from there, which is added.
    """
    ways = above
    for depth in range(len(trees.levels) - 1, -1, -1):
        blocks = trees.levels[depth].select("tree", "block", "leaves", "height", "nodes")
        keys = ["tree"] if depth == len(trees.levels) - 1 else ["tree", "block"]
        blocks = blocks.withColumn("proof", F.lit(b"")) if ways is None else blocks.join(ways, keys)
        if depth:
            nodes = trees.levels[depth - 1].select("tree", F.col("block").alias("number"))
            ways = stored(_prove_level(nodes, blocks).select("tree", F.col("number").alias("block"), "proof"), "ways")
    return _prove_level(leaves, blocks)


def _prove_level(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` with ``proof``: the way up in their subtree and the subtree's own way on."""
    def siblings(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        own = block.iloc[0]
        return rows.assign(proof=[way_up(own["nodes"], own["height"], own["leaves"], number % LEAVES) + own["proof"]
                                  for number in rows["number"]])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", proof binary"
    grouped = nodes.withColumn("_block", F.floor(F.col("number") / LEAVES)).groupBy("tree", "_block")

    def without_key(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return siblings(rows.drop(columns="_block"), block) if len(rows) else pd.DataFrame()

    return grouped.cogroup(blocks.groupBy("tree", "block")).applyInPandas(without_key, schema)


# -- a dataset -----------------------------------------------------------------------

def place_leaves(rows: DataFrame, tree: str = "source", order: str = "doc_id") -> DataFrame:
    """Rows with a column ``leaf``, as a stored table with their place in the trees.

    Adds ``tree``, the number of the row's source, ``number``, its place there, and
    ``size``, the rows of the source.
    """
    ordered = in_order(rows.drop("tree"), [tree], [order, "leaf"], "leaves")
    sources = in_order(ordered.groupBy(F.col(tree).alias("_source")).agg(F.lit(0).alias("_all")), ["_all"], ["_source"], "sources")
    numbers = sources.select("_source", F.col("number").alias("tree"))
    return ordered.join(numbers, F.col(tree).eqNullSafe(F.col("_source"))).drop("_source")


@dataclass
class DatasetManifest:
    """The hash trees of a dataset: one for each source and one over the sources."""

    sources: HashTrees
    top: HashTrees
    root: bytes | None

    def prove(self, leaves: DataFrame) -> DataFrame:
        """``leaves``, placed as at building, with ``subroot`` and ``proof``, the way to the dataset's root."""
        roots = _top_leaves(self.sources)
        ways = prove(roots, self.top).select(F.col("number").alias("tree"), "proof")
        subroots = self.sources.roots().select("tree", F.col("root").alias("subroot"))
        return prove(leaves, self.sources, ways).join(F.broadcast(subroots) if roots.count() <= 10_000 else subroots, "tree")


def _top_leaves(sources: HashTrees) -> DataFrame:
    """The sources' roots as the leaves of the tree over them."""
    roots = sources.roots()
    return roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("number"), F.lit(roots.count()).alias("size"), F.col("root").alias("leaf"))


def build_manifest(leaves: DataFrame) -> DatasetManifest:
    """The manifest of a dataset whose rows went through :func:`place_leaves`."""
    sources = build_trees(leaves.select("tree", "number", "size", "leaf"))
    top = build_trees(_top_leaves(sources))
    root = top.roots().first()
    return DatasetManifest(sources, top, root and bytes(root["root"]))


@F.pandas_udf(T.StructType([T.StructField("root", T.BinaryType()), T.StructField("siblings", T.BinaryType())]))
def fold(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """``root`` that a leaf leads to with a proof, and ``siblings``, the hash of the proof's hashes."""
    for leaves, proofs in batches:
        folded = [(root, joined_digest(siblings)) for root, siblings in map(follow, leaves, proofs)]
        yield pd.DataFrame(folded, columns=["root", "siblings"])


def verify(leaves: DataFrame, manifest: DatasetManifest, received: str = "leaf") -> DataFrame:
    """Check the hashes in column ``received`` against the manifest.

    Adds ``subroot``, ``root``, ``proof_digest``, ``folded_root`` and ``verified``.
    Hashes are bytes.
    """
    root = F.lit(manifest.root).cast("binary")
    return (manifest.prove(leaves).withColumn("_folded", fold(F.col(received), F.col("proof")))
            .withColumns({"root": root, "proof_digest": F.col("_folded.siblings"), "folded_root": F.col("_folded.root"),
                          "verified": F.col("_folded.root") == root}).drop("_folded", "proof"))
