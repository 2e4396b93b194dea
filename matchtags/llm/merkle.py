"""Merkle manifests of a table, with proofs that a row belongs to it.

The rows of each part of a table are the leaves of a tree, and the parts' roots
are the leaves of one more. Only every eighth level of nodes is written. A
proof needs siblings from all levels: those in between are computed anew from
the written nodes below them, one aligned subtree of up to 256 nodes at a time,
and dropped once the subtree's proofs have them.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from matchtags.llm.tables import materialise

STEP = 8


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or a dash if null."""
    texts = [f.cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def parents(digests: list[str]) -> list[str]:
    """The level above: the digest of every two nodes, or of the last alone."""
    return [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def subtree_root(digests: list[str], levels: int) -> str:
    for _ in range(levels):
        digests = parents(digests)
    return digests[0]


def subtree_paths(digests: list[str], levels: int) -> list[list[str]]:
    """For each node its siblings up to the subtree's root, marked ``L`` or ``R`` by their side; a lone node has ``R``."""
    paths: list[list[str]] = [[] for _ in digests]
    for level in range(levels):
        for i, path in enumerate(paths):
            at = i >> level
            path.append("L" + digests[at - 1] if at % 2 else "R" + "".join(digests[at + 1 : at + 2]))
        digests = parents(digests)
    return paths


def _subtrees(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of each aligned subtree in order, and how many levels it has."""
    place = [F.col("tree"), F.col("height"), F.shiftright("pos", STEP).alias("pos")]
    grouped = nodes.groupBy(*place).agg(F.sort_array(F.collect_list(F.struct("pos", "digest", "row"))).alias("nodes"))
    return grouped.withColumn("levels", F.greatest(F.lit(0), F.least(F.lit(STEP), F.col("height") - level)))


@F.pandas_udf(StringType())
def _roots(digests: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([subtree_root(list(d), n) for d, n in zip(digests, levels, strict=True)], dtype=object)


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _paths(digests: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([subtree_paths(list(d), n) for d, n in zip(digests, levels, strict=True)], dtype=object)


def _written_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every eighth level over ``tree, height, pos, digest, row``; the last has one node per tree."""
    levels = [leaves]
    tallest = leaves.agg(F.max("height")).first()[0] or 0
    for level in range(0, tallest, STEP):
        above = _subtrees(levels[-1], level).select("tree", "height", "pos", _roots("nodes.digest", "levels").alias("digest"))
        levels.append(materialise(above.withColumn("row", F.lit(None).cast("int")), "merkle-level"))
    return levels


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path`` and ``subroot``; ``above`` has ``tree, subroot, path`` from each tree's root upwards."""
    found = above.withColumn("pos", F.lit(0).cast("long"))
    for level in reversed(range(len(levels) - 1)):
        subtrees = _subtrees(levels[level], level * STEP).join(found, ["tree", "pos"])
        inner = _paths("nodes.digest", "levels")
        each = subtrees.select("tree", "subroot", "path", F.explode(F.arrays_zip("nodes", inner.alias("inner"))).alias("_n"))
        found = each.select("tree", "subroot", "_n.nodes.*", F.concat("_n.inner", "path").alias("path"))
    return found


def _height(leaves: Column) -> Column:
    """Levels above this many leaves: the binary digits of one less."""
    return F.when(leaves == 1, 0).otherwise(F.length(F.bin(leaves - 1)))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` in order: ``tree`` becomes its number from 0, ``pos`` the place within it.

    Ranges of rows are sorted in parallel; only one row per range and tree is ordered in one place.
    """
    order = ["tree", "key", "digest"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialise(ordered.withColumn("_row", F.monotonically_increasing_id()), "merkle-rows")
    ordered = ordered.withColumn("_range", F.shiftright("_row", 33))
    runs = ordered.groupBy("tree", "_range").agg(F.min("_row").alias("_start"), F.count("*").alias("_n"))
    same_tree = Window.partitionBy("tree")
    runs = runs.select(
        F.col("tree").alias("_name"),
        F.col("_range").alias("_part"),
        (F.sum("_n").over(same_tree.orderBy("_range")) - F.col("_n") - F.col("_start")).alias("_shift"),
        F.sum("_n").over(same_tree).alias("_leaves"),
        (F.dense_rank().over(Window.orderBy("tree")) - 1).cast("long").alias("_number"),
    )
    runs = materialise(runs, "merkle-ranges")
    placed = ordered.join(runs, ordered["tree"].eqNullSafe(runs["_name"]) & (ordered["_range"] == runs["_part"]))
    return placed.select(
        F.col("_number").alias("tree"), _height(F.col("_leaves")).alias("height"), (F.col("_row") + F.col("_shift")).alias("pos"), "digest", "row"
    )


@dataclass
class Manifest:
    """The written levels of each part's tree and of the tree above them; ``root`` is null for an empty table."""

    levels: list[DataFrame]
    top_levels: list[DataFrame]
    root: str | None

    def proofs(self) -> DataFrame:
        """``digest, subroot, path, row`` for every row of the table."""
        top = self.top_levels[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("path"))
        parts = self.top_levels[0].select("tree", "pos", F.col("digest").alias("subroot"), F.array().cast("array<string>").alias("path"))
        if len(self.top_levels) > 1:
            parts = _with_paths(self.top_levels, top).withColumn("subroot", F.col("digest"))
        above = materialise(parts.select(F.col("pos").alias("tree"), "subroot", "path"), "merkle-parts")
        if len(self.levels) > 1:
            return _with_paths(self.levels, above).select("digest", "subroot", "path", "row")
        return self.levels[0].join(above, "tree").select("digest", "subroot", "path", "row")


def build_manifest(rows: DataFrame, tree: Column, key: Column, digest: Column, carry: Column) -> Manifest:
    """The manifest of ``rows``: one tree per value of ``tree``, leaves by ascending ``key``.

    Null trees and keys come first. Rows with equal keys order by digest, and
    equal rows are leaves of their own. ``carry`` is returned with each proof
    as ``row``. Texts of any length enter only through their digest.
    """
    leaves = rows.select(tree.alias("tree"), key.alias("key"), digest.alias("digest"), carry.alias("row"))
    levels = _written_levels(materialise(_numbered(materialise(leaves, "merkle-digests")), "merkle-leaves"))
    parts = levels[-1].select(
        F.lit(0).cast("long").alias("tree"),
        _height(F.count("*").over(Window.partitionBy())).alias("height"),
        F.col("tree").alias("pos"),
        "digest",
        F.lit(None).cast("int").alias("row"),
    )
    top_levels = _written_levels(materialise(parts, "merkle-parts"))
    root = top_levels[-1].first()
    return Manifest(levels, top_levels, root and root["digest"])


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""

    def up(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith("L"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(path, leaf, up)


def path_digest(path: Column) -> Column:
    """SHA-256 of the siblings from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.substring(s, 2, 64)), ""), 256)
