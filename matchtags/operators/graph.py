"""Connected components of an undirected graph given as an edge DataFrame.

Edges are rewritten in rounds until every component is a star around its
smallest vertex. A round has two halves: each vertex first links its larger
neighbours to the smallest vertex it knows, then its smaller neighbours and
itself to that vertex. The number of rounds grows with the logarithm of a
component's size, not with its longest path, and the edge count never grows.
Each round's edges are checkpointed to the session's shared checkpoint folder,
so the lineage stays one round long and a lost executor recomputes at most one
round. The smallest neighbour is a partially aggregated minimum, and the joins
on a vertex with many neighbours are ones that adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtags.session import shared_root


def star_edges(groups: DataFrame, members: str) -> DataFrame:
    """Edges linking every member of each group's array to the group's smallest member.

    A group of t members gives t - 1 edges instead of t(t - 1)/2 pairs, with
    the same connectivity.
    """
    arr = F.array_sort(F.array_distinct(F.col(members)))
    return (
        groups.select(arr.alias("_m"))
        .filter(F.size("_m") > 1)
        .select(F.col("_m")[0].alias("src"), F.explode(F.slice("_m", 2, F.size("_m"))).alias("dst"))
        .distinct()
    )


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """One half round over ``(src, dst)`` with ``src > dst``: the larger or the smaller neighbours move."""
    flipped = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    around = edges.unionByName(flipped) if larger else edges
    nearest = around.groupBy("src").agg(F.min("dst").alias("_low"))
    nearest = nearest.select("src", F.least("src", "_low").alias("_low"))
    if larger:
        moved = flipped.join(nearest, "src").select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
    else:
        moved = edges.join(nearest, "src").select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        moved = moved.unionByName(nearest.select("src", F.col("_low").alias("dst")))
    return moved.filter(F.col("src") != F.col("dst")).distinct()


def star_rounds(edges: DataFrame) -> Iterator[DataFrame]:
    """The checkpointed edges after each round; the last are stars ``(src, dst)`` around ``dst``."""
    shared_root(edges.sparkSession)
    pairs = edges.filter(F.col("src") != F.col("dst"))
    pairs = pairs.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    digest = [F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))]
    before = None
    while True:
        pairs = _relink(_relink(pairs, larger=True), larger=False).checkpoint()
        yield pairs
        after = pairs.agg(*digest).first()
        if after == before:
            return
        before = after


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(vertex, component)``: the smallest vertex reachable from each vertex.

    ``vertices`` has a column ``vertex``; ``edges`` has ``src`` and ``dst``
    (either direction). Runs until no edge changes, however long the chains.
    """
    stars = None
    for stars in star_rounds(edges):
        pass
    return (
        vertices.select("vertex")
        .distinct()
        .join(stars.select(F.col("src").alias("vertex"), F.col("dst").alias("_root")), "vertex", "left")
        .select("vertex", F.coalesce("_root", "vertex").alias("component"))
    )
