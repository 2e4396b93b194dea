"""Manifests and proofs against trees built whole in memory."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from matchtags.llm.merkle import build_manifest, fold_path, path_digest, row_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def whole_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings."""
    level, at, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, i in enumerate(at):
            paths[leaf] += level[i ^ 1 : (i ^ 1) + 1]
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], paths


@pytest.mark.parametrize("sizes", [{"de": 1}, {"de": 5, None: 3}, {"a": 256, "b": 257, "é": 700, "z": 1}, {f"part {i}": 1 + i % 3 for i in range(300)}])
def test_matches_whole_trees(spark, sizes):
    rng = random.Random(4)
    rows = [(i, part, rng.choice([None, "", "é😀", str(i)])) for i, part in enumerate(p for p, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, lang string, text string, digest string").repartition(5)
    manifest = build_manifest(frame, F.col("lang"), F.col("doc_id"), row_digest(F.col("doc_id"), F.col("text")), F.col("doc_id"))
    found = manifest.proofs().select("row", "subroot", "digest", path_digest(F.col("path")).alias("proof"), fold_path(F.col("digest"), F.col("path")).alias("up"))
    got = {r.row: r for r in found.collect()}
    trees = {}
    for part in sorted(sizes, key=lambda p: (p is not None, (p or "").encode())):
        own = sorted(r for r in rows if r[1] == part)
        fields = [[str(i), t] for i, _, t in own]
        trees[part] = [r[0] for r in own], *whole_tree([digest(*["-" if f is None else f"{len(f.encode())}:{f}" for f in fs]) for fs in fields])
    root, above = whole_tree([subroot for _, subroot, _ in trees.values()])
    assert manifest.root == root and len(got) == len(rows)
    for (ids, subroot, paths), upper in zip(trees.values(), above, strict=True):
        for i, path in zip(ids, paths, strict=True):
            assert (got[i].subroot, got[i].proof, got[i].up) == (subroot, digest(*path, *upper), root)


def test_repeated_rows_and_empty_table(spark):
    frame = spark.createDataFrame([(None, None)] * 3 + [(1, "a")] * 2, "doc_id long, lang string")
    manifest = build_manifest(frame, F.col("lang"), F.col("doc_id"), row_digest(F.col("doc_id")), F.col("doc_id"))
    roots = manifest.proofs().select(fold_path(F.col("digest"), F.col("path")).alias("up")).collect()
    assert [r.up for r in roots] == [manifest.root] * 5
    empty = build_manifest(frame.limit(0), F.col("lang"), F.col("doc_id"), row_digest(F.col("doc_id")), F.col("doc_id"))
    assert empty.root is None and empty.proofs().count() == 0
