"""Near-duplicate groups by 64-bit SimHash fingerprints.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles, so texts that share most shingles differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchtags.llm.tables import materialise
from matchtags.operators.graph import connected_components

HASH_SEED = 42


def text_fingerprint(text: str | None, words: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    ASCII letters are lower-cased, words are split at ASCII white space, and a
    text shorter than a shingle is one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(tokens))
    spans = zip(starts[: len(tokens) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """Column of signed 64-bit fingerprints of whole texts."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return of_texts(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the given bits."""
    return [sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def _around(centre: Column, flips: list[int]) -> Column:
    """Array of the variants of ``centre``. One text literal plans faster than thousands of numbers."""
    masks = F.split(F.lit(",".join(str(_signed(m)) for m in flips)), ",").cast("array<long>")
    return F.transform(masks, lambda mask: centre.bitwiseXOR(mask))


def _collisions(prints: DataFrame, variants: Column) -> DataFrame:
    """Each fingerprint with the smallest one that shares a variant with it, where another does."""
    shared = Window.partitionBy("_variant")
    return (
        prints.select("fp", F.explode(variants).alias("_variant"))
        .select("fp", F.min("fp").over(shared).alias("low"), F.max("fp").over(shared).alias("_high"))
        .filter(F.col("low") != F.col("_high"))
    )


def _crowded(prints: DataFrame, distance: int) -> DataFrame:
    """The fingerprints that may have another within ``distance``; loses none that has.

    Two fingerprints within the distance agree on all but two thirds of it in
    two of three blocks, so the balls are drawn in those two blocks only, with
    few variants. Most fingerprints of a corpus have no neighbour and stop here.
    """
    blocks = [range(0, 21), range(21, 42), range(42, 64)]
    near = 2 * distance // 3
    balls = []
    for left_out in blocks:
        kept = [b for b in range(64) if b not in left_out]
        centre = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in kept))))
        balls.append(_around(centre, _flips(kept, -(-near // 2))))
    return _collisions(prints, F.concat(*balls)).select("fp").distinct()


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(src, dst)`` that connect exactly the fingerprints within ``distance`` bits of each other.

    ``prints`` holds distinct fingerprints in ``fp``; ``distance`` is even.
    Every fingerprint emits all variants within half the distance. Two that
    share a variant are within the distance (each is at most half of it away),
    and two within the distance share one half way between them. So each
    fingerprint links to the smallest one under the same variant: the groups
    are those of all pairs, while a crowd of n makes n links, not n squared.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    ball = _around(F.col("fp"), _flips(list(range(64)), distance // 2))
    met = _collisions(_crowded(prints, distance), ball)
    return met.filter(F.col("fp") != F.col("low")).select(F.col("fp").alias("src"), F.col("low").alias("dst")).distinct()


def _grouped(documents: DataFrame, words: int, distance: int) -> DataFrame:
    """``(doc_id, text_hash, fp, component, component_id)`` per row; ``component`` is the group's smallest fingerprint."""
    marked = materialise(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), words).alias("fp")),
        "fingerprints",
    )
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("_first"))
    links = fingerprint_links(prints.select("fp"), distance)
    roots = connected_components(prints.select(F.col("fp").alias("vertex")), links)
    rooted = prints.join(roots.withColumnRenamed("vertex", "fp"), "fp")
    named = rooted.groupBy("component").agg(F.min("_first").alias("component_id"))
    labels = materialise(rooted.join(named, "component").select("fp", "component", "component_id"), "fingerprint-groups")
    return marked.join(labels, "fp")


def near_duplicate_groups(documents: DataFrame, words: int, distance: int) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id)`` per row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``distance`` differing bits lead to. Null and empty texts have fingerprint
    zero and link like any other; repeated rows each return; a null ``doc_id``
    is a member but never names a group that has another id. Other columns are
    ignored, and an empty table gives an empty result.
    """
    return _grouped(documents, words, distance).select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, words: int, distance: int) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    Groups are told apart by their texts, so null or repeated ids never merge them.
    """
    groups = _grouped(documents, words, distance)
    stays = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("_one"))
    stays = stays.select(F.col("_one.doc_id").alias("_stay_id"), F.col("_one.text_hash").alias("_stay_hash"))
    rows = documents.withColumn("_text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_stay_id")) & (F.col("_text_hash") == F.col("_stay_hash"))
    return rows.join(stays, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
