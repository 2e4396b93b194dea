"""Search for benchmark items in training documents, exact or edited.

Word n-grams that a document shares with a test item are seeds. Around them a
passage is cut out, and its alignment with the item, started at the seed that
is rarest in the corpus, tells how much of the item the document holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtags.llm.tables import hash_filter, materialise, maybe_in

WORD = re.compile(r"\w+")
MATCH, MISMATCH, GAP = 2, -1, -1
# With these scores, an alignment bridges at most this many inserted words per word of the item, however they are spread.
BRIDGED = MATCH // -GAP


def text_words(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and underscores."""
    return WORD.findall((text or "").lower())


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, given the words' hashes."""
    count = max(0, len(words) - size + 1)
    out = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def seed_size(words: int, most: int, similarity: float) -> int:
    """Words per seed for an item, at most ``most``.

    A copy that keeps ``similarity`` of the item has few broken places, so some
    run between them is at least this long: every such copy holds a seed.
    """
    broken = int((1 - similarity) * words + 1e-9)
    return min(most, -(-(words - broken) // (broken + 1)))


def aligned_share(item: np.ndarray, passage: np.ndarray) -> float:
    """Share of the item's words matched by its best local alignment with the passage (Smith-Waterman).

    The number of matches rides in the low digits of the score, so that equal
    scores prefer more matches.
    """
    unit = 1 << 20
    steps = np.arange(len(passage) + 1, dtype=np.int64) * (GAP * unit)
    above, best = np.zeros(len(passage) + 1, dtype=np.int64), 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = above[:-1] + np.where(passage == word, MATCH * unit + 1, MISMATCH * unit)
        np.maximum(row, above + GAP * unit, out=row)
        np.maximum(row, 0, out=row)
        row = np.maximum.accumulate(row - steps) + steps
        row[row < unit] = 0
        best, above = max(best, int(row.max())), row
    return (best % unit) / len(item)


def _item_grams(benchmark: DataFrame, seed_words: int, similarity: float) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for item_id, text in zip(batch.column(0), batch.column(1), strict=True):
                words = np.array([known[w] for w in text_words(text.as_py())], dtype=np.uint64)
                size = seed_size(len(words), seed_words, similarity)
                grams = gram_hashes(words, size) if size else np.empty(0, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([item_id.as_py()] * len(grams), pa.int64()),
                        pa.array(grams),
                        pa.array(np.arange(len(grams), dtype=np.int32)),
                        pa.array(np.full(len(grams), size, dtype=np.int32)),
                        pa.array(np.full(len(grams), len(words), dtype=np.int32)),
                    ],
                    names=["item_id", "gram", "item_pos", "size", "item_words"],
                )

    schema = "item_id long, gram long, item_pos int, size int, item_words int"
    return benchmark.select("item_id", "text").mapInArrow(emit, schema)


def _passages(documents: DataFrame, seen: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """Stretches of documents around possible seeds, ``reach`` words to each side, with the seeds' places."""
    shared = documents.sparkSession.sparkContext.broadcast(seen)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, rows = WordHashes(), []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                words = np.array([known[w] for w in text_words(text.as_py())], dtype=np.uint64)
                places, found = [], []
                for size in sizes:
                    grams = gram_hashes(words, size)
                    maybe = maybe_in(shared.value, grams)
                    places.append(np.flatnonzero(maybe))
                    found.append(grams[maybe])
                at, grams = np.concatenate(places), np.concatenate(found)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, grams = at[order], grams[order]
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > reach) + 1):
                    start = max(0, int(at[part[0]]) - reach)
                    stretch = words[start : int(at[part[-1]]) + reach].view(np.int64)
                    rows.append(
                        {"doc_id": doc_id.as_py(), "start": start, "words": stretch, "grams": grams[part], "places": at[part] - start}
                    )
            types = [("doc_id", pa.int64()), ("start", pa.int64())]
            types += [(name, pa.list_(pa.int64())) for name in ("words", "grams", "places")]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(types))

    schema = "doc_id long, start long, words array<long>, grams array<long>, places array<long>"
    return documents.select("doc_id", "text").mapInArrow(emit, schema)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, seed_words: int, similarity: float) -> DataFrame:
    """``(doc_id, item_id, similarity)`` for each document that holds ``similarity`` of an item's words or more.

    A document and item that share a run of words are aligned: ``seed_words``
    of them, or fewer where a copy with words changed all over could be left
    without such a run. So every copy is found in which the places with changed,
    missing or added words are no more than ``1 - similarity`` of the item's
    words. Of several seeds in one stretch of text, the one in the fewest
    stretches of the corpus says where. Items without words match nothing, null
    and empty texts hold nothing, and repeated rows or ids give one row with the
    highest similarity. Of very long texts, only the stretches around seeds
    leave the task that reads them. Other columns are ignored.
    """
    grams = materialise(_item_grams(benchmark, seed_words, similarity), "item-grams")
    sizes = [r[0] for r in grams.select("size").distinct().collect()]
    longest = grams.agg(F.max("item_words")).first()[0]
    if not sizes:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    passages = _passages(documents, hash_filter(grams.select("gram")), sizes, (1 + BRIDGED) * longest)
    found = materialise(
        passages.withColumn("passage", F.xxhash64("doc_id", "start", "words")),
        "seeded-passages",
    )
    seeds = found.select("passage", F.explode(F.arrays_zip("grams", "places")).alias("_s"))
    seeds = seeds.select("passage", F.col("_s.grams").alias("gram"), F.col("_s.places").alias("place"))
    known = grams.groupBy("gram").agg(F.collect_set(F.struct("item_id", "item_pos", "item_words")).alias("_items"))
    counted = seeds.groupBy("gram").agg(F.count("*").alias("_spread")).join(known, "gram")
    pairs = (
        seeds.join(counted, "gram")
        .select("passage", "place", "_spread", F.explode("_items").alias("_i"))
        .groupBy("passage", "_i.item_id", F.floor((F.col("place") - F.col("_i.item_pos")) / F.col("_i.item_words")).alias("_region"))
        .agg(F.min(F.struct("_spread", (F.col("place") - F.col("_i.item_pos")).alias("from"))).alias("_rarest"))
    )

    @F.pandas_udf("double")
    def share(items: pd.Series, passages: pd.Series, starts: pd.Series) -> pd.Series:
        known = WordHashes()
        out = []
        for item, passage, start in zip(items, passages, starts, strict=True):
            words = np.array([known[w] for w in text_words(item)], dtype=np.uint64).view(np.int64)
            slack = (BRIDGED + 1) * len(words)  # a region's other seeds start less than an item's length away
            out.append(aligned_share(words, np.asarray(passage)[max(0, start - slack) : start + len(words) + slack]))
        return pd.Series(out, dtype="float64")

    items = benchmark.select("item_id", F.col("text").alias("_item"))
    scored = pairs.join(found.select("passage", "doc_id", "words"), "passage").join(items, "item_id")
    scored = scored.select("doc_id", "item_id", share("_item", "words", F.col("_rarest.from")).alias("similarity"))
    return scored.filter(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
