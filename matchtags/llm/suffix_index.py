"""Removal of long byte strings that occur more than once in a corpus.

The index holds hashes of stretches of the texts, sorted by hash value, in
levels: a batch of documents becomes a small level, and two levels of equal
rank merge into one of the next, so each entry is rewritten only a logarithmic
number of times. Repeats are found by grouping the entries of all levels, not
by scanning a new batch against the older levels. Only stretches that start at
a synchronising position are kept: of the places within a long string, the one
whose bytes hash lowest. Equal strings choose the same place, so every long
match meets in the index, at one entry per hundred bytes or so.

An entry stands for all long strings that chose it, which overlap each other.
Entries whose whole stretch recurs settle all their strings at once, entries
whose hash occurs nowhere else settle them too. Where a match begins or ends,
the entry is cut into parts that are settled in the same way, and only within
the part that holds the edge are the strings compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtags.llm.tables import document_identity, hash_filter, materialise, maybe_in_column

ENTRY_SCHEMA = "key long, stretch long, _doc1 long, _doc2 long, low int, high int"
LEVEL_SCHEMA = ENTRY_SCHEMA + ", alone boolean"
MULTIPLIER = 0x9E3779B97F4A7C15
LOW_HALF = np.uint64(0xFFFFFFFF)
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class Powers:
    """Powers of the hash multiplier and of its inverse modulo 2^64, as far as the longest text needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            size = max(size, 2 * len(self.up))
            for name, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))


class ByteHashes:
    """Hashes of any substrings of one text in constant time each."""

    def __init__(self, text: bytes, powers: Powers) -> None:
        powers.reach(len(text) + 1)
        self.down = powers.down
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)] * powers.up[: len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(MULTIPLIER)
        return mixed ^ mixed >> np.uint64(29)


def sync_entries(text: bytes, length: int, powers: Powers) -> tuple[np.ndarray, ...] | None:
    """``key, stretch, low, high`` per entry: strings starting at ``low`` to ``high`` chose the suffix ``key``."""
    seed = length // 2
    choices = length - seed + 1
    if len(text) < length:
        return None
    hashes = ByteHashes(text, powers)
    keys = hashes.of(slice(0, len(text) - seed + 1), slice(seed, None))
    places = np.arange(len(keys), dtype=np.uint64)
    lowest, width = (keys & ~LOW_HALF) | (LOW_HALF - places), 1
    while width < choices:  # minimum over a sliding window, doubled until it spans all choices
        step = min(width, choices - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    low = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    high = np.append(low[1:], len(lowest)) - 1
    chosen = (LOW_HALF - (lowest[low] & LOW_HALF)).astype(np.int64)
    shape = ((chosen - low) * (length + 1) + high - low).astype(np.uint64)
    stretch = hashes.of(low, high + length) + shape * np.uint64(MULTIPLIER)
    return keys[chosen].view(np.int64), stretch.view(np.int64), low.astype(np.int32), high.astype(np.int32)


def suffix_entries(documents: DataFrame, length: int) -> DataFrame:
    """Index entries of all texts."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column(2)):
                entries = sync_entries((text.as_py() or "").encode(), length, powers)
                if entries:
                    parts.append(entries)
                    rows.append(np.full(len(entries[0]), row))
            if parts:
                key, stretch, low, high = (np.concatenate(c) for c in zip(*parts, strict=True))
                owner = pa.array(np.concatenate(rows))
                columns = [pa.array(key), pa.array(stretch), batch.column(0).take(owner), batch.column(1).take(owner)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(low), pa.array(high)], names=ENTRY_SCHEMA.replace(",", "").split()[::2])

    return documents.select(*[c.alias(n) for n, c in document_identity().items()], "text").mapInArrow(emit, ENTRY_SCHEMA)


@dataclass(frozen=True)
class Level:
    """A sorted run of entries; ``rank`` counts the merges behind it.

    ``alone`` marks entries that have no equal key in this level. Where a task
    sees only one side of an entry, the entry is left unmarked.
    """

    rank: int
    entries: DataFrame


def _mark_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = batch.column(0).to_numpy()
        differs = np.concatenate(([False], key[1:] != key[:-1], [False]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(differs[1:] & differs[:-1])], names=[*batch.schema.names[:6], "alone"])


def add_batch(levels: list[Level], documents: DataFrame, length: int) -> list[Level]:
    """The levels with a batch of new documents added; levels of equal rank merge."""
    new = Level(0, suffix_entries(documents, length))
    levels, columns = list(levels), new.entries.columns
    while levels and levels[-1].rank == new.rank:
        new = Level(new.rank + 1, levels.pop().entries.select(columns).unionByName(new.entries))
    ordered = new.entries.repartitionByRange(*columns[:4]).sortWithinPartitions("key", "stretch").mapInArrow(_mark_alone, LEVEL_SCHEMA)
    return [*levels, Level(new.rank, materialise(ordered, "suffix-level"))]


def settle(entries: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The ``open`` entries whose whole stretch recurs, and one entry per stretch of the keys that leave others open."""
    one = F.min(F.struct("_doc1", "_doc2", "low", "high")).alias("one")
    stretches = entries.groupBy("key", "stretch").agg(F.count("*").alias("n"), F.bool_or("open").alias("open"), one)
    stretches = stretches.withColumn("open", F.expr("open and n = 1"))
    keys = stretches.groupBy("key").agg(F.sum("n").alias("_n"), F.expr("count(*) > 1 and bool_or(open)").alias("unsettled"))
    met = materialise(stretches.join(keys.filter("_n > 1").drop("_n"), "key"), name)
    whole = entries.filter("open").join(met.filter("n > 1").select("key", "stretch"), ["key", "stretch"])
    return whole.select("_doc1", "_doc2", "low", "high"), met.filter("unsettled").select("key", "open", "one.*")


def split_entries(documents: DataFrame, edges: DataFrame, length: int, width: int) -> DataFrame:
    """``edges`` cut into entries of at most ``width`` strings each.

    The cuts lie at fixed distances from the place that an entry's strings
    chose, so equal strings fall into equal parts. The new key covers the bytes
    that all strings of a part share, the new stretch those of any of them.
    """
    edges = edges.groupBy("_doc1", "_doc2").agg(F.collect_list(F.struct("key", "open", "low", "high")).alias("edges"))
    edges = materialise(edges, "match-edges")
    seed = length // 2

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for doc1, doc2, text, found in zip(*batch.columns, strict=True):
                hashes = ByteHashes((text.as_py() or "").encode(), powers)
                parts = []
                for edge in found.as_py():
                    low, high = edge["low"], edge["high"]
                    place = high
                    if width > 1:
                        choices = hashes.of(slice(high, low + length - seed + 1), slice(high + seed, low + length + 1))
                        place = high + np.flatnonzero(choices.view(np.int64) == edge["key"])[-1]
                    last = place - width * np.arange((place - high) // width, (place - low) // width + 1)
                    first = last - width + 1
                    key = hashes.of(last, first + length) * np.uint64(MULTIPLIER) + np.int64(edge["key"]).view(np.uint64)
                    first, last = np.maximum(first, low), np.minimum(last, high)
                    parts.append((key, hashes.of(first, last + length), first, last, np.full(len(key), edge["open"])))
                key, stretch, first, last, still_open = (np.concatenate(c) for c in zip(*parts, strict=True))
                columns = [key.view(np.int64), stretch.view(np.int64), np.full(len(key), doc1.as_py()), np.full(len(key), doc2.as_py())]
                columns += [first.astype(np.int32), last.astype(np.int32), still_open]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*ENTRY_SCHEMA.replace(",", "").split()[::2], "open"])

    texts = documents.select(*[c.alias(n) for n, c in document_identity().items()], "text")
    has_edges = maybe_in_column(documents.sparkSession, hash_filter(edges.select("_doc1")), F.col("_doc1"))
    texts = texts.filter(has_edges).join(edges, ["_doc1", "_doc2"])
    texts = texts.dropDuplicates(["_doc1", "_doc2"]).select("_doc1", "_doc2", "text", "edges")
    return materialise(texts.mapInArrow(emit, ENTRY_SCHEMA + ", open boolean"), "edge-strings")


def repeated_strings(levels: list[Level], documents: DataFrame, length: int) -> DataFrame:
    """``(_doc1, _doc2, low, high)``: strings of ``length`` bytes starting there occur elsewhere too.

    ``documents`` holds the texts of all batches.
    """
    entries = reduce(DataFrame.unionByName, [level.entries for level in levels])
    if len(levels) == 1:
        entries = entries.filter("not alone")
    whole, edges = settle(entries.withColumn("open", F.lit(True)), "met-suffixes")
    parts, edges = settle(split_entries(documents, edges, length, math.isqrt(length - length // 2)), "met-parts")
    strings = split_entries(documents, edges, length, 1)
    again = strings.groupBy("key", "stretch").agg(F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    single = strings.filter("open").join(again, ["key", "stretch"]).select("_doc1", "_doc2", "low", "high")
    return whole.unionByName(parts).unionByName(single)


def remove_repeats(documents: DataFrame, length: int, levels: list[Level] | None = None) -> DataFrame:
    """``documents`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    A byte goes if a string of ``length`` bytes that covers it also starts at
    another place of the corpus, in the same document or elsewhere. All copies
    go, judged on the texts as given. Null texts are empty; rows that repeat an
    id and text are copies of each other; existing columns of these names are
    replaced. ``levels`` is the index of ``documents`` if there is one already.
    """
    levels = levels or add_batch([], documents, length)
    spans = repeated_strings(levels, documents, length)
    spans = spans.groupBy("_doc1", "_doc2").agg(F.collect_list(F.struct("low", "high")).alias("_spans"))
    spans = materialise(spans, "repeated-strings")

    @F.pandas_udf("kept binary, spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, found, strict=True):
            raw = text.encode()
            edges = np.zeros(len(raw) + 1, dtype=np.int64)
            np.add.at(edges, [s["low"] for s in spans], 1)
            np.add.at(edges, [s["high"] + length for s in spans], -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[:1].sum()) + np.count_nonzero(gone[1:] & ~gone[:-1])
            out.append((np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes(), runs))
        return pd.DataFrame(out, columns=["kept", "spans"])

    text = F.coalesce("text", F.lit(""))
    rows = documents.withColumns(document_identity())
    has_spans = maybe_in_column(documents.sparkSession, hash_filter(spans.select("_doc1")), F.col("_doc1"))
    whole = F.struct(F.encode(text, "UTF-8").alias("kept"), F.lit(0).cast("long").alias("spans"))
    untouched = rows.filter(~has_spans).withColumn("_cut", whole)
    found = rows.filter(has_spans).join(spans, ["_doc1", "_doc2"], "left")
    found = found.withColumn("_spans", F.coalesce("_spans", F.array().cast(spans.schema["_spans"].dataType)))
    found = found.withColumn("_cut", cut(text, F.col("_spans"))).drop("_spans")
    added = {"n_bytes": F.octet_length(text).cast("long"), "kept": F.col("_cut.kept"), "n_spans": F.col("_cut.spans")}
    rows = untouched.unionByName(found).withColumns(added)
    return rows.withColumn("n_removed", F.col("n_bytes") - F.octet_length("kept")).drop("_doc1", "_doc2", "_cut")
