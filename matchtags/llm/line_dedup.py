"""Corpus-wide removal of lines that many documents share.

Lines travel as hashes, never as text. The hashes are range-partitioned and
sorted by hash, document and position, so each line's occurrences form one run
that a task reads in a single stream; a very frequent line's run spreads over
several partitions. The outcome is one compressed bitmap of kept lines per
document, which is then applied to the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtags.llm.tables import document_identity
from matchtags.session import shared_root

WHITE_SPACE = b" \t\n\x0b\x0c\r"
LINE_COLUMNS = ["key1", "key2", "doc1", "doc2", "pos"]
LINE_SCHEMA = "key1 long, key2 long, doc1 long, doc2 long, pos int"


def line_keys(text: str | None) -> list[bytes]:
    """The key of each line: white space stripped at both ends, ASCII letters lower-cased."""
    return [line.strip(WHITE_SPACE).lower() for line in (text or "").encode().split(b"\n")]


def _hashed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, positions = [], [], []
            for row, text in enumerate(batch.column(2)):
                for pos, key in enumerate(line_keys(text.as_py())):
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        keys.append(xxhash.xxh3_128_digest(key))
                        owners.append(row)
                        positions.append(pos)
            halves = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)
            at = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.ascontiguousarray(halves[:, 0])),
                    pa.array(np.ascontiguousarray(halves[:, 1])),
                    batch.column(0).take(at),
                    batch.column(1).take(at),
                    pa.array(positions, pa.int32()),
                ],
                names=LINE_COLUMNS,
            )

    return documents.select(*[c.alias(n) for n, c in document_identity().items()], "text").mapInArrow(emit, LINE_SCHEMA)


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The rows of each batch, and which of them start a run of one key or a document within it."""
    before = np.empty((0, len(LINE_COLUMNS)), dtype=np.int64)
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if len(rows):
            joined = np.concatenate([before, rows])
            same = joined[1:, :4] == joined[:-1, :4]
            first = np.zeros(1 - len(before), dtype=bool)
            yield rows, ~np.append(first, same[:, :2].all(axis=1)), ~np.append(first, same.all(axis=1))
            before = rows[-1:]


def _split_runs(lines: DataFrame) -> dict[tuple[int, int], int]:
    """Documents per key whose run crosses partitions; at most two keys per partition come to the driver."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: list[dict] = []
        for rows, new_run, new_doc in _marked(batches):
            starts = np.flatnonzero(new_run)
            if edges:
                edges[-1]["docs"] += int(new_doc[: starts[0] if len(starts) else None].sum())
            for i in dict.fromkeys([*starts[: not edges], *starts[-1:]]):
                after = starts[starts > i]
                docs = int(new_doc[i : after[0] if len(after) else None].sum())
                edges[1:] = [{"key1": int(rows[i, 0]), "key2": int(rows[i, 1]), "docs": docs}]
        yield pa.RecordBatch.from_pylist(edges, pa.schema([(name, pa.int64()) for name in ("key1", "key2", "docs")]))

    edges = lines.mapInArrow(emit, "key1 long, key2 long, docs long")
    totals = edges.groupBy("key1", "key2").agg(F.sum("docs").alias("docs"), F.count("*").alias("parts"))
    return {(r.key1, r.key2): r.docs for r in totals.filter("parts > 1").collect()}


def keep_bitmaps(documents: DataFrame, min_docs: int, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``(_doc1, _doc2, keep_bitmap)`` of each document that loses lines.

    A line whose key has ``min_chars`` code points or more and occurs in
    ``min_docs`` documents or more is lost everywhere, or with ``keep_first``
    everywhere but at its first occurrence. ``keep_bitmap`` is a deflated bit
    string, 1 for a kept line; lines past its end are kept.
    """
    shared_root(documents.sparkSession)
    order = LINE_COLUMNS[:4]
    lines = _hashed_lines(documents, min_chars).repartitionByRange(*order).sortWithinPartitions(*LINE_COLUMNS).checkpoint()
    split = _split_runs(lines)
    earlier = _first_partitions(lines, split) if keep_first and split else {}

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A run streams through once it has shown enough documents; only the rows before that are held.
        part, held, common = TaskContext.get().partitionId(), None, False
        for marked in _marked(batches):
            rows, new_run, new_doc = marked if held is None else map(np.concatenate, zip(held, marked, strict=True))
            starts = np.union1d(0, np.flatnonzero(new_run))
            often = np.add.reduceat(new_doc.astype(np.int64), starts) >= min_docs
            first = new_run[starts]
            often[0] |= common and not first[0]
            known = False
            for i in {0, len(starts) - 1}:
                key = (int(rows[starts[i], 0]), int(rows[starts[i], 1]))
                known = key in split
                if known:
                    often[i] = split[key] >= min_docs
                    first[i] &= earlier.get(key, part) == part
            common = bool(often[-1])
            lost = np.repeat(often, np.diff(np.append(starts, len(rows))))
            if keep_first:
                lost[starts[first]] = False
            held = None if common or known else tuple(a[starts[-1] :] for a in (rows, new_run, new_doc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[lost, 2]), pa.array(rows[lost, 3]), pa.array(rows[lost, 4].astype(np.int32))],
                names=["_doc1", "_doc2", "_pos"],
            )

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        def pack(lost: np.ndarray) -> bytes:
            kept = np.ones(lost.max() // 8 * 8 + 8, dtype=bool)
            kept[lost] = False
            return zlib.compress(np.packbits(kept).tobytes())

        return positions.map(pack)

    lost = lines.mapInArrow(emit, "_doc1 long, _doc2 long, _pos int")
    return lost.groupBy("_doc1", "_doc2").agg(F.collect_set("_pos").alias("_lost")).select(
        "_doc1", "_doc2", bitmap("_lost").alias("keep_bitmap")
    )


def _first_partitions(lines: DataFrame, split: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """The first partition of each run that crosses partitions."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), set()
        for rows, _, _ in _marked(batches):
            seen |= {(int(rows[i, 0]), int(rows[i, 1])) for i in (0, -1)} & split.keys()
        yield pa.RecordBatch.from_pylist(
            [{"key1": a, "key2": b, "part": part} for a, b in seen],
            pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("part", pa.int32())]),
        )

    found = lines.mapInArrow(emit, "key1 long, key2 long, part int")
    return {(r.key1, r.key2): r.part for r in found.groupBy("key1", "key2").agg(F.min("part").alias("part")).collect()}


def drop_common_lines(
    documents: DataFrame, min_docs: int, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """``documents`` with common lines taken out of ``text``; adds ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line, which no rule drops. Rows that
    repeat an id and text exactly count as one document and each lose the same
    lines. A very long text is split in one task, which holds it whole. Extra columns stay; existing ones named like the added are replaced.
    """
    bitmaps = keep_bitmaps(documents, min_docs, min_chars, keep_first)

    @F.pandas_udf("text string, dropped long")
    def kept(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
        out = []
        for text, packed in zip(texts, bitmaps, strict=True):
            if packed is None:
                out.append((text, 0))
                continue
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))[: len(lines)]
            bits = np.concatenate([bits, np.ones(len(lines) - len(bits), dtype=np.uint8)])
            stay = [line for line, bit in zip(lines, bits.tolist(), strict=True) if bit]
            out.append(("\n".join(stay), len(lines) - len(stay)))
        return pd.DataFrame(out, columns=["text", "dropped"])

    text = F.coalesce("text", F.lit(""))
    rows = documents.withColumns(document_identity()).join(bitmaps, ["_doc1", "_doc2"], "left")
    return (
        rows.withColumn("_kept", kept(text, F.col("keep_bitmap")))
        .withColumns(
            {
                "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
                "n_dropped": F.col("_kept.dropped"),
                "text": F.col("_kept.text"),
            }
        )
        .drop("_doc1", "_doc2", "keep_bitmap", "_kept")
    )
