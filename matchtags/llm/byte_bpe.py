"""Byte-level BPE encoding and decoding of whole texts by a local rank file.

The tiktoken library does the encoding. Long texts are handed to it in parts
that end where the split pattern ends a match whatever follows, so the parts'
tokens are the whole text's. Token ids are kept packed, as little-endian
unsigned 32-bit integers, the form that training loaders map into memory.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

# The split pattern that belongs to the rank files of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space, as the split pattern's \s means it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A match always ends before white space that follows another character, and
# between an ASCII letter or digit and an ASCII sign.
SAFE_CUT = re.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])|(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{{-~])")
PART_CHARS = 1 << 16
# The pattern's engine runs out of stack on white space of about a million characters.
LONG_SPACE = re.compile(rf"[{SPACE}]{{10000,}}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteEncoder:
    """Encodes and decodes texts of any length; no string in a text counts as a special token."""

    def __init__(self, ranks: dict[bytes, int], part_chars: int = PART_CHARS) -> None:
        self.part_chars = part_chars
        self.by_pattern = tiktoken.Encoding("pattern", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.as_one = tiktoken.Encoding("one", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """Consecutive parts of the text, each with the encoding that treats it as within the whole."""
        start = 0
        while start < len(text):
            cut = SAFE_CUT.search(text, start + self.part_chars)
            end = cut.start() if cut else len(text)
            for run in LONG_SPACE.finditer(text, start, end):
                # The pattern leaves the last character to the word that follows.
                stop = run.end() - (run.end() < len(text))
                yield self.by_pattern, text[start : run.start()]
                yield self.as_one, text[run.start() : stop]
                start = stop
            yield self.by_pattern, text[start:end]
            start = end

    def encode(self, text: str | None) -> np.ndarray:
        ids = [np.array(encoding.encode_ordinary(part), dtype="<u4") for encoding, part in self.parts(text or "")]
        return np.concatenate(ids) if ids else np.empty(0, dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.by_pattern.decode_bytes(ids.tolist())


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``documents`` with ``token_ids``, the packed ids of each whole ``text``.

    Null and empty texts have no tokens. Very long texts are encoded part by
    part in one task. Repeated rows each return; all columns stay, but for one
    already named ``token_ids``, which is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    documents = documents.drop("token_ids")
    text_at = documents.columns.index("text")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(shared.value)
        for batch in batches:
            ids = pa.array([encoder.encode(text.as_py()).tobytes() for text in batch.column(text_at)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "token_ids"])

    schema = StructType([*documents.schema.fields, StructField("token_ids", BinaryType())])
    return documents.mapInArrow(emit, schema)


def decode_tokens(spark: SparkSession, token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The raw bytes that packed ids stand for; single tokens may hold parts of characters."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = ByteEncoder(shared.value)
        for batch in batches:
            yield batch.map(lambda ids: encoder.decode(np.frombuffer(ids, dtype="<u4")))

    return decoded(token_ids)
