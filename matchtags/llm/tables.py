"""Intermediate tables shared by the operators of this package."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtags.session import fresh_path

FILTER_BITS = 1 << 25


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared root and read it back.

    Cuts the lineage with a copy that survives lost executors, and gives the
    planner the table's true size for its choice of join.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_identity() -> dict:
    """Two hashes, ``_doc1`` and ``_doc2``, that name a row by its id and whole text."""
    text = F.coalesce("text", F.lit(""))
    return {"_doc1": F.xxhash64("doc_id", text), "_doc2": F.xxhash64(text, "doc_id")}


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A Bloom filter of the 64-bit hashes in a one-column table: 4 MB, however many there are."""
    value = F.col(hashes.columns[0])
    bits = hashes.select(F.explode(F.array(value, F.shiftright(value, 32))).alias("_h"))
    bits = bits.select(F.col("_h").bitwiseAND(FILTER_BITS - 1).alias("_bit"))
    one = F.expr("shiftleft(1L, cast(_bit & 63 as int))")
    words = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for row in bits.groupBy(F.shiftright("_bit", 6).alias("_word")).agg(F.bit_or(one).alias("_set")).toLocalIterator():
        words[row[0]] = row[1]
    return words


def maybe_in(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are certainly not in the filter."""

    def probe(at: np.ndarray) -> np.ndarray:
        at = at & (FILTER_BITS - 1)
        return (words[at >> 6] >> (at & 63) & 1).astype(bool)

    return probe(hashes) & probe(hashes >> 32)


def maybe_in_column(spark: SparkSession, words: np.ndarray, hashes: Column) -> Column:
    """``maybe_in`` for a column, to keep rows without a partner out of a join's shuffle."""
    shared = spark.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def probe(values: pd.Series) -> pd.Series:
        return pd.Series(maybe_in(shared.value, values.to_numpy(dtype=np.int64)))

    return probe(hashes)
