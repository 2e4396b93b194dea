"""Prepares a corpus for training: from raw documents to a weighted mix.

``run`` applies ``STAGES`` in order to ``documents.parquet``. Each stage takes
the table that the one before wrote, and returns the documents it keeps with
the same columns; the last adds how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtags.jobs import table_path
from matchtags.llm.decontaminate import benchmark_matches
from matchtags.llm.jobs import TOXIC_SCORE
from matchtags.llm.line_dedup import drop_common_lines
from matchtags.llm.mixing import mix_sources
from matchtags.llm.simhash import keep_one_per_group
from matchtags.llm.tables import materialise
from matchtags.llm.toxicity import held_out, train_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; a quarter of the labels stays unseen for its evaluation."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return model.score(docs).filter(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines shared by ten or more documents out of the texts; every document stays."""
    cleaned = drop_common_lines(docs, min_docs=10).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs, words=4, distance=4)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold most of a benchmark item; id and text together name a document."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    named = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    searched = named.select(F.col("_document").alias("doc_id"), "text")
    leaks = benchmark_matches(searched, benchmark, seed_words=5, similarity=0.8).select(F.col("doc_id").alias("_leak")).distinct()
    leaks = materialise(leaks, "leaking-documents")
    return named.join(leaks, named["_document"] == leaks["_leak"], "left_anti").drop("_document")


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say how many words of each document the mix takes, with source weights 5, 2, 1 in turn and two epochs at most."""
    return mix_sources(docs, weights=[5, 2, 1], share=1.5, max_epochs=2)


STAGES = [
    ("toxicity", without_toxic),
    ("line deduplication", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of ``documents.parquet`` in ``data_dir``; each stage's result is written to the shared folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
