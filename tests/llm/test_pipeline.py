"""The pipeline's stages on the small corpus tables."""

from __future__ import annotations

import corpus_pipeline
from matchtags.llm.jobs import benchmark_leaks


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    leaking = {r.doc_id for r in benchmark_leaks(spark, sf001).collect()}
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns[: len(docs.columns)] == docs.columns
    rows = mixed.select("doc_id", "size", "taken").collect()
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert leaking and not leaking & {r.doc_id for r in rows}
    assert all(r.taken <= 2 * r["size"] for r in rows)


def test_every_stage_takes_odd_tables(spark, odd):
    columns = spark.read.parquet(f"{odd}/documents.parquet").columns
    assert corpus_pipeline.run(spark, odd).columns[: len(columns)] == columns


def test_a_leak_removes_no_other_document_with_its_id(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").filter("length(text) > 100").first().text
    rows = [(None, item), (None, "first other text"), (7, item), (7, "second other text")]
    kept = corpus_pipeline.without_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), sf001)
    assert sorted(r.text for r in kept.collect()) == ["first other text", "second other text"]
