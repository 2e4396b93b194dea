"""Held-out accuracy of the toxicity model."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchtags.llm.jobs import toxicity_scores
from matchtags.llm.toxicity import train_toxicity


def test_held_out_accuracy(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    scored = toxicity_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").filter("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] > 0.97 * (counts[0, 0] + counts.get((0, 1), 0))


def test_odd_rows_and_missing_classes(spark):
    rows = [(1, None, "clash"), (2, "", "clash"), (2, "a b", None), (None, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 0), (None, 1)], "doc_id long, toxic int")
    scores = [r.score for r in train_toxicity(docs, labels).score(docs).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert train_toxicity(docs, labels.limit(0)).score(docs).filter(F.col("score") != 0).count() == 0
