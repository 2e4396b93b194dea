"""Source targets against step-by-step redistribution."""

from __future__ import annotations

import random

import pytest

from matchtags.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, target string"


def brute_targets(totals: dict, weights: list[float], share: float, most: float) -> dict:
    order = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, full = share * sum(totals.values()), {}
    while True:
        left = [s for s in order if s not in full]
        rest = budget - sum(full.values())
        offered = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s: most * totals[s] for s in left if offered[s] > most * totals[s]}
        if not over:
            return full | offered
        full |= over


def test_targets_and_taken_words(spark):
    rng = random.Random(2)
    rows = []
    for source, docs in (("b", 300), ("a", 40), (None, 20), ("Z", 5), ("é", 90), ("empty", 2)):
        for _ in range(docs):
            words = 0 if source == "empty" else rng.randrange(0, 60)
            rows.append((len(rows), " \t".join(["w x"] * words) if words else rng.choice([None, "", " "]), source, "clash"))
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(frame, [5, 2, 1], share=1.5, max_epochs=2).collect()
    totals = {}
    for _, text, source, _ in rows:
        totals[source] = totals.get(source, 0) + len((text or "").replace("\t", " ").replace(" ", "_").split())
    want = brute_targets(totals, [5, 2, 1], 1.5, 2)
    taken = dict.fromkeys(totals, 0)
    for r in got:
        assert r.source_size == totals[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    for source, total in taken.items():
        assert total == pytest.approx(want[source], abs=30)
    again = mix_sources(frame.repartition(5), [5, 2, 1], share=1.5, max_epochs=2).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)


def test_fraction_is_a_sample_of_whole_documents(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a", "b", None]), None) for i in range(600)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(frame, [1, 2, 5], share=0.8, max_epochs=1.3).collect()
    for source in ("a", "b", None):
        docs = [r for r in got if r.source == source]
        assert sum(r.taken for r in docs) == int(docs[0].target)
        assert sum(0 < r.part < r["size"] for r in docs) <= 1
        assert {r.part == r["size"] for r in docs} == {True, False}
    other = mix_sources(frame, [1, 2, 5], share=0.8, max_epochs=1.3, seed=1).collect()
    assert {r.doc_id for r in got if r.part} != {r.doc_id for r in other if r.part}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), [1], max_epochs=2).count() == 0
