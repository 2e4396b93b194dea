"""Sketch differences against plain set differences."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from matchtags.llm import paragraph_sketch
from matchtags.llm.paragraph_sketch import count_differences, sketch_differences, version_likeness, version_pairs

SCHEMA = "doc_id long, text string, pair string"


def paragraphs(text: str) -> set[str]:
    return set(re.findall(r"[^\n]{1,128}", text))


def test_likeness_matches_sets(spark):
    rng = random.Random(6)
    lines = [f"Zeile {i} É😀 " * rng.randrange(1, 30) for i in range(60)]
    rows = [(i * 37, "\n".join(rng.choices(lines, k=rng.randrange(1, 40)))) for i in range(150)]
    rows += [(8001, None), (8002, ""), (9_000_000, "\n".join(f"long {i}" for i in range(4000))), (9_000_001, "x"), (9_000_002, "x")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in version_likeness(frame).collect()}
    texts = [text or "" for _, text in rows]
    prints = {}
    for k, (doc_id, _) in enumerate(rows):
        text, after = texts[k], texts[(k + 1) % len(texts)]
        cut = len(text) // 2
        edited = text[: len(text) - cut] + after[:cut]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, row.near_edited), (after, row.near_next)):
            a, b = paragraphs(text), paragraphs(other)
            assert near == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)
        prints.setdefault(frozenset(paragraphs(text)), set()).add(row.fingerprint)
        prints.setdefault(frozenset(paragraphs(edited)), set()).add(row.edited_fingerprint)
    assert all(len(found) == 1 for found in prints.values())
    assert len({f for found in prints.values() for f in found}) == len(prints)


def test_recovers_digests_and_reports_small_sketches(spark):
    rows = [(1, "k", [5, 6, 7], [7, 8], 16), (2, "k", list(range(100, 300)), [], 8)]
    pairs = spark.createDataFrame(rows, "pair long, kind string, a array<long>, b array<long>, width long")
    found = sketch_differences(pairs).collect()
    assert {(r.digest, r.n) for r in found if r.pair == 1} == {(5, 1), (6, 1), (8, -1)}
    assert any(r.digest is None for r in found if r.pair == 2)


def test_single_and_empty_tables(spark):
    one = spark.createDataFrame([(None, "a\nb", None)], SCHEMA)
    assert [(r.near_edited, r.near_next) for r in version_likeness(one).collect()] == [(pytest.approx(2 / 3), 1.0)]
    assert version_likeness(one.limit(0)).count() == 0


def test_more_digests_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(paragraph_sketch, "DIGESTS_PER_TASK", 100)
    rows = [(i, list(range(20)), [1, 2], [], 22) for i in range(50)]
    versions = spark.createDataFrame(rows, "pair long, own array<long>, edited array<long>, next array<long>, n_digests int")
    pairs = version_pairs(versions)
    assert pairs.rdd.getNumPartitions() == 12
    assert sorted((r.pair, r.kind, len(r.a), len(r.b)) for r in pairs.collect()) == [(i, k, 20, n) for i in range(50) for k, n in (("edited", 2), ("next", 0))]
    assert version_pairs(versions.limit(0)).count() == 0


def test_only_the_stuck_kind_is_tried_again(spark, monkeypatch):
    monkeypatch.setattr(paragraph_sketch, "PEEL_STEPS", 3)
    rows = [(i, kind, list(range(i * 100, i * 100 + n)), []) for i in range(20) for kind, n in (("edited", 1), ("next", 30))]
    pairs = spark.createDataFrame(rows, "pair long, kind string, a array<long>, b array<long>")
    found = count_differences(pairs).collect()
    assert sorted((r.pair, r.kind, r.differing) for r in found) == sorted((i, kind, len(a)) for i, kind, a, _ in rows)
