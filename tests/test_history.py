"""Past snapshots, resolved players and recurring patterns, against results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product

import pytest

from matchtags.plans import patterns
from tests.test_snapshot import EXPORTS, day, moments

DETAILS = {"analyst": "G", "jogo_label": "M1 vs Rovers", "match_ref": "M1"}


@pytest.fixture(scope="module")
def exports(spark):
    rows = [
        (1, "G1", "M1", 1, day(2)),
        (2, "G1", "M1", 3, day(4)),  # replaces 1
        (3, "G1", "M1", 2, day(5)),  # an older revision that arrives late never counts
        (4, "G2", "M2", 1, day(7)),
        (5, "G2", "M2", 1, day(7) + timedelta(hours=3)),  # replaces 4 on the same day
    ]
    return spark.createDataFrame(rows, EXPORTS)


def test_patterns_match_every_combination(spark):
    cells = [("M1", "p", "z", "a;b;a", "q"), ("M1", "p", "z", "a;b;a", "q"), ("M2", "p", None, "b; a", ""), ("M3", "r", "z", None, "q"), ("M4", "p", "z", "A", "q; ;s"), (None, "p", "z", "a", "q")]
    frames = [
        moments(spark, [(1, 1.0, phase, "bom" if i % 2 else "mau")], match_ref=ref, zone=zone, categories=cats, qualifiers=quals)
        for i, (ref, phase, zone, cats, quals) in enumerate(cells)
    ]
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    want: dict = {}
    for i, (ref, phase, zone, cats, quals) in enumerate(cells):
        options = [{None, phase}, {None, zone}] + [{None} | {t.strip() for t in (cell or "").split(";") if t.strip()} for cell in (cats, quals)]
        for pattern in product(*options):
            if sum(v is not None for v in pattern) >= 2:
                want.setdefault(pattern, []).append((ref, i % 2))
    kept = {p: (len({r for r, _ in v if r}), len(v), sum(b for _, b in v)) for p, v in want.items()}
    found = patterns.recurring_patterns(patterns.situation_counts(rows)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:7] for r in found} == {p: v for p, v in kept.items() if v[0] >= 2}
    assert len(found) == len({tuple(r)[:4] for r in found}) > 5


def test_more_situations_make_more_tasks(spark, monkeypatch):
    rows = moments(spark, [(i, 1.0, f"p{i % 3}", "bom") for i in range(12)], match_ref="M1", zone="z", categories="a;b", qualifiers="q")
    situations = patterns.situation_counts(rows)
    whole = patterns.recurring_patterns(situations)
    monkeypatch.setattr(patterns, "SITUATIONS_PER_TASK", 1)
    dealt = patterns.recurring_patterns(situations)
    assert dealt._jdf.queryExecution().executedPlan().toString().count(", 4), REPARTITION_BY_NUM") == 2
    assert sorted(map(str, dealt.collect())) == sorted(map(str, whole.collect())) != []


def test_patterns_shuffle_one_count_per_task(spark, monkeypatch):
    """Matches add up before the shuffle; large matches and rows without a match are dealt in pieces and still count once."""
    monkeypatch.setattr(patterns, "SITUATIONS_PER_TASK", 1000)
    cells = [(f"M{i}", "p", "z", "a", "q", 2) for i in range(40)]
    cells += [(match, f"p{i % 8}", "z", "a", "q", 1) for match in ("M0", None) for i in range(150)]
    rows = [(match, [phase], [zone], [category], [qualifier, f"q{i}"], n, 1) for i, (match, phase, zone, category, qualifier, n) in enumerate(cells)]
    fields = ", ".join(f"{part} array<string>" for part in patterns.PARTS)
    situations = spark.createDataFrame(rows, f"match_ref string, {fields}, n long, bom long")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        result = patterns.recurring_patterns(situations)
        found = {tuple(r)[:4]: tuple(r)[4:7] for r in result.collect()}
        node = result._jdf.queryExecution().executedPlan()
        while "REPARTITION_BY_NUM" not in node.simpleString(100):
            node = node.children().head()
        shuffled = node.metrics().get("shuffleRecordsWritten").get().value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    with_phase = {p: v for p, v in found.items() if p[0]}
    without = {p: v for p, v in found.items() if not p[0]}
    assert len(with_phase) == 7 and set(with_phase.values()) == {(40, 80, 40)}
    assert len(without) == 4 and set(without.values()) == {(40, 380, 340)}
    assert shuffled <= 3 * 11
