"""Queries without reference SQL, checked against brute force, bounds and held-out accuracy."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchtags.jobs import Inputs
from matchtags.operators.graph import connected_components, star_rounds
from matchtags.plans import approx, models


@pytest.fixture(scope="module")
def small(spark, sf001):
    return Inputs(spark, sf001)


def _union_find_components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_match_union_find_on_built_graph(spark):
    # A made-up graph: a chain, a star, a cycle, a lone vertex and a repeated edge.
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("h1", "x1"), ("h1", "x2"), ("h1", "x3"),
             ("p", "q"), ("q", "r"), ("r", "p"), ("e", "d")]
    vertices = sorted({v for e in edges for v in e} | {"lonely"})
    got = connected_components(
        spark.createDataFrame([(v,) for v in vertices], "vertex string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    expected = _union_find_components(edges, vertices)
    assert {r["vertex"]: r["component"] for r in got.collect()} == {v: c for v, (c, _) in expected.items()}


def test_approximate_players_within_bounds(small):
    exact = {
        r[0]: r[1]
        for r in small.players.filter(F.col("match_ref").isNotNull())
        .groupBy("match_ref").agg(F.count_distinct("player_name")).collect()
    }
    approx_rows = {r[0]: r[1] for r in approx.approx_players_per_match(small.players).collect()}
    assert set(approx_rows) == set(exact)
    within = sum(abs(approx_rows[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    assert within >= 0.95 * len(exact)
    assert min(approx_rows.values()) >= 1


def test_approximate_quantiles_within_rank_error(small):
    rows = approx.approx_duration_quantiles(small.view).collect()
    durations = defaultdict(list)
    for r in small.view.filter(F.col("duration_sec").isNotNull()).select("phase", "duration_sec").collect():
        durations[r[0]].append(r[1])
    assert {r["phase"] for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[r["phase"]])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, "quantile must be one of the phase's values"
            target = q * n
            assert min(abs(i - target) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1


def test_heavy_hitters_meet_thresholds(small):
    counts = {r[0]: r[1] for r in small.categories.groupBy("category").count().collect()}
    total = sum(counts.values())
    got = {r[0]: r[1] for r in approx.category_heavy_hitters(small.categories).collect()}
    assert all(c in got for c, n in counts.items() if n >= 0.01 * total)
    assert all(counts[c] >= 0.005 * total for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.001 * total for c in got)


def test_polarity_model_learns_a_real_signal(spark):
    # Made-up moments where one category decides the polarity; the model
    # must recover it on held-out rows.
    rows = []
    for i in range(1200):
        good = i % 3 != 0
        category = "remate" if good else "perda"
        rows.append((i, "G1", "M1", float(i % 90), "ataque" if i % 2 else "defesa", "centro",
                     "bom" if good else "mau", f"{category};apoio", "rapido"))
    view = spark.createDataFrame(
        rows,
        "export_id long, analyst string, match_ref string, minute double, phase string, zone string, "
        "polarity string, categories string, qualifiers string",
    )
    train, test = view.randomSplit([0.8, 0.2], 3)
    scored = models.score_polarity(models.fit_polarity_model(train), test)
    assert models.accuracy(scored).first()["accuracy"] > 0.95


def test_polarity_model_beats_or_matches_majority_on_held_out_rows(small):
    train, test = small.view.randomSplit([0.8, 0.2], 5)
    scored = models.score_polarity(models.fit_polarity_model(train), test)
    acc = models.accuracy(scored).first()["accuracy"]
    majority = max(r[1] for r in test.groupBy("polarity").count().collect()) / test.count()
    assert acc >= majority - 0.02


def test_every_match_gets_one_cluster(small):
    clusters = models.match_profile_clusters(small.view, small.categories, k=3).collect()
    matches = {r[0] for r in small.view.select("match_ref").distinct().collect() if r[0] is not None}
    assert {r["match_ref"] for r in clusters} == matches
    assert {r["cluster"] for r in clusters} <= {0, 1, 2}


def test_long_chain_settles_in_few_rounds(spark):
    # Each name links to the next smaller one, and the smallest hangs at the far end.
    chain = [(i, i + 1) for i in range(1, 300)] + [(300, 0)]
    edges = spark.createDataFrame(chain, "src long, dst long")
    rounds = list(star_rounds(edges))
    assert len(rounds) < 20
    assert {(r.src, r.dst) for r in rounds[-1].collect()} == {(i, 0) for i in range(1, 301)}
