"""Properties every report must keep, on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchtags.jobs import Inputs
from matchtags.plans import reports, views


@pytest.fixture(scope="module")
def t(spark, odd):
    return Inputs(spark, odd)


@pytest.mark.parametrize("report", [reports.phase_share_by_match, reports.zone_share_by_match])
def test_share_grids_are_dense_and_sum_to_100(t, report):
    rows = report(t.view).collect()
    keys = [c for c in rows[0].asDict() if c != "pct"]
    row_values = {r[keys[0]] for r in rows}
    col_values = {r[keys[1]] for r in rows}
    assert len(rows) == len(row_values) * len(col_values) == len({(r[0], r[1]) for r in rows})
    sums = defaultdict(float)
    for r in rows:
        sums[r[0]] += r["pct"]
    assert all(abs(s - 100.0) < 1e-9 for s in sums.values())


def test_histogram_counts_every_minute_once(t):
    hist = reports.minute_histogram(t.view).collect()
    assert sum(r["n"] for r in hist) == t.view.filter(F.col("minute").isNotNull()).count()
    steps = {round(r["bin_end"] - r["bin_start"], 9) for r in hist}
    assert len(steps) == 1


def test_balance_is_intensity_difference(t):
    intensity = defaultdict(int)
    for r in reports.minute_intensity(t.view).collect():
        intensity[r["minute"]] += r["n"] if r["polarity"] == "bom" else -r["n"]
    balance = {r["minute"]: r["saldo"] for r in reports.minute_balance(t.view).collect()}
    assert balance == dict(intensity)


def test_stack_offsets_tile_each_bar(t):
    for r in reports.polarity_stack_offsets(t.view).collect():
        assert r["seg_end"] - r["seg_start"] == r["n"]
        if r["polarity"] == "bom":
            assert r["seg_start"] == 0


def test_results_do_not_depend_on_partitioning(spark, t):
    shuffled = t.loaded.repartition(7, "analyst").sortWithinPartitions(F.rand(3))
    view = views.default_view(shuffled)
    for make in (reports.match_polarity, reports.phase_share_by_match, reports.minute_histogram):
        a = Counter(tuple(r) for r in make(t.view).collect())
        b = Counter(tuple(r) for r in make(view).collect())
        assert a == b
    a = Counter(tuple(r) for r in reports.top_categories_by_polarity(t.categories).collect())
    b = Counter(tuple(r) for r in reports.top_categories_by_polarity(views.category_mentions(view)).collect())
    assert a == b


def test_frequency_orders_by_count_then_value(spark):
    from matchtags.operators.aggregates import frequency

    # Made-up values with a tie and a null.
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",), (None,), ("d",)], "v string")
    assert [tuple(r) for r in frequency(df, "v").collect()] == [("a", 2), ("b", 2), ("c", 1), ("d", 1)]


def test_wide_grid_matches_the_long_grid(t):
    from matchtags.operators.aggregates import to_wide

    long = reports.phase_share_by_match(t.view)
    wide = to_wide(long, "match_ref", "phase", "pct")
    cells = {(r["match_ref"], r["phase"]): r["pct"] for r in long.collect()}
    for r in wide.collect():
        d = r.asDict()
        match = d.pop("match_ref")
        assert all(abs(v - cells[(match, phase)]) < 1e-12 for phase, v in d.items())
    assert wide.count() == len({m for m, _ in cells})
