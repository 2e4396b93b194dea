"""Physical plans stay on the JVM, avoid cartesian products and prune unused inputs."""

from __future__ import annotations

import re

import pytest

from matchtags import jobs

NO_PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
NO_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")

REPORTS = [
    "match_polarity", "kpi_summary", "filter_options", "minute_histogram", "phase_share_by_match", "zone_share_by_match",
    "phase_success_by_match", "analyst_phase_profile", "top_categories_by_polarity", "top_categories_by_match",
    "player_leaderboard", "top_players_by_match", "category_coverage", "category_cooccurrence", "player_co_involvement",
    "export_quality", "latest_export_snapshot", "revision_changes", "legacy_player_mentions", "opponent_polarity",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_pairing_joins(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in NO_PYTHON + NO_PAIRS), plan


def test_default_view_prunes_the_legacy_scan_and_unused_columns(spark, sf0001):
    plan = _plan(jobs.match_polarity(spark, sf0001))
    assert "legacy_moments" not in plan
    assert "description" not in plan and "categories" not in plan


def test_top_per_group_is_cut_before_the_shuffle(spark, sf0001):
    df = jobs.top_categories_by_polarity(spark, sf0001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name, scans",
    [
        ("kpi_summary", 1),
        ("match_polarity", 1),
        ("phase_volume", 1),
        ("category_coverage", 1),
        ("group_polarity_agreement", 3),
        ("filter_options", 2),
    ],
)
def test_reports_read_their_input_once(spark, sf0001, name, scans):
    plan = _executed_plan(getattr(jobs, name)(spark, sf0001))
    assert plan.count("FileScan") == scans, plan


def test_histogram_edges_run_once(spark, sf0001):
    plan = _executed_plan(jobs.minute_histogram(spark, sf0001))
    assert len(set(re.findall(r"Subquery subquery#([0-9]+)", plan))) == 1
