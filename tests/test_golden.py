"""Reports over small hand-written CSV exports, against results worked out by hand.

The exports in ``tests/fixtures`` are made up for these tests: two matches of
invented clips (full.csv) covering padded and unknown polarities, unparsable
numbers, null words, repeated and empty tags, quoted commas and quotes, and
rows with a null group or phase; plus two legacy-format files.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from matchtags.operators.filters import filter_moments
from matchtags.plans import reports, views
from matchtags.sources.csv import read_csv_exports
from matchtags.sources.exports import load_moments

FIXTURES = os.path.join(os.path.dirname(__file__), "fixtures")

EXPECTED = {
    "filter_options": [["analyst", "G1"], ["analyst", "G2"], ["jogo_label", "M1 vs North"], ["jogo_label", "M2 vs South"],
                       ["phase", "attack"], ["phase", "defence"], ["phase", "set piece"]],
    "kpi_summary": [[6, 3, 3, 50, 50, 2, 4, 20]],
    "match_polarity": [["M1 vs North", "M1", 2, 1, 3, 66.67], ["M2 vs South", "M2", 1, 2, 3, 33.33]],
    "match_polarity_long": [["M1 vs North", "bom", 2], ["M1 vs North", "mau", 1], ["M2 vs South", "bom", 1], ["M2 vs South", "mau", 2]],
    "analyst_match_summary": [["G1", "M1", "North", "Cup", "2-1", 3, 2, 1, "66.7%"], ["G2", "M2", "South", "League", "0-0", 2, 1, 1, "50.0%"]],
    "minute_histogram": [[0, 5, "bom", 1], [0, 5, "mau", 1], [10, 15, "mau", 1], [45, 50, "bom", 1], [45, 50, "mau", 1]],
    "match_timeline": [["M1", 3, "bom", 1], ["M1", 3, "mau", 1], ["M2", 12, "mau", 1], ["M2", 45, "mau", 1], ["M2", 50, "bom", 1]],
    "minute_intensity": [[3, "bom", 1], [3, "mau", 1], [12, "mau", 1], [45, "mau", 1], [50, "bom", 1]],
    "phase_volume": [["set piece", "bom", 1], ["set piece", "mau", 0], ["defence", "bom", 0], ["defence", "mau", 2],
                     ["attack", "bom", 2], ["attack", "mau", 1]],
    "phase_share_by_match": [["M1", "attack", 66.67], ["M1", "defence", 33.33], ["M1", "set piece", 0], ["M2", "attack", 33.33],
                             ["M2", "defence", 33.33], ["M2", "set piece", 33.33]],
    "top_categories_by_polarity": [["bom", "cross", 2], ["bom", "press", 1], ["mau", "press", 3], ["mau", "cover", 1]],
    "top_categories_by_match": [["M1", "cross", 2, "M1 vs North"], ["M1", "press", 3, "M1 vs North"], ["M2", "cover", 1, "M2 vs South"],
                                ["M2", "press", 1, "M2 vs South"]],
    "player_leaderboard": [["Ana Reis", 1, 2, 3, 0.67], ["#9", 1, 0, 1, 0], ["9-Rui Paz", 1, 0, 1, 0], ["Bia Luz", 1, 0, 1, 0]],
    "player_mentions_long": [["Ana Reis", "bom", 1], ["Ana Reis", "mau", 2], ["#9", "bom", 1], ["#9", "mau", 0], ["9-Rui Paz", "bom", 1],
                             ["9-Rui Paz", "mau", 0], ["Bia Luz", "bom", 1], ["Bia Luz", "mau", 0]],
    "top_players_by_match": [["Ana Reis", "M1", "bom", 1], ["Ana Reis", "M1", "mau", 1], ["Ana Reis", "M2", "mau", 1], ["#9", "M2", "bom", 1],
                             ["9-Rui Paz", "M1", "bom", 1], ["Bia Luz", "M1", "bom", 1]],
    "player_summary": [[3, 1, 2, 33.33, 66.67]],
    "player_by_phase": [["attack", "bom", 1], ["defence", "mau", 2]],
    "player_by_match": [["M1", "bom", 1], ["M1", "mau", 1], ["M2", "mau", 1]],
    "zone_phase_counts": [["bom", "left", "attack", 1], ["bom", "left", "set piece", 1], ["mau", "centre", "defence", 1],
                          ["mau", "left", "attack", 1], ["mau", "right", "defence", 1]],
    "zone_share_by_match": [["M1", "centre", 50], ["M1", "left", 50], ["M1", "right", 0], ["M2", "centre", 0], ["M2", "left", 66.67],
                            ["M2", "right", 33.33]],
    "top_qualifiers_by_polarity": [["bom", "fast", 2], ["mau", "late", 2], ["mau", "fast", 1]],
    "phase_success_by_match": [["M1", "attack", 100], ["M1", "defence", 0], ["M1", "set piece", 0], ["M2", "attack", 0],
                               ["M2", "defence", 0], ["M2", "set piece", 100]],
    "minute_balance": [[3, 0], [12, -1], [45, -1], [50, 1]],
    "category_coverage": [["press", 2, 4], ["cross", 1, 2], ["cover", 1, 1]],
}


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(float(v), 2) if isinstance(v, int | float) and not isinstance(v, bool) else v for v in r))
    return Counter(out)


@pytest.fixture(scope="module")
def full(spark):
    frames = read_csv_exports(spark, [os.path.join(FIXTURES, "full.csv")])
    loaded = load_moments(*frames)
    view = views.default_view(loaded)
    return loaded, view, views.category_mentions(view), views.qualifier_mentions(view), views.player_mentions(view)


def _report(name, loaded, view, cats, quals, players):
    plans = {
        "filter_options": lambda: reports.filter_options(loaded, view, players).filter("facet in ('analyst', 'jogo_label', 'phase')"),
        "kpi_summary": lambda: reports.kpi_summary(view, players),
        "top_categories_by_polarity": lambda: reports.top_categories_by_polarity(cats),
        "top_categories_by_match": lambda: reports.top_categories_by_match(cats, view),
        "top_qualifiers_by_polarity": lambda: reports.top_qualifiers_by_polarity(quals),
        "category_coverage": lambda: reports.category_coverage(cats),
        "player_leaderboard": lambda: reports.player_leaderboard(players),
        "player_mentions_long": lambda: reports.player_mentions_long(players),
        "top_players_by_match": lambda: reports.top_players_by_match(players),
        "player_summary": lambda: reports.player_summary(players, "Ana Reis"),
        "player_by_phase": lambda: reports.player_by_phase(players, "Ana Reis"),
        "player_by_match": lambda: reports.player_by_match(players, "Ana Reis"),
    }
    if name in plans:
        return plans[name]()
    return getattr(reports, name)(view)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_on_hand_written_export(full, name):
    df = _report(name, *full)
    assert _norm(tuple(r) for r in df.collect()) == _norm(EXPECTED[name])


def test_explorer_filters_on_loaded_values(full):
    _, view, *_ = full
    rows = reports.moment_explorer(view, polarity="mau", priority="low").select("description").collect()
    assert sorted(r[0] for r in rows) == ["r2", "r5"]


def test_quoted_comma_and_quote_survive(full):
    loaded = full[0]
    assert loaded.filter("description like 'r3%'").first()["description"] == 'r3, "late" cross'


def test_empty_selection_keeps_nulls_and_all_drops_them(full):
    loaded = full[0]
    assert filter_moments(loaded).count() == 6
    assert filter_moments(loaded, analysts=[]).count() == 7
    assert filter_moments(loaded, analysts=[], phases=[]).count() == 8
    assert filter_moments(loaded, analysts=["G9"]).count() == 0


def test_no_rows_keeps_schemas_and_zero_indicators(spark, full):
    loaded = full[0]
    view = filter_moments(loaded, analysts=["G9"])
    players = views.player_mentions(view)
    kpi = reports.kpi_summary(view, players).first()
    assert (kpi["n_total"], kpi["pct_bom"], kpi["n_players"], kpi["avg_duration_sec"]) == (0, 0.0, 0, None)
    assert reports.match_polarity(view).count() == 0
    summary = reports.player_summary(players, "Ana Reis").first()
    assert (summary["total"], summary["pct_bom"]) == (0, None)
    cards = reports.player_cards_text(reports.player_summary(players, "Ana Reis")).first()
    assert cards["bom_text"] == "—"


def test_cards_text(full):
    _, view, _, _, players = full
    cards = reports.kpi_cards_text(reports.kpi_summary(view, players)).first()
    assert tuple(cards) == ("6", "3 (50%)", "3 (50%)", "2", "4", "20s")
    player = reports.player_cards_text(reports.player_summary(players, "Ana Reis")).first()
    assert tuple(player) == ("3", "1 (33%)", "2 (67%)")


def test_legacy_files_load_with_label_and_own_separator(spark):
    paths = [os.path.join(FIXTURES, "legacy_comma.csv")]
    loaded = load_moments(*read_csv_exports(spark, paths))
    assert [r["jogo_label"] for r in loaded.collect()] == ["M3", "M3"]


def test_mixed_formats_hide_rows_without_opponent(spark):
    paths = [os.path.join(FIXTURES, n) for n in ("full.csv", "legacy_comma.csv")]
    loaded = load_moments(*read_csv_exports(spark, paths))
    assert loaded.count() == 10
    assert views.default_view(loaded).count() == 6


def _legacy_players(spark, names, analysts):
    frames = read_csv_exports(spark, [os.path.join(FIXTURES, n) for n in names])
    loaded = load_moments(*frames)
    view = filter_moments(loaded, analysts=analysts)
    columns = {c for f in frames for c in f.columns}
    return sorted(r["player_name"] for r in views.player_mentions_of_load(view, columns).collect())


def test_fallback_player_column_uses_comma_for_a_comma_file(spark):
    assert _legacy_players(spark, ["legacy_comma.csv"], []) == ["Eva Sol", "Eva Sol", "Ivo Mar"]


def test_one_separator_for_the_whole_load(spark):
    names = _legacy_players(spark, ["legacy_comma.csv", "legacy_semicolon.csv"], [])
    assert "Eva Sol,#11 Ivo Mar" in names and "Gil Rio" in names


def test_separator_is_chosen_over_the_filtered_rows(spark):
    names = _legacy_players(spark, ["legacy_comma.csv", "legacy_semicolon.csv"], ["G3"])
    assert names == ["Eva Sol", "Eva Sol", "Ivo Mar"]


def test_quarantine_splits_every_loaded_row(spark, sf001):
    from matchtags.jobs import Inputs
    from matchtags.plans import uploads

    t = Inputs(spark, sf001)
    clean, bad = uploads.quarantine(t.current_raw, t.legacy_raw)
    loaded = Counter(tuple(r) for r in t.loaded.collect())
    kept = Counter(tuple(r) for r in clean.collect())
    assert not (kept - loaded)
    assert sum(kept.values()) + bad.count() == sum(loaded.values())


def test_explicit_separator_skips_the_choice(spark):
    frames = read_csv_exports(spark, [os.path.join(FIXTURES, "legacy_semicolon.csv")])
    view = filter_moments(load_moments(*frames), analysts=[])
    columns = {c for f in frames for c in f.columns}
    names = sorted(r["player_name"] for r in views.player_mentions_of_load(view, columns, sep=",").collect())
    assert names == ["Gil Rio;6 Leo Vaz"]


@pytest.mark.parametrize("selection", [{}, {"analysts": []}, {"analysts": [], "phases": []}, {"polarities": ["mau"]}])
def test_one_pass_filter_options_equal_the_three_input_form(full, selection):
    loaded = full[0]
    view = filter_moments(loaded, **selection)
    three = reports.filter_options(loaded, view, views.player_mentions(view))
    one = reports.filter_options_one_pass(loaded, **selection)
    assert Counter(tuple(r) for r in one.collect()) == Counter(tuple(r) for r in three.collect())


@pytest.mark.parametrize("selection", [{}, {"analysts": []}, {"analysts": ["G9"]}])
def test_one_pass_kpi_equals_the_two_input_form(full, selection):
    view = filter_moments(full[0], **selection)
    two = reports.kpi_summary(view, views.player_mentions(view)).first()
    one = reports.kpi_summary_one_pass(view).first()
    assert tuple(one) == tuple(two)


def test_csv_with_byte_order_mark_and_windows_line_ends(spark, tmp_path):
    # A made-up legacy export saved with a byte-order mark and CRLF line ends.
    header = "match_ref,analyst,polarity,phase,minute,half,duration_sec,zone,categories,qualifiers,players_involved,priority"
    text = (
        "﻿" + header + "\r\n"
        "M5,G5,bom,attack,11,1,9,left,press,fast,7 Rui Sol,high\r\n"
        "M5,G5,BAD,defence,12,1,4,right,cover,late,,low\r\n"
    )
    path = tmp_path / "windows.csv"
    path.write_bytes(text.encode("utf-8"))
    loaded = load_moments(*read_csv_exports(spark, [str(path)]))
    rows = sorted((r["match_ref"], r["minute"], r["polarity"], r["priority"]) for r in loaded.collect())
    assert rows == [("M5", 11.0, "bom", "high"), ("M5", 12.0, "mau", "low")]
