"""Upload reports and stacked bars against results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from matchtags.operators.aggregates import stack_offsets
from matchtags.plans import reports, uploads, views
from tests.test_snapshot import EXPORTS, moments

KICKOFF = datetime(2026, 3, 1, 18)


@pytest.fixture(scope="module")
def exports(spark):
    rows = [
        (10, "G1", "M1", 2, KICKOFF + timedelta(days=3), "a.csv"),  # a correction that has the smaller id
        (11, "G1", "M1", 1, KICKOFF + timedelta(days=2), "a0.csv"),
        (12, "G2", "M1", 1, KICKOFF + timedelta(days=30), "b.csv"),  # exactly thirty days after kickoff
        (13, "G2", "M2", 1, KICKOFF + timedelta(days=30, microseconds=1), "c.csv"),
        (14, "G2", "M2", 1, KICKOFF + timedelta(days=31), "c.csv"),
    ]
    return spark.createDataFrame(rows, EXPORTS + ", file_name string")


@pytest.fixture(scope="module")
def matches(spark):
    rows = [("M1", KICKOFF, "Cup", "Rovers", "1-0"), ("M2", KICKOFF, "Cup", "United", None), ("M3", KICKOFF, "Cup", "City", None)]
    return spark.createDataFrame(rows, "match_ref string, kickoff_at timestamp, competicao string, adversario string, resultado string")


def test_bad_segment_starts_where_the_good_one_ends(spark):
    bars = spark.createDataFrame([("A", 3, 2), ("B", 0, 4), ("C", 5, 0)], "jogo_label string, bom long, mau long")
    got = {(r.jogo_label, r.polarity): (r.n, r.seg_start, r.seg_end) for r in stack_offsets(bars, "jogo_label").collect()}
    assert got == {
        ("A", "bom"): (3, 0, 3),
        ("A", "mau"): (2, 3, 5),
        ("B", "bom"): (0, 0, 0),
        ("B", "mau"): (4, 0, 4),
        ("C", "bom"): (5, 0, 5),
        ("C", "mau"): (0, 5, 5),
    }


def test_corrections_follow_revision_order_not_ids(spark, exports):
    loaded = moments(spark, [(11, 1.0, "a", "bom"), (11, 2.0, "a", "bom"), (11, 2.0, "a", "mau"), (10, 1.0, "a", "bom")])
    (change,) = uploads.revision_changes(exports, loaded).collect()
    assert tuple(change) == (10, 11, "G1", "M1", 3, 1, 2, 1)


def test_late_means_more_than_thirty_days(exports, matches):
    late = uploads.late_uploads(exports, matches)
    assert sorted(r.export_id for r in late.collect()) == [13, 14]


def test_files_uploaded_twice(exports):
    (twice,) = uploads.duplicate_uploads(exports).collect()
    assert twice.file_name == "c.csv" and 2 in tuple(twice)


def test_coverage_counts_groups_and_uploads(exports, matches):
    covered = {r[0]: r.asDict() for r in uploads.match_coverage(matches, exports).collect()}
    assert {m: sorted(v for v in row.values() if isinstance(v, int) and not isinstance(v, bool))[:2] for m, row in covered.items()} == {"M1": [2, 3], "M2": [1, 2], "M3": [0, 0]}


def test_match_codes_that_the_register_lacks(spark, matches):
    loaded = moments(spark, [(1, 1.0, "a", "bom")] * 2, match_ref="M9").unionByName(moments(spark, [(1, 1.0, "a", "bom")], match_ref="M1"))
    loaded = loaded.unionByName(moments(spark, [(1, 1.0, "a", "bom")]))  # no code at all
    (unknown,) = uploads.unregistered_matches(loaded, matches).collect()
    assert unknown.match_ref == "M9" and 2 in tuple(unknown)


def test_counts_per_opponent_ignore_rows_outside_the_view(spark):
    seen = moments(spark, [(1, 1.0, "a", "bom"), (1, 1.0, "a", "mau"), (1, 1.0, None, "bom")], match_ref="M1", adversario="Rovers", analyst="G1")
    seen = seen.withColumn("jogo_label", F.lit("M1 vs Rovers"))
    (row,) = reports.match_polarity(views.default_view(seen)).collect()
    assert (row.bom, row.mau, row.pct_bom) == (1, 1, 50.0)


RAW = "export_id long, analyst string, match_ref string, phase string, minute string, duration_sec string, polarity string"
RAW_ROWS = [
    (10, "G1", "M1", "a", "5", "8.5", "good"),
    (10, "G1", "M1", "a", "5", "8.5", "good"),  # the same row again
    (10, "G1", "M1", "a", "5'", "NaN", "Bom "),  # a minute that is no number; a missing duration is no issue
    (10, "G1", "n/a", "a", "5", "x", "great"),
    (11, "G1", "M1", "NULL", None, "1e400", None),
]


def test_quality_counts_each_issue_and_repeat(spark, exports):
    required = "analyst,match_ref,minute,half,duration_sec,polarity,phase,zone,categories,qualifiers,priority"
    logged = exports.filter("export_id < 13").withColumn("header_line", F.when(F.col("export_id") == 10, f"{required},players_involved").otherwise(required))
    found = uploads.export_quality(logged, spark.createDataFrame(RAW_ROWS, RAW))
    assert {r[0]: tuple(r)[2:] for r in found.collect()} == {
        10: (4, 1, 1, 1, 1, 1, True),
        11: (1, 0, 1, 1, 1, 0, False),
        12: (0, 0, 0, 0, 0, 0, False),
    }


def test_quarantined_rows_name_their_issues_in_order(spark):
    clean, bad = uploads.quarantine(spark.createDataFrame(RAW_ROWS, RAW))
    assert [(r.minute, r.duration_sec, r.polarity) for r in clean.collect()] == [(5.0, 8.5, "bom")] * 2
    assert {(r.minute_text, r.duration_text, r.polarity_text): r.issues for r in bad.collect()} == {
        ("5'", None, "Bom "): ["minute"],
        ("5", "x", "great"): ["duration", "polarity", "required"],
        (None, "1e400", None): ["duration", "polarity", "required"],
    }


def test_volume_counts_uploads_without_rows(spark, exports):
    loaded = moments(spark, [(10, 1.0, "a", "bom")] * 2 + [(11, 1.0, "a", "mau")])
    assert {tuple(r) for r in uploads.upload_volume_by_analyst(exports, loaded).collect()} == {("G1", 2, 1, 3, 1), ("G2", 3, 2, 0, 0)}


def test_opponents_spelt_in_several_ways_or_unlike_the_register(spark, matches):
    rows = [("M1", "Rovers"), ("M1", "rovers"), ("M2", "Untied"), ("M3", "City"), ("M3", "NA"), ("M9", "Town"), ("M8", "B"), ("M8", "A")]
    found = uploads.opponent_spelling_conflicts(spark.createDataFrame(rows, "match_ref string, adversario string"), matches)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "M1": (["Rovers", "rovers"], "Rovers"),
        "M2": (["Untied"], "United"),
        "M8": (["A", "B"], None),
    }


def test_players_with_several_numbers(spark):
    rows = [("Ana", 7), ("Ana", 7), ("Ana", 10), ("Ana", None), ("Bea", 9), ("Bea", None)]
    (found,) = uploads.player_number_conflicts(spark.createDataFrame(rows, "player_name string, player_num long")).collect()
    assert tuple(found) == ("Ana", [7, 10], 4)


def test_snapshot_counts_leave_out_replaced_uploads(spark, exports):
    seen = moments(spark, [(11, 1.0, "a", "bom")] * 5 + [(10, 1.0, "a", "mau"), (12, 1.0, "a", "bom"), (99, 1.0, "a", "bom")], match_ref="M1", jogo_label="M1 vs Rovers")
    (row,) = uploads.snapshot_match_polarity(seen, exports).collect()
    assert tuple(row) == ("M1 vs Rovers", "M1", 1, 1, 2, 50.0)


def test_delay_runs_to_the_first_upload_of_a_file(spark, exports):
    tags = [(export_id, KICKOFF + timedelta(days=n)) for export_id, n in ((10, 1), (10, 2), (11, 2), (13, 20), (14, 20), (99, 1))]
    found = uploads.tagging_delay_by_analyst(exports, spark.createDataFrame(tags, "export_id long, tagged_at timestamp"))
    delays = {r.analyst: (r.n_uploads, r.avg_delay_hours, r.max_delay_hours, r.n_late) for r in found.collect()}
    assert delays == {"G1": (2, 12.0, 24.0, 0), "G2": (1, pytest.approx(240), pytest.approx(240), 1)}
