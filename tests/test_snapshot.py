"""Reports over the current snapshot, tag spellings and clip changes, against results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchtags.plans import dashboard, models, spellings, uploads
from matchtags.sources.schemas import LOADED_SCHEMA

EXPORTS = "export_id long, analyst string, match_ref string, revision int, uploaded_at timestamp"


def day(n: int) -> datetime:
    return datetime(2026, 3, n)


@pytest.fixture(scope="module")
def exports(spark):
    rows = [
        (1, "G1", "M1", 1, day(2)),  # replaced by 2
        (2, "G1", "M1", 2, day(3)),
        (3, "G2", "M1", 1, day(2)),
        (4, "G3", "M1", 1, day(2)),
        (5, "G1", "M2", 1, day(9)),
        (6, "G1", "M9", 1, day(9)),  # a match that the register lacks
    ]
    return spark.createDataFrame(rows, EXPORTS)


@pytest.fixture(scope="module")
def matches(spark):
    rows = [("M1", day(1), "Cup", "Rovers", None), ("M2", day(8), "Cup", "United", "1-0")]
    return spark.createDataFrame(rows, "match_ref string, kickoff_at timestamp, competicao string, adversario string, resultado string")


def moments(spark, rows, **constant):
    """Loaded moments from ``(export_id, minute, phase, polarity)``; all other cells are null unless given."""
    df = spark.createDataFrame(rows, "export_id long, minute double, phase string, polarity string")
    df = df.withColumns({name: F.lit(value) for name, value in constant.items()})
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in LOADED_SCHEMA.fields])


@pytest.fixture(scope="module")
def loaded(spark):
    rows = [(1, 5.0, "attack", "mau")] * 4  # an upload that was replaced
    rows += [(2, 5.0, "attack", "bom")] * 3 + [(2, 5.0, "attack", "mau")]
    rows += [(3, 5.0, "attack", "mau"), (4, 5.0, "attack", "bom"), (4, 5.0, "attack", "mau")]
    rows += [(5, 7.0, "attack", "bom"), (5, None, "attack", "mau"), (5, 7.0, None, "mau"), (6, 1.0, "attack", "bom")]
    rows += [(99, 5.0, "attack", "bom")]  # an upload that the log lacks
    return moments(spark, rows, match_ref="M1 ", adversario="ROVERS", resultado="2-2")


def test_changed_clips_of_a_revision(spark, exports):
    log = [
        (1, 1, 10, "good", "a;b", None),
        (2, 1, 11, "bom", "a; b ;a", "x"),
        (3, 1, 12, "bom", "a", "x"),
        (4, 1, 13, "bom", "a", None),  # dropped by the revision
        (5, 2, 10, "bad", "a;b", "NA"),
        (6, 2, 11, "good", "b;a", "x"),  # only order, repeats and spelling of the polarity
        (7, 2, 12, "bom", "a", "x"),
        (8, 2, 12, "bom", "c;a;B", ""),  # the later entry of a clip holds
        (9, 2, 14, "bom", "a", None),  # new in the revision
        (10, 3, 10, "bom", "z", None),
    ]
    log = spark.createDataFrame(log, "entry_id long, export_id long, clip_id long, polarity string, categories string, qualifiers string")
    got = sorted(tuple(r) for r in uploads.revision_tag_changes(exports, log).collect())
    assert got == [
        (2, 1, 10, "G1", "M1", "bom", "mau", [], [], [], []),
        (2, 1, 12, "G1", "M1", "bom", "bom", ["B", "c"], [], [], ["x"]),
    ]


def test_most_used_spelling_replaces_its_variants(spark):
    rows = moments(spark, [(1, 1.0, "Ação", "bom"), (2, 1.0, " acao ", "bom"), (3, 1.0, "ação", "bom"), (4, 1.0, "ação", "bom"), (5, 1.0, None, "bom")])
    rows = rows.withColumn("categories", F.when(F.col("export_id") == 1, "Um  dois;um dois; ;um dois").otherwise(";"))
    cells = spellings.cell_counts(rows)
    table = spellings.canonical_spellings(cells)
    assert {tuple(r) for r in table.collect()} == {
        ("phase", "Ação", "ação", 1),
        ("phase", "acao", "ação", 1),
        ("phase", "ação", "ação", 2),
        ("categories", "Um  dois", "um dois", 1),
        ("categories", "um dois", "um dois", 2),
    }
    done = spellings.harmonised(rows, cells, table)
    assert done.columns == rows.columns
    assert sorted((r.export_id, r.phase or "", r.categories) for r in done.collect()) == [
        (1, "ação", "um dois;um dois;um dois"), (2, "ação", ";"), (3, "ação", ";"), (4, "ação", ";"), (5, "", ";")
    ]
    again = spellings.canonical_spellings(spellings.cell_counts(done))
    assert again.filter("spelling != canonical").count() == 0


def test_rows_are_not_sorted_to_harmonise_a_few_cells(spark):
    rows = moments(spark, [(1, 1.0, "Press", "bom"), (2, 1.0, "press", "bom"), (3, 1.0, "press", "bom"), (4, 1.0, None, "bom")])
    cells = spellings.cell_counts(rows)
    done = spellings.harmonised(rows, cells, spellings.canonical_spellings(cells))
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted((r.export_id, r.phase) for r in done.collect()) == [(1, "press"), (2, "press"), (3, "press"), (4, None)]


def test_new_edition_replaces_the_reports(spark, loaded, tmp_path):
    folder, names = str(tmp_path / "dashboard"), ("minute_balance", "kpi_summary")
    view = loaded.withColumns({"analyst": F.lit("G1"), "jogo_label": F.lit("M1 vs Rovers")})
    first = {r.report: (r.n_rows, r.value_sum) for r in dashboard.publish(spark, view.filter("export_id = 5"), folder, names).collect()}
    assert first["minute_balance"][0] == dashboard.read_report(spark, folder, "minute_balance").count() == 1
    dashboard.publish(spark, view, folder, names)
    assert dashboard.read_report(spark, folder, "minute_balance").count() == 3


def test_two_styles_of_match_fall_in_two_groups(spark):
    rows = [(i, f"M{i:02}", ("attack", "defence")[(i + j // 9) % 2], "centre") for i in range(20) for j in range(10 if i else 200)]
    view = spark.createDataFrame(rows, "export_id long, match_ref string, phase string, zone string")
    none = spark.createDataFrame([], "match_ref string, category string")
    groups = {r.match_ref: r.cluster for r in models.match_profile_clusters(view.filter("match_ref != 'M00'"), none, k=2).collect()}
    assert len({groups[f"M{i:02}"] for i in range(1, 20, 2)}) == len({groups[f"M{i:02}"] for i in range(2, 20, 2)}) == 1
    assert groups["M01"] != groups["M02"]


def test_unknown_polarity_teaches_nothing(spark):
    rows = [(i, f"M{i % 40}", "bom" if i % 2 else "mau", ("shot", "loss")[i % 2 == 0], i % 2 == 1 or i % 4 == 0) for i in range(800)]
    rows += [(i, f"M{i % 40}", "mau", "shot", False) for i in range(800, 2400)]  # unreadable polarity, loaded as bad
    view = spark.createDataFrame(rows, "export_id long, match_ref string, polarity string, categories string, polarity_known boolean")
    view = view.withColumns({c: F.lit(None).cast("string") for c in ("analyst", "phase", "zone", "qualifiers")}).withColumn("minute", F.lit(1.0))
    scored = models.polarity_from_tags(view)
    assert {tuple(r) for r in scored.filter("held_out").select("categories", "predicted_polarity").distinct().collect()} == {("shot", "bom"), ("loss", "mau")}
    assert scored.filter("flagged").count() == 0
