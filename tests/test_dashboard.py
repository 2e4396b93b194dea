"""The whole-dashboard refresh and the command-line entry."""

from __future__ import annotations

import os
import tempfile
import threading
from collections import Counter

from pyspark.sql.readwriter import DataFrameWriter

from matchtags import jobs
from matchtags.__main__ import main
from matchtags.jobs import Inputs
from matchtags.plans import reports
from matchtags.plans.dashboard import refresh


def test_refresh_writes_every_table_with_the_reports_rows(spark, sf0001):
    t = Inputs(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="run-dashboard-"), "out")
    written = {r["table"]: (r["path"], r["n_rows"]) for r in refresh(spark, t.loaded, out).collect()}
    assert written["filtered_moments"][1] == t.view.count()
    assert written["category_mentions"][1] == t.categories.count()
    assert written["player_mentions"][1] == t.players.count()
    assert len([n for n in written if n.startswith("reports/")]) == 36
    stored = spark.read.parquet(written["reports/match_polarity"][0])
    assert Counter(tuple(r) for r in stored.collect()) == Counter(tuple(r) for r in reports.match_polarity(t.view).collect())


def test_refresh_with_a_selection(spark, sf0001):
    t = Inputs(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="run-dashboard-"), "out")
    written = {r["table"]: r["n_rows"] for r in refresh(spark, t.loaded, out, polarities=["mau"]).collect()}
    assert written["filtered_moments"] == t.view.filter("polarity = 'mau'").count()


def test_reports_are_written_side_by_side(spark, sf0001, monkeypatch):
    running, most, lock, write = [], [], threading.Lock(), DataFrameWriter.parquet

    def counted(writer, path, *args, **options):
        with lock:
            running.append(path)
            most.append(len(running))
        write(writer, path, *args, **options)
        with lock:
            running.remove(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    out = os.path.join(tempfile.mkdtemp(prefix="run-dashboard-"), "out")
    names = ("match_polarity", "phase_volume", "minute_balance", "zone_phase_counts")
    written = [r["table"] for r in refresh(spark, Inputs(spark, sf0001).loaded, out, names=names).collect()]
    assert written[4:] == [f"reports/{n}" for n in ("match_polarity", "phase_volume", "zone_phase_counts", "minute_balance")]
    assert max(most) > 1


def test_command_line_writes_a_job_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "result")
    assert main(["match_polarity", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == jobs.match_polarity(spark, sf0001).count()
    assert main(["no_such_job", sf0001]) == 2
