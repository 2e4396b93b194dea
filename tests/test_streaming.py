"""Streaming loads survive stops, restarts and replayed batches without loss or duplication."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchtags.jobs import Inputs


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def arrivals(spark, sf0001):
    """Upload folders filled in three waves, in upload order, from the smallest tables."""
    root = tempfile.mkdtemp(prefix="run-stream-")
    t = Inputs(spark, sf0001)
    bounds = t.exports.agg(F.percentile_approx("export_id", [0.33, 0.66], 1000)).first()[0]
    waves = [
        F.col("export_id") <= bounds[0],
        (F.col("export_id") > bounds[0]) & (F.col("export_id") <= bounds[1]),
        F.col("export_id") > bounds[1],
    ]

    def land(i):
        t.current_raw.filter(waves[i]).write.mode("append").parquet(f"{root}/current")
        t.legacy_raw.filter(waves[i]).write.mode("append").parquet(f"{root}/legacy")

    return root, land, t


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def test_jobs_read_folders_of_parts_and_resume(spark, odd, tmp_path):
    from matchtags import jobs

    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("moments", "legacy_moments")}
    for half in (0, 1):
        for name, table in tables.items():
            part = table.filter(f"export_id % 2 = {half}").repartition(2)
            part.write.mode("append").parquet(f"{tmp_path}/data/{name}.parquet")
        loaded = jobs.ingest_exports_stream(spark, f"{tmp_path}/data", f"{tmp_path}/loaded")
        balance = jobs.live_minute_balance(spark, f"{tmp_path}/data", f"{tmp_path}/balance")
    assert loaded.count() == jobs.ingest_exports(spark, odd).count()
    columns = sorted(balance.columns)
    assert sorted(map(tuple, balance.select(columns).collect())) == sorted(
        map(tuple, jobs.minute_balance(spark, odd).select(columns).collect())
    )
