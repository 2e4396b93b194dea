"""The standing table of current uploads, in batches and as a stream."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

from matchtags import jobs
from tests.test_snapshot import moments


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def parquet_files(folder) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_updates_in_batches_and_streams_equal_one_snapshot(spark, odd, tmp_path):
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("moments", "legacy_moments", "exports")}
    want = rows(jobs.latest_export_snapshot(spark, odd))
    for half in (1, 0):
        for name, table in tables.items():
            # Log entries arrive before some of their rows and after others.
            part = f"export_id % 2 = {half}" if name != "exports" else f"export_id % 3 {'>' if half else '='} 0"
            table.filter(part).write.mode("append").parquet(f"{tmp_path}/data/{name}.parquet")
        live = rows(jobs.live_current_snapshot(spark, f"{tmp_path}/data", f"{tmp_path}/job"))
        assert live == rows(jobs.latest_export_snapshot(spark, f"{tmp_path}/data"))
    assert live == want
    assert rows(jobs.latest_export_snapshot(spark, odd, f"{tmp_path}/table")) == want
    assert rows(jobs.latest_export_snapshot(spark, odd, f"{tmp_path}/table")) == want
