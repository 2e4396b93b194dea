"""Every report with reference SQL returns the same rows on Spark as on DuckDB."""

from __future__ import annotations

import pytest

from matchtags import jobs
from matchtags.plans.reference_sql import available, reference_sql
from tests.compare import duckdb_rows, same_rows, spark_rows


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    ok, why = same_rows(spark_rows(df), duckdb_rows(data_dir, reference_sql(name)))
    assert ok, why
