"""Every job with expected-result SQL returns the same rows and columns as DuckDB."""

from __future__ import annotations

import pytest

from panelspark.plans import jobs
from panelspark.plans.sql import expected_result_sql
from panelspark.sources.tables import RAW_TABLES, table_path
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

SQL = expected_result_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_expected_result_sql(spark, data_dir, name, scale):
    source = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, source)
    cols, expected = duckdb_rows(SQL[name], {t: table_path(source, t) for t in RAW_TABLES})
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)
