"""Every query with a SQL statement of its result matches DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from panelspark import runners
from panelspark.plans import reference_sql, reference_sql_names
from tests.compare import duckdb_rows, same_rows, spark_rows


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_sql(spark, sf001, name):
    columns, got = spark_rows(getattr(runners, name)(spark, sf001))
    want_columns, want = duckdb_rows(sf001, reference_sql(name))
    assert columns == want_columns
    ok, message = same_rows(got, want)
    assert ok, message
