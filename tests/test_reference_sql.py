"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_result, spark_result
from wxhouse.plans import queries
from wxhouse.plans.sql import oracle_queries

# Queries whose row order is part of the result; cities_sorted fixes only the
# order of location_id (rows of one location may come in any order).
ORDERED = {"preview_rows"}
ORDERED_BY_FIRST_COLUMN = {"cities_sorted"}
SQL = oracle_queries()
QUERY_NAMES = sorted(n for n in SQL if hasattr(queries, n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    expected = duckdb_result(folder, SQL[name])
    actual = spark_result(getattr(queries, name)(spark, folder))
    assert_same_rows(actual, expected, ordered=name in ORDERED)
    if name in ORDERED_BY_FIRST_COLUMN:
        first = actual.column_names[0]
        assert actual.column(first).to_pylist() == expected.column(first).to_pylist()
