"""Tests that each query with a reference SQL implementation returns the same columns, types and rows as DuckDB."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from pistelake.catalog import discover_queries, sql_files
from tests.support import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if name in sql_files()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, tables, name):
    expected = run_sql(tables, name)
    actual = QUERIES[name](spark, tables)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])
