import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from pistelake.llm import plain_sql, queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["archived_pages", "passage_removals", "line_removals"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(plain_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])
