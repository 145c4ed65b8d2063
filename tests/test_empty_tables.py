"""Test that every query handles empty tables, the initial state of a new lakehouse."""

import pytest

from pistelake.catalog import discover_queries
from tests.awkward import write_empty_tables

# These reports emit one row per check, even when the input is empty.
FIXED_ROW_COUNTS = {"cast_failure_report": 6, "constraint_report": 9}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        discover_queries()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
