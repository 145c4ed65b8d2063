"""Test that jobs with intermediate tables return the same rows when all executor state is lost between steps."""

from unittest.mock import patch

import pytest

from pistelake.catalog import discover_queries
from pistelake.sources.scratch import ScratchSpace
from tests.support import assert_same_rows, simulate_executor_loss

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize(
    "name", ["response_row_index", "club_spells", "athlete_identity_clusters"]
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, name):
    query = discover_queries()[name]
    original_write = ScratchSpace.write
    expected = query(spark, awkward_dir).collect()

    def write_with_executor_loss(*args, **kwargs):
        result = original_write(*args, **kwargs)
        simulate_executor_loss(spark)
        return result

    with patch.object(ScratchSpace, "write", write_with_executor_loss):
        assert_same_rows(query(spark, awkward_dir), expected)
