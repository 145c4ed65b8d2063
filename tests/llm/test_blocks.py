import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pistelake.llm import blocks
from pistelake.llm.words import mix64
from tests.support import assert_same_rows, create_df


@pytest.mark.usefixtures("like_a_cluster", "small_batches")
@pytest.mark.parametrize("max_askers", [blocks.MAX_ASKERS, 3])
def test_joins_per_key_aggregates_to_every_row_with_and_without_tree_aggregation(
    spark, monkeypatch, max_askers
):
    monkeypatch.setattr(blocks, "MAX_ASKERS", max_askers)
    rng = random.Random(1)
    rows = [
        (n % 3 and rng.randrange(900), rng.randrange(2), rng.randrange(-(2**63), 2**63))
        for n in range(2_000)
    ]
    by_key = defaultdict(list)
    for key, amount, value in rows:
        by_key[key].append((amount, value))
    expected_sums = {
        key: sum(amount for amount, _ in group) for key, group in by_key.items()
    }
    expected_mins = {
        key: min(value for _, value in group) for key, group in by_key.items()
    }

    def extract_keyed_values(batch):
        keys, amounts, values = (column.to_numpy() for column in batch.columns)
        return mix64(keys.view(np.uint64)), [amounts, values]

    def attach_aggregates(batch, totals):
        indices, (amounts, values) = totals.of(*extract_keyed_values(batch))
        return {"key": batch["key"], "sum": amounts[indices], "least": values[indices]}

    input_blocks = blocks.Blocks(
        create_df(spark, rows, "key long, amount long, value long").repartition(3)
    )
    statistic = blocks.Statistic(extract_keyed_values, [np.add, np.minimum])
    aggregates = input_blocks.aggregate(statistic)
    num_blocks, distinct_keys = aggregates.agg(
        F.count_distinct("block"), F.sum("distinct_keys")
    ).first()
    assert num_blocks > 3 * 3
    assert distinct_keys == sum(map(bool, expected_sums.values()))
    actual = input_blocks.apply(
        attach_aggregates, [(statistic, aggregates)], "key long, sum long, least long"
    )
    assert_same_rows(
        actual, [(key, expected_sums[key], expected_mins[key]) for key, _, _ in rows]
    )
