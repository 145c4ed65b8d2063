"""Skew-tolerant many-to-one lookup joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed ``df`` to an aggregated ``lookup_df`` using null-safe equality.

    ``on`` lists the join keys, or maps ``df`` columns to ``lookup_df`` columns. The lookup-side keys are dropped.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its key, so a plain join would reuse that partitioning and process the hot
    key in a single task. Null-safe equality partitions by different expressions, which reshuffles the aggregate
    and enables skew join optimisation. The lookup table is still broadcast if Spark finds it small enough.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {name: f"_lookup_{name}" for name in join_keys.values()}
    conditions = [
        F.col(left_key).eqNullSafe(F.col(key_aliases[right_key]))
        for left_key, right_key in join_keys.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
