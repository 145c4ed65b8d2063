"""Detect results duplicated under different event keys, which key uniqueness checks cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.athletes import is_known_uid
from pistelake.operators.similarity import similar_sets
from pistelake.plans.facts.flatten import placings


def find_near_duplicates(
    results: DataFrame, threshold: float = 0.6, min_placings: int = 5
) -> DataFrame:
    """Find event pairs with mostly the same athletes in the same places, skipping tiny events that may match by chance."""
    members = (
        placings(results, ["uid", "place"])
        .filter(is_known_uid(F.col("uid")) & F.col("place").isNotNull())
        .select(
            F.col("event_key").alias("owner"), F.struct("uid", "place").alias("item")
        )
    )
    return similar_sets(members, threshold, min_placings).withColumnsRenamed(
        {"a": "event_key_a", "b": "event_key_b"}
    )
