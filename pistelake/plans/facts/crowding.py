"""Skew handling: separate events that fit in one task from the few that must be distributed across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.operators.joins import lookup_join

# Sizes are measured in placings. Rows have a minimum size because one with few placings may still hold score sheets.
_MAX_EVENT_SIZE = 500
_MIN_ROW_SIZE = 50
_MAX_CROWDED_EVENTS = 10_000


def split_skewed_events(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split results into regular events and skewed events, which have unusually many rows or placings.

    All rows of an event go to exactly one output. Only the top N events by size are treated as skewed, so their
    keys can be broadcast at any table size, and every other event is at most a small fraction of the table.
    """
    event_size = F.sum(
        F.greatest(F.array_size("drawtournresults.place"), F.lit(_MIN_ROW_SIZE))
    ).alias("size")
    large_events = (
        results.groupBy("event_key")
        .agg(event_size)
        .filter(F.col("size") > _MAX_EVENT_SIZE)
    )
    skewed_keys = F.broadcast(
        large_events.orderBy(F.desc("size"), "event_key")
        .limit(_MAX_CROWDED_EVENTS)
        .select("event_key")
    )
    return lookup_join(results, skewed_keys, ["event_key"], "left_anti"), lookup_join(
        results, skewed_keys, ["event_key"], "left_semi"
    )
