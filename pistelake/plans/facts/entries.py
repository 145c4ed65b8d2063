"""Entries: one row per registered athlete and event. All athlete reports are built on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.athletes import is_known_uid, parse_place
from pistelake.operators.groups import first_per_group
from pistelake.operators.joins import lookup_join
from pistelake.plans.facts.flatten import placings
from pistelake.sources.inputs import SilverTables

_ATHLETE_COLUMNS = ["name", "club", "region", "country"]
_CONTEXT_COLUMNS = ["comp_id", "start_date", "season", "comp_category", "short_desc"]


def entries(silver: SilverTables) -> DataFrame:
    """Return entries for competitions with a start date, deduplicated to the best place per athlete and event."""
    return _get_best_placing_per_athlete(_get_registered_placings(silver))


def get_winning_entries(silver: SilverTables) -> DataFrame:
    """Return first-place entries. These always outrank other placings, which are filtered out before the shuffle."""
    return _get_best_placing_per_athlete(
        _get_registered_placings(silver).filter(F.col("place_num") == 1)
    )


def entry_facts(silver: SilverTables) -> DataFrame:
    """Return the entries with each event's entry count as ``field_size``."""
    registered_placings = _get_registered_placings(silver)
    field_sizes = registered_placings.groupBy("event_key").agg(
        F.count_distinct("uid").cast("int").alias("field_size")
    )
    return lookup_join(
        _get_best_placing_per_athlete(registered_placings), field_sizes, ["event_key"]
    )


def _get_registered_placings(silver: SilverTables) -> DataFrame:
    dated_competitions = silver.competitions.filter(
        F.col("start_date").isNotNull()
    ).select(
        "comp_id",
        "start_date",
        F.year("start_date").alias("season"),
        F.col("category").alias("comp_category"),
    )
    event_codes = silver.events.select("event_key", "short_desc")
    # Leaving rows partitioned by event would stop Spark from reducing an athlete's duplicates before the next shuffle.
    results = silver.results.join(event_codes, "event_key").join(
        dated_competitions, "comp_id"
    )
    return (
        placings(
            results,
            ["uid", "place", *_ATHLETE_COLUMNS],
            keep=["event_key", *_CONTEXT_COLUMNS],
        )
        .filter(is_known_uid(F.col("uid")))
        .select(
            "event_key",
            "uid",
            parse_place(F.col("place")).alias("place_num"),
            *_ATHLETE_COLUMNS,
            *_CONTEXT_COLUMNS
        )
    )


def _get_best_placing_per_athlete(registered_placings: DataFrame) -> DataFrame:
    sort_order = [
        F.asc_nulls_last(name) for name in ("place_num", *_ATHLETE_COLUMNS, "comp_id")
    ]
    return first_per_group(registered_placings, ["event_key", "uid"], sort_order)
