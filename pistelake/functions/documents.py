"""Column expressions for bronze documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pistelake import schemas
from pistelake.functions.arrays import deduplicate_by_field, prebuilt
from pistelake.functions.casts import to_id, to_integer
from pistelake.functions.json_values import parse_leniently
from pistelake.functions.python_literal import parse_dict, parse_dict_legacy


def competition_id() -> Column:
    """Return the document's competition id, or null if it is missing or invalid."""
    return to_id(F.col("cmp.cmp_id"))


def recency() -> Column:
    """Return a sort key that orders documents from oldest to newest, by batch fetch time and then ``doc_id``."""
    return F.struct("loaded_at", "doc_id")


def newest_first() -> list[Column]:
    """Return sort expressions that order documents from newest to oldest."""
    return [F.desc("loaded_at"), F.desc("doc_id")]


def is_missing_results() -> Column:
    """Check whether the service returned no results, as opposed to malformed results."""
    return F.col("events").isNull() | F.col("events").isin("None", "[]")


def has_event_key(event: Column) -> Column:
    """Check whether a listed event has both parts of its composite key: the id and the code."""
    return F.coalesce(
        to_id(event["event_id"]).isNotNull() & (event["short_desc"] != ""), F.lit(False)
    )


@prebuilt
def result_entries() -> Column:
    """Parse the results payload into ``key`` and JSON ``value`` entries in source order, or null if it is malformed.

    This parses the entire payload, which is the most expensive step of any job that uses it.
    """
    return deduplicate_by_field(F.map_entries(parse_dict(F.col("events"))), "key")


def legacy_result_entries() -> Column:
    """Like ``result_entries``, but use the legacy parser, reproducing the corruption it caused in older tables."""
    return deduplicate_by_field(
        F.map_entries(parse_dict_legacy(F.col("events"))), "key"
    )


def numbered_entries(entries: Column) -> Column:
    """Return the ``result_entries`` with integer keys, as structs of ``event_number`` and JSON ``entry``.

    Keys such as '1' and '01' produce duplicate event numbers.
    """
    numbered = F.transform(
        entries,
        lambda entry: F.struct(
            to_integer(entry["key"]).alias("event_number"),
            entry["value"].alias("entry"),
        ),
    )
    return F.filter(numbered, lambda entry: entry["event_number"].isNotNull())


def delivered_events(entries: Column) -> Column:
    """Deduplicate ``numbered_entries`` by event number, keeping the last occurrence."""
    return deduplicate_by_field(numbered_entries(entries), "event_number")


def final_placings(entry: Column, *fields: str) -> Column:
    """Extract the given fields from a result entry's final placings, or return null if it has no placings array."""
    placing_schema = StructType([schemas.PLACING[name] for name in fields])
    return parse_leniently(
        entry, schemas.record(drawTournResults=ArrayType(placing_schema))
    )["drawTournResults"]


def placing_count(entry: Column) -> Column:
    """Count a result entry's final placings, or return null if it has no placings array."""
    return F.array_size(final_placings(entry, "place"))
