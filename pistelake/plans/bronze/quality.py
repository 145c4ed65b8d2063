"""Data quality checks that report which bronze records silver rejects and why, so nothing is dropped silently."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.functions.arrays import let, prebuilt
from pistelake.functions.casts import to_date, to_id, to_integer
from pistelake.functions.documents import (
    competition_id,
    delivered_events,
    has_event_key,
    placing_count,
    result_entries,
    is_missing_results,
)
from pistelake.plans.silver.models import get_latest_documents
from pistelake.session import get_shuffle_partitions
from pistelake.sources.scratch import ScratchSpace


class ParsedBronze(NamedTuple):
    """All ``documents``, with parsed ``entries`` replacing the result text, and the ``quarantine`` of invalid ones."""

    documents: DataFrame
    quarantine: DataFrame


def quarantine(bronze: DataFrame) -> DataFrame:
    """Return each invalid document unchanged, once per ``reason``, with the number of ``occurrences``.

    The reasons are 'bad_comp_id', 'bad_listing', 'unreadable_events' and 'bad_event_number'.
    """
    return _with_entries(bronze).select(*bronze.columns, F.inline(_document_errors()))


def find_unidentified_documents(bronze: DataFrame) -> DataFrame:
    """Return the competitions table's quarantine: full documents without a valid competition id."""
    return bronze.filter(competition_id().isNull()).withColumn(
        "reason", F.lit("bad_comp_id")
    )


def unkeyed_listings(bronze: DataFrame) -> DataFrame:
    """Return the events table's quarantine: each ``listed`` event with an incomplete key, and the reason."""
    listings = bronze.select(
        "doc_id",
        "batch_file",
        "cmp.cmp_id",
        F.posexplode("availevents").alias("index", "listed"),
    )
    reason = F.when(to_id(F.col("cmp_id")).isNull(), "bad_comp_id").when(
        ~has_event_key(F.col("listed")), "bad_listing"
    )
    return listings.withColumn("reason", reason).dropna(subset="reason")


def parse_bronze(bronze: DataFrame, scratch: ScratchSpace) -> ParsedBronze:
    """Parse each result text only once, for jobs that build both the results table and the quarantine.

    The documents are repartitioned first to avoid skew. A scan of many small batches and a few large ones packs the
    large ones into the same few tasks, which would then do most of the parsing.
    """
    repartitioned = bronze.repartition(
        get_shuffle_partitions(bronze.sparkSession), "batch_file", "doc_id"
    )
    validated = _with_entries(repartitioned).withColumn("faults", _document_errors())
    staged = scratch.write(
        validated.withColumn(
            "events", F.when(F.array_size("faults") > 0, F.col("events"))
        )
    )
    return ParsedBronze(
        staged.drop("events", "faults"),
        staged.select(*bronze.columns, F.inline("faults")),
    )


def count_cast_failures(bronze: DataFrame) -> DataFrame:
    """Count the null, blank, valid and invalid values of each field that the silver tables cast."""
    cast_specs = {
        "cmp.cmp_id": (F.array("cmp.cmp_id"), to_id),
        "cmp.comp_start": (F.array("cmp.comp_start"), to_date),
        "cmp.comp_end": (F.array("cmp.comp_end"), to_date),
        "firstevent": (
            F.array("firstevent"),
            lambda value: to_integer(value, "smallint"),
        ),
        "availevents.event_id": (F.coalesce("availevents.event_id", F.array()), to_id),
        "availevents.event": (F.coalesce("availevents.event", F.array()), to_integer),
    }
    cast_results = F.concat(
        *(_verdicts(field, *spec) for field, spec in cast_specs.items())
    )
    counts = (
        bronze.select(F.inline(cast_results))
        .groupBy("field", "verdict", "invalid_text")
        .count()
    )
    all_fields = bronze.sparkSession.tvf.explode(F.lit(list(cast_specs))).toDF("field")

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    invalid_sort_key = F.when(
        F.col("verdict") == "invalid", F.struct(-F.col("count"), "invalid_text")
    )
    return (
        counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            count_where(F.lit(True)).alias("total"),
            *(
                count_where(F.col("verdict") == status).alias(status)
                for status in ("nulls", "blanks", "valid", "invalid")
            ),
            F.min(invalid_sort_key)["invalid_text"].alias("commonest_invalid"),
        )
    )


def find_listing_mismatches(bronze: DataFrame) -> DataFrame:
    """Find events in each competition's latest document that have a listing but no results, or vice versa.

    The results table joins listings to results, so it omits both kinds of mismatch.
    """
    listing_refs = F.transform(
        "availevents",
        lambda event, i: _event_reference(
            to_integer(event["event"]), list_pos=i, short_desc=event["short_desc"]
        ),
    )
    listed_numbers = F.transform(
        "availevents", lambda event: to_integer(event["event"])
    )

    def get_result_refs(event_numbers: Column) -> Column:
        def to_reference(event: Column) -> Column:
            is_listed = F.array_contains(event_numbers, event["event_number"])
            # Skip parsing the entries of listed events, since they will not be reported.
            placings = F.when(is_listed, None).otherwise(placing_count(event["entry"]))
            return _event_reference(event["event_number"], placings=placings)

        return F.transform(delivered_events(result_entries()), to_reference)

    refs = F.concat(
        F.coalesce(listing_refs, F.array()),
        F.coalesce(let(listed_numbers, get_result_refs), F.array()),
    )
    is_listed = F.bool_or(F.col("list_pos").isNotNull())
    has_results = F.bool_or(F.col("list_pos").isNull())
    return (
        get_latest_documents(bronze)
        .select("comp_id", F.inline(refs))
        .groupBy("comp_id", "event_number")
        .agg(
            F.when(~has_results, "listed_only")
            .when(~is_listed, "delivered_only")
            .alias("problem"),
            F.min_by("short_desc", "list_pos").alias("short_desc"),
            F.max("placings").alias("placings"),
        )
        .dropna(subset=["event_number", "problem"])
    )


def _with_entries(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("entries", result_entries())


@prebuilt
def _document_errors() -> Column:
    """Return the ``reason`` and ``occurrences`` of each check a document fails. Requires the ``entries`` column."""
    invalid_listings = F.filter("availevents", lambda event: ~has_event_key(event))
    invalid_entries = F.filter(
        "entries", lambda entry: to_integer(entry["key"]).isNull()
    )
    checks = {
        "bad_comp_id": competition_id().isNull(),
        "bad_listing": F.array_size(invalid_listings),
        "unreadable_events": F.col("entries").isNull() & ~is_missing_results(),
        "bad_event_number": F.array_size(invalid_entries),
    }
    errors = (
        F.struct(
            F.lit(reason).alias("reason"), occurrences.cast("int").alias("occurrences")
        )
        for reason, occurrences in checks.items()
    )
    return F.filter(F.array(*errors), lambda error: error["occurrences"] > 0)


def _verdicts(
    field: str, raw_values: Column, cast_fn: Callable[[Column], Column]
) -> Column:
    """Classify values by cast result. Only invalid ones keep their text, so the rest aggregate before the shuffle."""

    def classify(value: Column) -> Column:
        def build_result(status: Column) -> Column:
            invalid_text = F.when(status == "invalid", value)
            return F.struct(
                F.lit(field).alias("field"),
                status.alias("verdict"),
                invalid_text.alias("invalid_text"),
            )

        missing_status = F.when(value.isNull(), "nulls").when(
            F.trim(value) == "", "blanks"
        )
        return let(
            missing_status.when(cast_fn(value).isNotNull(), "valid").otherwise(
                "invalid"
            ),
            build_result,
        )

    return F.transform(raw_values, classify)


def _event_reference(
    event_number: Column,
    list_pos: Column | None = None,
    short_desc: Column | None = None,
    placings: Column | None = None,
) -> Column:
    return F.struct(
        event_number.alias("event_number"),
        F.lit(list_pos).cast("int").alias("list_pos"),
        F.lit(short_desc).cast("string").alias("short_desc"),
        F.lit(placings).cast("int").alias("placings"),
    )
