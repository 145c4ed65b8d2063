"""Parse the service's JSON responses, whose schema has drifted over the years, into bronze documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions.arrays import once, prebuilt
from pistelake.functions.json_values import (
    STRICT_JSON_OPTIONS,
    cast_variant,
    count_object_keys,
    parse_object,
)
from pistelake.functions.python_literal import json_to_literal
from pistelake.functions.triage import succeeded
from pistelake.operators.groups import first_per_group
from pistelake.operators.ordered import with_row_index
from pistelake.plans.bronze.inspection import competition_fields

_BODY_SCHEMA = (
    "struct<cmp variant, firstevent variant, availEvents variant, events variant>"
)


def deduplicate_requests(fetch_log: DataFrame) -> DataFrame:
    """Return one row per ``request_id``. Rows sharing an ID are duplicates, so their bodies are not compared."""
    return first_per_group(fetch_log, ["request_id"], ["requested_at"])


def with_document_fields(responses: DataFrame) -> DataFrame:
    """Parse ``body`` and add the bronze fields, a ``readable`` flag and a ``delivered_events`` count.

    A body is readable if it is one complete JSON object. Unknown keys are ignored, and a field that does
    not match its schema becomes null without affecting the others.
    """
    parsed = responses.withColumn(
        "_body", once(parse_object(F.col("body"), _BODY_SCHEMA))
    )
    return parsed.withColumns(_document_columns()).drop("_body")


def prepare_for_landing(responses: DataFrame) -> DataFrame:
    """Apply ``with_document_fields``, retaining the raw ``body`` only where parsing failed."""
    return with_document_fields(responses).withColumn(
        "body", F.when(~F.col("readable"), F.col("body"))
    )


def summarize_responses(fetch_log: DataFrame) -> DataFrame:
    """Return each successful request with its flattened document fields. Bodies are dropped before the shuffle."""
    return (
        with_document_fields(fetch_log.filter(succeeded()))
        .select(
            "request_id",
            F.col("cmp_id").alias("requested_id"),
            "readable",
            *competition_fields(),
            "firstevent",
            F.array_size("availevents").alias("listed_events"),
            "delivered_events",
        )
        .distinct()
    )


def number_responses(fetch_log: DataFrame) -> DataFrame:
    """Assign a consecutive 1-based index to successful requests, ordered by competition ID and request ID."""
    responses = (
        fetch_log.filter(succeeded())
        .select("request_id", "cmp_id", "load_id")
        .distinct()
    )
    return with_row_index(responses, ["cmp_id", "request_id"], "row_index")


@prebuilt
def _document_columns() -> dict[str, Column]:
    body = F.col("_body")
    fields = {
        name: cast_variant(body[name], schemas.BRONZE[name].dataType)
        for name in ("cmp", "firstevent", "availevents")
    }
    return {
        "readable": body.isNotNull(),
        **fields,
        "events": json_to_literal(_events_json(body["events"])),
        "delivered_events": count_object_keys(body["events"]),
    }


def _events_json(events: Column) -> Column:
    """Return the results as JSON. Objects come from the raw body because key order matters and variants sort keys."""
    raw_json = F.from_json("body", "events string", STRICT_JSON_OPTIONS)["events"]
    return F.when(count_object_keys(events).isNotNull(), raw_json).otherwise(
        F.to_json(events)
    )
