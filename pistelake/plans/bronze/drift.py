"""Profile the API's schema drift over the years and combine all documents for inferring a unified schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.functions.arrays import deduplicate_by_field, let, once
from pistelake.functions.casts import to_date
from pistelake.functions.documents import is_missing_results
from pistelake.functions.json_values import json_type, parse_object
from pistelake.functions.python_literal import dict_to_json
from pistelake.functions.triage import succeeded
from pistelake.plans.ingest.responses import deduplicate_requests

_LINEAGE_COLUMNS = ("doc_id", "batch_file", "loaded_at")
_API_FIELD_NAMES = {"availevents": "availEvents"}


def profile_fields(request_log: DataFrame) -> DataFrame:
    """Return the document count and year range per field and JSON type, for the upper levels of the responses."""

    def profile_document(members: Column) -> Column:
        competition = members["cmp"].try_cast("map<string, variant>")
        listing = members["availEvents"].try_cast("array<map<string, variant>>")
        entries = F.map_values(
            members["events"].try_cast("map<string, map<string, variant>>")
        )
        levels = {
            "": F.array(members),
            "cmp.": F.array(competition),
            "availEvents[].": listing,
            "events.*.": entries,
        }
        fields = F.transform(
            F.concat(
                *(
                    _object_members(prefix, objects)
                    for prefix, objects in levels.items()
                )
            ),
            lambda field: F.struct(
                field["path"].alias("path"),
                json_type(field["value"]).alias("json_type"),
            ),
        )
        return F.struct(
            _year(competition["comp_start"]).alias("year"),
            F.array_distinct(fields).alias("fields"),
        )

    members = F.map_from_entries(
        deduplicate_by_field(
            F.map_entries(parse_object(F.col("body"), "map<string, variant>")), "key"
        )
    )
    responses = request_log.filter(succeeded())
    documents = responses.select(
        "request_id", F.inline(F.array(let(members, profile_document)))
    ).distinct()
    return (
        documents.select("year", F.inline("fields"))
        .groupBy("path", "json_type")
        .agg(
            F.count("*").alias("documents"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def union_documents(
    request_log: DataFrame, bronze_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the documents from the request log and from bronze tables of any schema, each as one JSON object.

    The output columns are ``source``, ``doc_id``, ``json``, the competition ``year``, and ``unreadable``,
    which preserves any response body or result text that could not be parsed.
    """
    responses = deduplicate_requests(request_log.filter(succeeded()))
    is_parseable = parse_object(F.col("body"), "struct<>").isNotNull()
    log_documents = responses.withColumn("readable", is_parseable).select(
        F.lit("fetch_log").alias("source"),
        F.col("request_id").alias("doc_id"),
        F.when(F.col("readable"), F.col("body")).alias("json"),
        F.when(~F.col("readable"), F.col("body")).alias("unreadable"),
    )
    bronze_documents = (
        _bronze_to_json(source, table) for source, table in bronze_tables.items()
    )
    documents = reduce(DataFrame.unionByName, bronze_documents, log_documents)
    return documents.withColumn(
        "year", _year(F.get_json_object("json", "$.cmp.comp_start"))
    )


def _year(start_date: Column) -> Column:
    return F.year(to_date(start_date.try_cast("string")))


def _object_members(prefix: str, objects: Column) -> Column:
    """Flatten an array of JSON objects into one (``path``, ``value``) struct per member."""

    def with_path(member: Column) -> Column:
        return F.struct(
            F.concat(F.lit(prefix), member["key"]).alias("path"),
            member["value"].alias("value"),
        )

    members = F.flatten(F.transform(F.filter(objects, F.isnotnull), F.map_entries))
    return F.coalesce(F.transform(members, with_path), F.array())


def _bronze_to_json(source: str, bronze: DataFrame) -> DataFrame:
    fields = [
        name for name in bronze.columns if name not in (*_LINEAGE_COLUMNS, "events")
    ]
    document = F.struct(
        *(F.col(name).alias(_API_FIELD_NAMES.get(name, name)) for name in fields)
    )
    other_members = F.substr(
        F.to_json(document, {"ignoreNullFields": "false"}), F.lit(2)
    )
    results = F.col("results_json")
    return bronze.withColumn(
        "results_json", once(dict_to_json(F.col("events"))["json"])
    ).select(
        F.lit(source).alias("source"),
        "doc_id",
        F.concat(
            F.lit('{"events":'),
            F.coalesce(results, F.lit("null")),
            F.lit(","),
            other_members,
        ).alias("json"),
        F.when(results.isNull() & ~is_missing_results(), F.col("events")).alias(
            "unreadable"
        ),
    )
