"""Bronze queries over a directory of input tables. All writes go to scratch storage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake.operators.schema_discovery import discover_fields, normalise
from pistelake.operators.schema_union import schema_differences, union_with_schema_merge
from pistelake.plans.bronze import drift, inspection, quality, repair
from pistelake.sources.inputs import read_table, table_path
from pistelake.sources.lake import Lake
from pistelake.sources.scratch import materialize
from pistelake.sources.tables import create_scratch_table

logger = logging.getLogger(__name__)


def register_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the bronze files as an external table and summarize every document in it."""
    return inspection.summarise_documents(
        Lake(spark, table_path(data_dir, "results_bronze")).register()
    )


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 50 latest documents and log the table's nested schema as JSON."""
    bronze = read_table(spark, data_dir, "results_bronze")
    logger.info("schema of bronze: %s", inspection.schema_json(bronze))
    return inspection.preview(bronze)


def bronze_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of both bronze tables, log their schema differences, and return their listed events."""
    tables = _bronze_tables(spark, data_dir)
    for difference in schema_differences(tables):
        logger.warning("schemas differ at %s: %s", *difference)
    documents = create_scratch_table(spark, "bronze").replace(
        union_with_schema_merge(tables)
    )
    return documents.select(
        "*", F.posexplode_outer("availevents").alias("index", "listed")
    ).select(
        "source",
        "doc_id",
        F.zeroifnull(F.col("index") + 1).alias("list_pos"),
        "firstevent",
        "notice",
        "cmp.cmp_id",
        F.col("cmp.name").alias("comp_name"),
        "cmp.comp_start",
        "cmp.host",
        "cmp.venue",
        "listed.event_id",
        "listed.event",
        F.col("listed.category").alias("event_category"),
        "listed.short_desc",
        "listed.long_desc",
    )


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the API responses, with their JSON types and the years they appear in."""
    return drift.profile_fields(read_table(spark, data_dir, "fetch_log"))


def unified_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a unified schema across all years, write the documents with that schema, and return its fields."""
    log = read_table(spark, data_dir, "fetch_log")
    documents = materialize(drift.union_documents(log, _bronze_tables(spark, data_dir)))
    fields = discover_fields(documents)
    create_scratch_table(spark, "documents").replace(normalise(documents, fields))
    return fields.withColumns(
        {name: F.array_join(name, ", ") for name in ("kinds", "sources")}
    ).drop("steps")


def events_repair_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the legacy three-rule repair to each results payload and report the corruption it causes."""
    return repair.apply_legacy_repair(read_table(spark, data_dir, "results_bronze"))


def events_repair_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each results payload losslessly to standard JSON."""
    return repair.apply_strict_repair(read_table(spark, data_dir, "results_bronze"))


def legacy_repair_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose results are lost or altered by the legacy repair."""
    return repair.find_legacy_repair_errors(
        read_table(spark, data_dir, "results_bronze")
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid documents with their failure reasons and return those reasons."""
    invalid_documents = quality.quarantine(
        read_table(spark, data_dir, "results_bronze")
    )
    return (
        create_scratch_table(spark, "quarantine")
        .replace(invalid_documents)
        .select("doc_id", "reason", "occurrences", "batch_file")
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each bronze field that fail to cast to the silver type."""
    return quality.count_cast_failures(read_table(spark, data_dir, "results_bronze"))


def event_listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are listed but have no results, or have results but are not listed."""
    return quality.find_listing_mismatches(
        read_table(spark, data_dir, "results_bronze")
    )


def _bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("results_bronze", "early_bronze")
    }
