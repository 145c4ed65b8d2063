"""Reconcile batch names and the bad-id ledger against the landed documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.batch_names import parse_batch_name
from pistelake.functions.documents import competition_id, recency
from pistelake.operators import ranges
from pistelake.operators.joins import lookup_join
from pistelake.plans.silver.models import (
    filter_identified_documents,
    get_latest_documents,
)
from pistelake.sources.ledger import parse_id_lines
from pistelake.sources.scratch import materialize


def summarize_batch_provenance(bronze: DataFrame) -> DataFrame:
    """Return the id range declared in each batch name, with counts of out-of-range and still-current documents."""
    batch_name_columns = parse_batch_name(F.col("batch_file"))
    documents = bronze.select(
        "batch_file",
        "loaded_at",
        competition_id().alias("comp_id"),
        *batch_name_columns
    )
    batches = documents.groupBy("batch_file", "prefix", "id_lo", "id_hi").agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("documents"),
        F.count_if(F.col("comp_id").isNull()).alias("without_id"),
        F.when(
            F.col("prefix").isNotNull(), F.count_if(~ranges.contains_id("comp_id"))
        ).alias("out_of_range"),
    )
    current_counts = (
        get_latest_documents(bronze)
        .groupBy("batch_file")
        .agg(F.count("*").alias("current_documents"))
    )
    return batches.join(current_counts, "batch_file", "left").fillna(
        0, ["current_documents"]
    )


def summarize_redeliveries(bronze: DataFrame) -> DataFrame:
    """Count each batch's documents as ``new`` competitions, ``revised`` versions or ``repeated`` earlier versions.

    Batches of duplicates indicate id ranges that could be loaded less often. Documents are compared by
    content hash to avoid shuffling the payloads.
    """
    content = F.concat(
        F.to_json(F.struct("cmp", "firstevent", "availevents")),
        F.coalesce(F.md5("events"), F.lit("")),
    )
    documents = materialize(
        filter_identified_documents(bronze).select(
            "batch_file",
            "comp_id",
            recency().alias("recency"),
            F.md5(content).alias("digest"),
            F.zeroifnull(F.length("events")).alias("chars"),
        )
    )
    versions = documents.groupBy("comp_id", "digest").agg(
        F.min("recency").alias("version_since")
    )
    competitions = documents.groupBy("comp_id").agg(
        F.min("recency").alias("known_since")
    )
    is_new = F.col("recency") == F.col("known_since")
    is_duplicate = F.col("recency") > F.col("version_since")
    return (
        lookup_join(
            lookup_join(documents, versions, ["comp_id", "digest"]),
            competitions,
            ["comp_id"],
        )
        .groupBy("batch_file")
        .agg(
            F.count_if(is_new).alias("new"),
            F.count_if(~is_new & ~is_duplicate).alias("revised"),
            F.count_if(is_duplicate).alias("repeated"),
            F.sum(F.when(is_duplicate, F.col("chars")).otherwise(0)).alias(
                "repeated_chars"
            ),
        )
    )


def find_missing_ranges(bronze: DataFrame, bad_ids: DataFrame) -> DataFrame:
    """Find ranges to backfill: ids covered by a batch name that are neither landed nor known to be bad."""
    declared_ranges = (
        bronze.select("batch_file")
        .distinct()
        .select(*parse_batch_name(F.col("batch_file")))
    )
    gaps = ranges.find_gaps(
        declared_ranges, bronze.select(competition_id()).union(bad_ids)
    )
    return gaps.select("id_lo", "id_hi", ranges.width()).toDF(
        "gap_lo", "gap_hi", "missing_ids"
    )


def find_ledger_false_positives(
    ledger_lines: DataFrame, bronze: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Find ids that the ledger permanently blocks even though their competition exists in bronze or the archive."""
    blocked = (
        parse_id_lines(ledger_lines)
        .groupBy("cmp_id")
        .agg(F.min("line_no").alias("first_line_no"))
    )
    landed = bronze.groupBy(competition_id().alias("cmp_id")).agg(
        F.count("*").alias("documents"), F.max("loaded_at").alias("last_loaded_at")
    )
    archived = competitions.select(
        F.col("comp_id").alias("cmp_id"), F.lit(True).alias("archived")
    )
    return (
        blocked.join(landed, "cmp_id", "left")
        .join(archived, "cmp_id", "left")
        .fillna({"documents": 0, "archived": False})
        .filter((F.col("documents") > 0) | F.col("archived"))
    )
