"""Silver jobs that run against a directory of input tables and write their output to scratch storage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake.operators.joins import lookup_join
from pistelake.plans.bronze import quality
from pistelake.plans.silver import history, integrity, maintenance, merges, models
from pistelake.session import run_concurrently
from pistelake.sources.inputs import read_archive, read_table
from pistelake.sources.layouts import Layout
from pistelake.sources.scratch import ScratchSpace, materialize, create_scratch_folder
from pistelake.sources.tables import create_scratch_table

logger = logging.getLogger(__name__)


def competitions_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the competitions table, with one typed row from each competition's latest document."""
    bronze = read_table(spark, data_dir, "results_bronze")
    return _store(
        models.competitions(bronze),
        models.COMPETITIONS_LAYOUT,
        quality.find_unidentified_documents(bronze),
    )


def events_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the events table, with one row per listed event, identified by a surrogate key."""
    bronze = read_table(spark, data_dir, "results_bronze")
    return _store(
        models.events(bronze), models.EVENTS_LAYOUT, quality.unkeyed_listings(bronze)
    )


def results_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the nested results table, and return each row's collection sizes and placed athletes' names."""
    bronze = read_table(spark, data_dir, "results_bronze")
    with ScratchSpace(spark) as scratch:
        parsed, events = run_concurrently(
            spark,
            lambda: quality.parse_bronze(bronze, scratch),
            lambda: scratch.write(models.events(bronze)),
        )
        results = models.build_clustered_results(parsed.documents, events)
        stored_results = _store(
            results, models.RESULTS_LAYOUT, parsed.quarantine, distributed=True
        )
    return stored_results.select(
        "event_key",
        "event_id",
        "comp_id",
        "event_number",
        F.col("detailedresults").alias("detailed_results"),
        F.array_size(F.map_keys("drawpouleround.poules")).alias("poules"),
        F.array_size(F.map_keys("drawpouleresults")).alias("poule_results"),
        F.array_size(F.map_keys("drawtableaux")).alias("tableau_rounds"),
        F.array_size("drawtournresults.name").alias("placings"),
        F.array_join("drawtournresults.name", "|").alias("placed_names"),
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archive's primary and foreign keys, write the violating rows and return the report."""
    audit = integrity.audit_keys(read_archive(spark, data_dir), name_prefix="archive_")
    create_scratch_table(spark, "key_violations").replace(audit.violations)
    return audit.report


def competitions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze competitions into a copy of the archived table and return each row with its upsert action."""
    table = create_scratch_table(spark, "competitions", models.COMPETITIONS_LAYOUT)
    archived = read_table(spark, data_dir, "archive_competitions")
    bronze = read_table(spark, data_dir, "results_bronze")
    updates, _ = run_concurrently(
        spark,
        lambda: materialize(models.competitions(bronze)),
        lambda: table.start_from(models.nullify_empty_category(archived)),
    )
    merges.upsert(table, updates, "comp_id")
    return merges.with_upsert_action(table.read(), archived, updates, "comp_id")


def results_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze results into a copy of the archived table, replacing redelivered competitions in full."""
    bronze = read_table(spark, data_dir, "results_bronze")
    table = create_scratch_table(spark, "results", models.RESULT_HISTORY_LAYOUT)
    updates, _ = run_concurrently(
        spark,
        lambda: materialize(models.results(bronze, models.events(bronze))),
        lambda: table.start_from(read_table(spark, data_dir, "archive_results")),
    )
    merge_counts = merges.replace_competitions(table, updates)
    logger.info("results merged: %d rows removed, %d inserted", *merge_counts)
    origins = updates.select("comp_id").distinct().withColumn("origin", F.lit("bronze"))
    return lookup_join(table.read(), origins, ["comp_id"], "left").select(
        "event_key",
        "comp_id",
        "event_number",
        F.col("detailedresults").alias("detailed_results"),
        F.array_size("drawtournresults.name").alias("placings"),
        F.get("drawtournresults.name", 0).alias("top_name"),
        F.coalesce("origin", F.lit("archive")).alias("origin"),
    )


def competition_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a competition's details with its validity period."""
    return history.build_competition_history(
        read_table(spark, data_dir, "results_bronze")
    )


def placing_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final placings that changed between a competition's first and latest delivery."""
    return history.find_corrected_placings(
        read_table(spark, data_dir, "results_bronze")
    )


def results_compact_and_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archived results without exact duplicates, into files with non-overlapping event key ranges."""
    table = create_scratch_table(spark, "results", Layout(cluster_by=("event_key",)))
    compacted = table.replace(
        maintenance.deduplicate_results(read_table(spark, data_dir, "archive_results"))
    )
    return maintenance.summarize_versions(compacted)


def results_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived results as JSON Lines and compute per-competition control totals from the exported files."""
    output_dir = create_scratch_folder(spark, "export") / "results"
    return maintenance.compute_control_totals(
        maintenance.export_json(
            read_table(spark, data_dir, "archive_results"), output_dir
        )
    )


def _store(
    df: DataFrame, layout: Layout, rejected_df: DataFrame, *, distributed: bool = False
) -> DataFrame:
    spark = df.sparkSession
    table = create_scratch_table(spark, "silver", layout)
    quarantine_table = create_scratch_table(spark, "quarantine")
    write_steps = lambda: table.replace(
        df, distributed=distributed
    ), lambda: quarantine_table.replace(rejected_df)
    return run_concurrently(spark, *write_steps)[0]
