"""Ingestion queries over a directory of input tables. All writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.plans.ingest import coverage, outcomes, responses, staging
from pistelake.plans.ingest.loader import Loader
from pistelake.sources.inputs import read_table
from pistelake.sources.lake import Lake
from pistelake.sources.ledger import Ledger, parse_id_lines, get_ledger_ids
from pistelake.sources.scratch import create_scratch_folder
from pistelake.sources.tables import create_scratch_table


def ingest_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the landed documents, read back from the lake."""
    loader = Loader.in_folder(spark, create_scratch_folder(spark, "ingest"))
    loader.ledger.restore(read_table(spark, data_dir, "bad_records"))
    loader.load_runs(
        read_table(spark, data_dir, "load_runs"),
        read_table(spark, data_dir, "fetch_log"),
    )
    return loader.lake.read(schemas.LANDED).select(
        "batch_file",
        "load_id",
        "requested_id",
        "cmp.cmp_id",
        F.col("cmp.name").alias("comp_name"),
        F.array_size("availevents").alias("listed_events"),
        "delivered_events",
    )


def import_initial_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage bronze by batch, import the initial batches in id range order, and report their sizes."""
    folder = create_scratch_folder(spark, "import")
    staging_lake = Lake(spark, folder / "staging")
    bronze_lake = Lake(spark, folder / "bronze")
    staging_lake.land(read_table(spark, data_dir, "results_bronze"))
    report = staging.import_batches(staging_lake, bronze_lake)
    create_scratch_table(spark, "unnumbered_batches").replace(report.unnumbered)
    return staging.with_batch_sizes(report.imported, bronze_lake)


def load_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids each run must request, excluding those in the bad-id ledger."""
    return outcomes.build_worklist(
        read_table(spark, data_dir, "load_runs"), _restore_ledger(spark, data_dir).ids()
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run's requested ids as valid, bad, rejected, out of retries or retryable."""
    return outcomes.get_fetch_outcomes(read_table(spark, data_dir, "fetch_log"))


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that still need to be fetched on restart."""
    runs = read_table(spark, data_dir, "load_runs")
    log = read_table(spark, data_dir, "fetch_log")
    return outcomes.build_backlog(runs, log, _read_bad_ids(spark, data_dir))


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful, unsuccessful and unaccounted ids for each run."""
    runs = read_table(spark, data_dir, "load_runs")
    log = read_table(spark, data_dir, "fetch_log")
    return outcomes.summarize_runs(runs, log, _read_bad_ids(spark, data_dir))


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly failed ids to the ledger, then read back and return all its ids."""
    ledger = _restore_ledger(spark, data_dir)
    ids_before = ledger.ids().withColumn("was_listed", F.lit(True))
    ledger.append(outcomes.get_failed_ids(read_table(spark, data_dir, "fetch_log")))
    ids_after = (
        parse_id_lines(ledger.lines())
        .groupBy("cmp_id")
        .agg(F.count("*").alias("line_count"))
    )
    return ids_after.join(ids_before, "cmp_id", "left").select(
        "cmp_id", F.isnull("was_listed").alias("is_new"), "line_count"
    )


def response_bodies_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each successful response into a row of bronze fields, flagging unparseable bodies."""
    return responses.summarize_responses(read_table(spark, data_dir, "fetch_log"))


def response_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a 1-based row number to each fetched document, ordered by id."""
    return responses.number_responses(read_table(spark, data_dir, "fetch_log"))


def batch_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id range declared in each batch name, with counts of out-of-range and still-current documents."""
    return coverage.summarize_batch_provenance(
        read_table(spark, data_dir, "results_bronze")
    )


def batch_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, revised and duplicate documents per batch, with the total payload size of the duplicates."""
    return coverage.summarize_redeliveries(
        read_table(spark, data_dir, "results_bronze")
    )


def id_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id ranges that are covered by batch names but missing from both bronze and the ledger."""
    return coverage.find_missing_ranges(
        read_table(spark, data_dir, "results_bronze"), _read_bad_ids(spark, data_dir)
    )


def ledger_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that the ledger blocks even though their competition exists."""
    table_names = ("bad_records", "results_bronze", "archive_competitions")
    return coverage.find_ledger_false_positives(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def _read_bad_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_ledger_ids(read_table(spark, data_dir, "bad_records"))


def _restore_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    ledger = Ledger(spark, create_scratch_folder(spark, "ledger") / "bad_ids")
    return ledger.restore(read_table(spark, data_dir, "bad_records"))
