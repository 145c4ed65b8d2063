"""End-to-end pipelines over a folder of input tables. All output is written to scratch storage."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pistelake.plans.ingest.loader import Loader
from pistelake.plans.lakehouse import audits
from pistelake.plans.lakehouse.builds import Lakehouse
from pistelake.plans.reports.wins import most_wins, sort_by_wins
from pistelake.plans.silver import models
from pistelake.session import run_concurrently
from pistelake.sources.inputs import SilverTables, read_archive, read_table, table_path
from pistelake.sources.lake import Lake
from pistelake.sources.scratch import materialize, create_scratch_folder
from pistelake.sources.tables import create_scratch_table

logger = logging.getLogger(__name__)

AUDIT_DATE = datetime(2026, 2, 1)


def lakehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver tables, the quarantine and both reports from bronze, and return the most-wins report."""
    lakehouse = Lakehouse(spark, create_scratch_folder(spark, "lakehouse"))
    lakehouse.refresh(Lake(spark, table_path(data_dir, "results_bronze")))
    return sort_by_wins(lakehouse.most_wins.read())


def lakehouse_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into copies of the historical tables, and return the most-wins report for the merged data."""
    lakehouse = Lakehouse(spark, create_scratch_folder(spark, "lakehouse"))
    lakehouse.adopt(read_archive(spark, data_dir))
    lakehouse.update(Lake(spark, table_path(data_dir, "results_bronze")))
    return sort_by_wins(lakehouse.most_wins.read())


def responses_to_unrecorded_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logged responses into a copy of bronze, rebuild, and return the unrecorded-results report."""
    folder = create_scratch_folder(spark, "lakehouse")
    loader = Loader.in_folder(spark, folder)
    lakehouse = Lakehouse(spark, folder)
    run_concurrently(
        spark,
        lambda: loader.lake.add_batch(
            "history", read_table(spark, data_dir, "results_bronze")
        ),
        lambda: loader.ledger.restore(read_table(spark, data_dir, "bad_records")),
    )
    loader.load_runs(
        read_table(spark, data_dir, "load_runs"),
        read_table(spark, data_dir, "fetch_log"),
    )
    lakehouse.refresh(loader.lake)
    return lakehouse.unrecorded_results.read()


def most_wins_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_DATE
) -> DataFrame:
    """Return the most-wins report computed from bronze as of the given time."""
    return audits.most_wins_at(read_table(spark, data_dir, "results_bronze"), as_of)


def legacy_build_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results table using the legacy logic, and compare its most-wins report with the current build's."""
    bronze = read_table(spark, data_dir, "results_bronze")
    events = materialize(models.events(bronze))
    legacy = create_scratch_table(spark, "legacy_results").replace(
        models.legacy_results(bronze, events)
    )
    duplicate_keys = create_scratch_table(spark, "repeated_event_keys")
    if count := duplicate_keys.replace(audits.repeated_event_keys(legacy)).count():
        logger.warning(
            "the legacy results repeat %d event keys, which are listed in %s",
            count,
            duplicate_keys.root,
        )
    legacy_report = most_wins(SilverTables(models.competitions(bronze), events, legacy))
    return audits.compare_reports(legacy_report, audits.most_wins_from_bronze(bronze))
