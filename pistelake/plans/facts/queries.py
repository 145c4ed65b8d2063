"""Fact table queries over a directory of input tables. All writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from pistelake.plans.facts import audits, entries, flatten
from pistelake.sources.inputs import read_archive, read_table
from pistelake.sources.tables import create_scratch_table


def flatten_placings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entrant, preserving events that have no results."""
    return flatten.explode_placings(read_table(spark, data_dir, "archive_results"))


def flatten_poule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per poule score sheet cell."""
    return flatten.poule_cells(read_table(spark, data_dir, "archive_results"))


def flatten_poule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fencer in the standings after the poules."""
    return flatten.poule_standings(read_table(spark, data_dir, "archive_results"))


def flatten_tableaux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of each elimination round."""
    return flatten.tableau_lines(read_table(spark, data_dir, "archive_results"))


def entry_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the entry fact table: one row per registered athlete and event, with a numeric place."""
    return create_scratch_table(spark, "entry_facts").replace(
        entries.entry_facts(read_archive(spark, data_dir))
    )


def poule_standings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each poule's recorded standings with those recomputed from its bouts."""
    return audits.recompute_standings(read_table(spark, data_dir, "archive_results"))


def bracket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find elimination bouts whose winner is missing from the next round or, for a final, is not placed first."""
    return audits.find_bracket_inconsistencies(
        read_table(spark, data_dir, "archive_results")
    )
