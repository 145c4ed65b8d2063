"""Entity resolution queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pistelake.plans.identity import duplicates, names
from pistelake.plans.reports import wins
from pistelake.sources.inputs import read_archive, read_table
from pistelake.sources.scratch import materialize


def name_uid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple UIDs and UIDs with multiple name spellings."""
    return names.find_name_uid_conflicts(read_table(spark, data_dir, "archive_results"))


def name_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of names at edit distance 1."""
    return names.find_name_variant_pairs(read_table(spark, data_dir, "archive_results"))


def athlete_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster UIDs that belong to the same person."""
    return names.cluster_uids(read_table(spark, data_dir, "archive_results"))


def most_wins_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most wins per person, aggregated across all of their UIDs."""
    archive = read_archive(spark, data_dir)
    return wins.count_wins_by_person(
        archive, materialize(names.cluster_uids(archive.results))
    )


def near_duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event pairs whose placings are similar enough to be likely duplicates."""
    return duplicates.find_near_duplicates(
        read_table(spark, data_dir, "archive_results")
    )
