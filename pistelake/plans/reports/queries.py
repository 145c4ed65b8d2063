"""Entry points for running the report queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pistelake.operators.confined_sql import run_sandboxed_sql
from pistelake.plans.facts.entries import entries, entry_facts, get_winning_entries
from pistelake.plans.reports import (
    careers,
    participation,
    rankings,
    recording,
    rivalries,
    sketches,
    views,
    wins,
)
from pistelake.plans.reports.publication import publish_results
from pistelake.sources.inputs import read_archive, read_table
from pistelake.sources.scratch import create_scratch_folder
from pistelake.sources.tables import create_scratch_table


def gold_most_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open competition wins since 2015 per name and event type."""
    return wins.most_wins(read_archive(spark, data_dir))


def gold_unrecorded_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose final results were never recorded."""
    return recording.unrecorded_results(read_archive(spark, data_dir))


def most_wins_by_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time wins per registration number, category and event type."""
    return wins.count_wins_by_uid(read_archive(spark, data_dir))


def top_winners_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 names per event type by open competition wins since 2015."""
    return wins.build_leaderboard(wins.most_wins(read_archive(spark, data_dir)))


def title_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive years in which an athlete won an open competition in the same event type."""
    return wins.find_title_streaks(get_winning_entries(read_archive(spark, data_dir)))


def recording_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with recorded results by host and year, with subtotals."""
    return recording.compute_completeness(read_archive(spark, data_dir))


def recovered_placings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer placings from elimination bouts, where possible, for events without recorded results."""
    return recording.recover_placings(read_table(spark, data_dir, "archive_results"))


def regional_participation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, athletes and newcomers per region and year, with year-over-year growth."""
    return participation.compute_regional_trends(entries(read_archive(spark, data_dir)))


def club_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs within each season by their athletes' medals."""
    return rankings.build_medal_table(entries(read_archive(spark, data_dir)))


def season_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank athletes within each season and event type by the points from their five best results."""
    return rankings.rank_athletes(entry_facts(read_archive(spark, data_dir)))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for cohorts of athletes grouped by their first season."""
    return participation.retention(entries(read_archive(spark, data_dir)))


def athlete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a career profile for every registered athlete."""
    return careers.build_athlete_profiles(entries(read_archive(spark, data_dir)))


def club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's club history as spells with first and last dates."""
    return careers.club_spells(entries(read_archive(spark, data_dir)))


def club_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count athlete transfers between each pair of clubs."""
    return careers.count_club_transfers(entries(read_archive(spark, data_dir)))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each athlete's results over a trailing 365-day window, for each day they competed."""
    return careers.rolling_form(entries(read_archive(spark, data_dir)))


def seed_upset_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the lower-seeded fencer wins an elimination bout, by event type and tableau size."""
    return rivalries.compute_upset_rates(read_archive(spark, data_dir))


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist HyperLogLog sketches per region and year, then estimate distinct athletes at every aggregation level."""
    stored = create_scratch_table(spark, "athlete_sketches").replace(
        sketches.athlete_sketches(read_archive(spark, data_dir))
    )
    return sketches.estimate_active_athletes(stored)


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the service's median and tail latency per status code."""
    return sketches.estimate_latency_percentiles(
        read_table(spark, data_dir, "fetch_log")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and other frequent values among entrant UIDs, names, clubs, regions and countries."""
    return sketches.estimate_frequent_values(
        read_table(spark, data_dir, "archive_results")
    )


def exploratory_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive as temporary views and run the example event type overview query against them."""
    return run_sandboxed_sql(
        spark,
        views.EVENT_TYPE_OVERVIEW_SQL,
        views.publish_views(read_archive(spark, data_dir)),
    )


def publish_competition_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all final placings and return the index of competitions with their first event and its winners."""
    return publish_results(
        read_archive(spark, data_dir), create_scratch_folder(spark, "release")
    )
