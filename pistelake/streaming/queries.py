"""Streaming queries that process all available input in a data directory, keeping state in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from pistelake.sources.inputs import TABLE_SCHEMAS, read_table, table_path
from pistelake.sources.ledger import get_ledger_ids
from pistelake.sources.scratch import create_scratch_folder
from pistelake.streaming.jobs import read_parquet_stream
from pistelake.streaming.landing import ResponseIngestion
from pistelake.streaming.leaderboard import WinsLeaderboard
from pistelake.streaming.monitoring import FetchHealth, LoadProgress, ThrottleEpisodes
from pistelake.streaming.silver import CompetitionsUpsert, UnrecordedEventsMonitor


def stream_responses_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses in the fetch log exactly once and return the destination of each."""
    job = ResponseIngestion(
        spark,
        create_scratch_folder(spark, "stream"),
        get_ledger_ids(read_table(spark, data_dir, "bad_records")),
    )
    return job.catch_up(_read_stream(spark, data_dir, "fetch_log"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's hourly success, throttling, error and response time metrics."""
    job = FetchHealth(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(_read_stream(spark, data_dir, "fetch_log"))


def stream_throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each run's throttled requests into episodes."""
    job = ThrottleEpisodes(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(_read_stream(spark, data_dir, "fetch_log"))


def stream_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids in each run that are fetched, failed, awaiting a retry or not yet requested."""
    job = LoadProgress(
        spark,
        create_scratch_folder(spark, "stream"),
        read_table(spark, data_dir, "load_runs"),
    )
    return job.catch_up(_read_stream(spark, data_dir, "fetch_log"))


def stream_competitions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming bronze batches into the competitions table and return it."""
    job = CompetitionsUpsert(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(_read_stream(spark, data_dir, "results_bronze"))


def stream_unrecorded_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that arrived without final results, and when a later delivery populated them."""
    job = UnrecordedEventsMonitor(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(_read_stream(spark, data_dir, "results_bronze"))


def stream_wins_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the most-wins report incrementally from new and corrected documents."""
    job = WinsLeaderboard(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(_read_stream(spark, data_dir, "results_bronze"))


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
