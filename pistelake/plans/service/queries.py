"""Service metrics queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pistelake.plans.service import pacing
from pistelake.sources.inputs import read_table


def fetch_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and mean number of in-flight requests per run."""
    return pacing.compute_concurrency(read_table(spark, data_dir, "fetch_log"))


def throttling_by_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of throttled requests by the number of requests sent in the preceding ten seconds."""
    return pacing.compute_throttling_by_rate(read_table(spark, data_dir, "fetch_log"))


def retry_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry success rate and mean backoff by attempt number and previous failure type."""
    return pacing.retry_payoff(read_table(spark, data_dir, "fetch_log"))
