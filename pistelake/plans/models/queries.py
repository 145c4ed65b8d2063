"""Train and score the models on a folder of input tables. Models are saved to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from pistelake.plans.facts.entries import entries
from pistelake.plans.models.athlete_returns import predict_returns
from pistelake.plans.models.bout_outcomes import predict_bouts
from pistelake.plans.models.field_sizes import forecast_sizes
from pistelake.plans.models.segments import segment_athletes
from pistelake.plans.models.uid_linkage import link_entrants
from pistelake.sources.inputs import read_archive
from pistelake.sources.scratch import create_scratch_folder


def bout_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the outcome of every bout from 2020 onwards, training on earlier bouts."""
    return predict_bouts(
        read_archive(spark, data_dir), create_scratch_folder(spark, "model")
    ).predictions


def athlete_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each athlete's probability of competing again the next season, for seasons from 2020 onwards."""
    return predict_returns(
        entries(read_archive(spark, data_dir)), create_scratch_folder(spark, "model")
    ).predictions


def field_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of entrants in every event from 2020 onwards."""
    return forecast_sizes(
        read_archive(spark, data_dir), create_scratch_folder(spark, "model")
    ).predictions


def missing_uid_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registration number (UID) for entrants recorded without one."""
    return link_entrants(
        read_archive(spark, data_dir), create_scratch_folder(spark, "model")
    ).predictions


def athlete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into five career segments."""
    return segment_athletes(
        entries(read_archive(spark, data_dir)), create_scratch_folder(spark, "model")
    )
