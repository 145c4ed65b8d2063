"""Entry points for running the rating queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pistelake.plans.ratings.elo import compute_season_ratings
from pistelake.plans.ratings.pagerank import pagerank
from pistelake.plans.ratings.strengths import strengths
from pistelake.sources.inputs import read_archive, read_table
