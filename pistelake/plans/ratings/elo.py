"""Elo ratings with one rating period per season."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.sources.scratch import ScratchSpace

INITIAL_RATING = 1500.0
_RATING_SCALE = 400
# The K-factor is min(_MAX_K, _MAX_SEASON_SWING / the fencer's bout count for the season).
_MAX_K = 32
_MAX_SEASON_SWING = 700

_RATINGS_SCHEMA = "name string, season int, bouts bigint, wins bigint, rating_before double, rating_after double"


def compute_season_ratings(dated_bouts: DataFrame) -> DataFrame:
    """Compute each fencer's Elo rating before and after every season in which they fenced.

    Each season depends on the previous one, so seasons are processed sequentially, one job per season.
    Every job writes a full ratings snapshot; inactive fencers are carried forward with a null ``season``.
    """
    spark = dated_bouts.sparkSession
    scratch = ScratchSpace(spark)
    bouts = dated_bouts.withColumn("season", F.year("start_date")).dropna(
        subset="season"
    )
    win_counts = bouts.groupBy("season", "winner", "loser").agg(
        F.count("*").alias("bouts")
    )
    win_counts = scratch.write(
        win_counts.hint("rebalance", "season"), partition_by=["season"]
    )
    seasons = sorted(
        row.season for row in win_counts.select("season").distinct().collect()
    )

    stacked_sides = _winner_and_loser_rows()
    rating_aggs = _rating_aggregates()
    snapshots = [spark.createDataFrame([], _RATINGS_SCHEMA).limit(0)]
    for season in seasons:
        ratings = snapshots[-1].select("name", "rating_after")
        season_results = (
            win_counts.filter(F.col("season") == season)
            .join(ratings.toDF("winner", "winner_rating"), "winner", "left")
            .join(ratings.toDF("loser", "loser_rating"), "loser", "left")
            .select("season", "bouts", stacked_sides)
        )
        combined = season_results.unionByName(
            ratings.toDF("name", "rating"), allowMissingColumns=True
        )
        snapshots.append(scratch.write(combined.groupBy("name").agg(*rating_aggs)))
    return reduce(DataFrame.unionByName, snapshots).dropna(subset="season")


def _winner_and_loser_rows() -> Column:
    """Unpivot a matchup into winner and loser rows. ``surplus`` (actual minus expected score) is zero-sum."""
    winner, loser = (
        F.coalesce(f"{side}_rating", F.lit(INITIAL_RATING))
        for side in ("winner", "loser")
    )
    surplus = F.col("bouts") * (
        1 - 1 / (1 + F.pow(10, (loser - winner) / _RATING_SCALE))
    )
    zero_wins = F.lit(0).cast("bigint")
    stacked_sides = F.stack(
        F.lit(2),
        "winner",
        winner,
        "bouts",
        surplus,
        "loser",
        loser,
        zero_wins,
        -surplus,
    )
    return stacked_sides.alias("name", "rating", "wins", "surplus")


def _rating_aggregates() -> list[Column]:
    k_factor = F.least(F.lit(_MAX_K), _MAX_SEASON_SWING / F.sum("bouts"))
    return [
        F.max("season").alias("season"),
        F.sum("bouts").alias("bouts"),
        F.sum("wins").alias("wins"),
        F.max("rating").alias("rating_before"),
        (F.max("rating") + F.zeroifnull(k_factor * F.sum("surplus"))).alias(
            "rating_after"
        ),
    ]
