"""Predict which athletes will compete again next season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pistelake.plans.models import training
from pistelake.plans.models.training import FIRST_HELD_OUT_SEASON, PredictionResult
from pistelake.plans.reports.careers import win_and_podium_aggregates
from pistelake.plans.reports.wins import OPEN_CATEGORY
from pistelake.sources.files import AnyPath
from pistelake.sources.scratch import materialize

FEATURES = (
    "log_entries",
    "log_earlier_entries",
    "years_in",
    "is_newcomer",
    "regularity",
    "podium_share",
    "open_share",
    "last_day",
)


def predict_returns(
    entries: DataFrame, folder: AnyPath, holdout_start: int = FIRST_HELD_OUT_SEASON
) -> PredictionResult:
    """Train on seasons before ``holdout_start`` and predict the return probability per athlete and holdout season.

    Features use no data from after the end of the row's season. ``returned`` is null in the latest season.
    """
    season_features = materialize(_build_season_features(entries))
    latest_season = season_features.agg(F.max("season")).first()[0]
    examples = season_features.withColumn(
        "returned", F.when(F.col("season") < latest_season, F.col("returned"))
    )

    is_holdout = F.col("season") >= holdout_start
    train_df = (
        examples.filter(~is_holdout)
        .dropna(subset="returned")
        .withColumnRenamed("returned", "label")
    )
    model = training.fit_classifier(train_df, FEATURES, folder)
    scored = training.with_probability(model, examples.filter(is_holdout)).drop(
        *FEATURES
    )
    return training.report(
        scored, training.evaluate_classifier(scored, "returned"), folder
    )


def _build_season_features(entries: DataFrame) -> DataFrame:
    season_stats = entries.groupBy("uid", "season").agg(
        F.count("*").alias("entries"),
        *win_and_podium_aggregates(),
        F.count_if(F.col("comp_category") == OPEN_CATEGORY).alias("open_entries"),
        F.dayofyear(F.max("start_date")).alias("last_day"),
    )
    career_window = Window.partitionBy("uid").orderBy("season")
    years_since_debut = F.col("season") - F.min("season").over(career_window)
    return season_stats.select(
        "uid",
        "season",
        "entries",
        F.lead("season")
        .over(career_window)
        .eqNullSafe(F.col("season") + 1)
        .alias("returned"),
        F.log("entries").alias("log_entries"),
        F.log1p(F.sum("entries").over(career_window) - F.col("entries")).alias(
            "log_earlier_entries"
        ),
        years_since_debut.alias("years_in"),
        (years_since_debut == 0).cast("int").alias("is_newcomer"),
        (F.row_number().over(career_window) / (years_since_debut + 1)).alias(
            "regularity"
        ),
        (F.col("podiums") / F.col("entries")).alias("podium_share"),
        (F.col("open_entries") / F.col("entries")).alias("open_share"),
        "last_day",
    )
