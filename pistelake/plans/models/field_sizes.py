"""Forecast the number of entrants in an event."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.operators.groups import sum_prior_days
from pistelake.operators.joins import lookup_join
from pistelake.plans.models import training
from pistelake.plans.models.training import FIRST_HELD_OUT_SEASON, PredictionResult
from pistelake.session import get_shuffle_partitions
from pistelake.sources.files import AnyPath
from pistelake.sources.inputs import SilverTables
from pistelake.sources.scratch import materialize

_CATEGORICAL_COLUMNS = ("event_type", "division", "organiser")
FEATURES = (
    "days",
    "events",
    *(f"usual_for_{column}" for column in _CATEGORICAL_COLUMNS),
)
_UNKNOWN = -1


def forecast_sizes(
    silver: SilverTables, folder: AnyPath, holdout_start: int = FIRST_HELD_OUT_SEASON
) -> PredictionResult:
    """Train on seasons before ``holdout_start`` and forecast the size of each holdout event, even without results.

    The random forest predicts log size, so a few very large championships do not inflate the other forecasts.
    """
    examples = materialize(_with_features(materialize(_get_dated_events(silver))))
    is_holdout = F.year("start_date") >= holdout_start
    train_df = examples.filter(~is_holdout).dropna(subset="actual_size")
    regressor = RandomForestRegressor(
        numTrees=20,
        maxDepth=6,
        featureSubsetStrategy="all",
        minInstancesPerNode=3,
        seed=training.SEED,
    )
    # Bootstrap sampling depends on row position, so fix the order to make training independent of the input layout.
    sorted_df = train_df.repartition(
        get_shuffle_partitions(train_df.sparkSession), "event_key"
    ).sortWithinPartitions("event_key")
    labelled_df = training.add_neutral_examples(
        sorted_df.withColumn("label", _log_size()), FEATURES, [0.0]
    )
    model = training.fit_and_save(labelled_df, FEATURES, [regressor], folder)

    scored = model.transform(examples.filter(is_holdout))
    scored = scored.select(
        "event_key",
        "start_date",
        "actual_size",
        F.exp("prediction").alias("predicted_size"),
    )
    median = F.lit(train_df.agg(F.median("actual_size")).first()[0]).cast("double")
    metrics = scored.agg(
        F.count("actual_size").alias("rows"),
        F.avg(F.abs(F.col("actual_size") - F.col("predicted_size"))).alias(
            "mean_error"
        ),
        F.avg(F.abs(F.col("actual_size") - median)).alias("mean_error_of_median"),
    )
    return training.report(scored, metrics.first().asDict(), folder)


def _log_size() -> Column:
    """Return log size rounded to a multiple of 1/1024, so floating-point sums do not depend on row order."""
    return F.rint(F.log("actual_size") * 1024) / 1024


def _get_dated_events(silver: SilverTables) -> DataFrame:
    max_size = F.nullifzero(F.max(F.array_size("drawtournresults.place")))
    sizes = silver.results.groupBy("event_key").agg(max_size.alias("actual_size"))
    event_counts = silver.events.groupBy("comp_id").agg(F.count("*").alias("events"))
    competitions = silver.competitions.dropna(subset="start_date").join(
        event_counts, "comp_id"
    )
    events = silver.events.select("event_key", "comp_id", "short_desc").join(
        sizes, "event_key", "left"
    )
    return lookup_join(events, competitions, ["comp_id"]).select(
        "event_key",
        "start_date",
        "actual_size",
        "events",
        F.greatest(F.datediff("end_date", "start_date"), F.lit(_UNKNOWN)).alias("days"),
        F.upper(F.regexp_replace("short_desc", r"\W", "")).alias("event_type"),
        F.col("category").alias("division"),
        F.col("host").alias("organiser"),
    )


def _with_features(events: DataFrame) -> DataFrame:
    """Target-encode each categorical column as the mean log size of events with the same value on prior days."""
    encoded = events
    sum_exprs = {
        "logs": _log_size(),
        "sized": F.col("actual_size").isNotNull().cast("int"),
    }
    for column in _CATEGORICAL_COLUMNS:
        prior_totals = sum_prior_days(events, [column], "start_date", **sum_exprs)
        mean_log_size = F.coalesce(
            F.try_divide("logs", "sized"), F.lit(_UNKNOWN)
        ).alias(f"usual_for_{column}")
        encoded = lookup_join(
            encoded,
            prior_totals.select(column, "start_date", mean_log_size),
            [column, "start_date"],
        )
    return encoded
