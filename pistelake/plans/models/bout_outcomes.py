"""Predict the winner of a bout from both fencers' results on prior days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.athletes import parse_place
from pistelake.operators.groups import sum_prior_days
from pistelake.operators.joins import lookup_join
from pistelake.plans.facts.bouts import dated_bouts, from_both_sides
from pistelake.plans.facts.flatten import placings
from pistelake.plans.models import training
from pistelake.plans.models.training import FIRST_HELD_OUT_SEASON, PredictionResult
from pistelake.sources.files import AnyPath
from pistelake.sources.inputs import SilverTables
from pistelake.sources.scratch import materialize

FEATURES = ("win_odds", "touch_odds", "finish", "experience")


def predict_bouts(
    silver: SilverTables, folder: AnyPath, holdout_start: int = FIRST_HELD_OUT_SEASON
) -> PredictionResult:
    """Train on seasons before ``holdout_start`` and predict the probability that ``name_a`` wins each holdout bout.

    Every feature is a difference between the two fencers and the model has no intercept, so swapping the fencers
    gives the complementary probability, and two fencers with no history get 0.5.
    """
    bouts = materialize(dated_bouts(silver).dropna(subset="start_date"))
    prior_form = materialize(_compute_prior_form(bouts, silver))
    examples = bouts.select(
        "event_key",
        "stage",
        "start_date",
        F.least("winner", "loser").alias("name_a"),
        F.greatest("winner", "loser").alias("name_b"),
        (F.col("winner") < F.col("loser")).alias("a_won"),
    )
    base_cols = examples.columns
    for side in ("a", "b"):
        side_features = prior_form.select(
            "name", "start_date", F.struct(*FEATURES).alias(side)
        )
        examples = lookup_join(
            examples,
            side_features,
            {f"name_{side}": "name", "start_date": "start_date"},
        )
    feature_diffs = (
        (F.col("a")[name] - F.col("b")[name]).alias(name) for name in FEATURES
    )
    examples = materialize(examples.select(*base_cols, *feature_diffs))

    is_holdout = F.year("start_date") >= holdout_start
    train_df = examples.filter(~is_holdout).withColumnRenamed("a_won", "label")
    model = training.fit_classifier(train_df, FEATURES, folder, intercept=False)
    scored = training.with_probability(model, examples.filter(is_holdout)).drop(
        *FEATURES
    )
    return training.report(
        scored, training.evaluate_classifier(scored, "a_won"), folder
    )


def _compute_prior_form(bouts: DataFrame, silver: SilverTables) -> DataFrame:
    """Compute features per fencer and competition date from prior days, smoothing short histories towards average.

    Final placings are included because most events have no score sheets.
    """
    results = silver.results.join(
        silver.competitions.select("comp_id", "start_date").dropna(), "comp_id"
    )
    results = results.withColumn("field", F.array_size("drawtournresults.place"))
    place = parse_place(F.col("place"))
    field_size = F.col("field")
    finishes = placings(
        results, ["name", "place"], keep=["start_date", "field"]
    ).select(
        "name",
        "start_date",
        F.when(place <= field_size, (field_size + 1 - 2 * place) / field_size).alias(
            "finish"
        ),
    )
    activity = from_both_sides(bouts, "start_date").unionByName(
        finishes.dropna(), allowMissingColumns=True
    )
    prior_totals = sum_prior_days(
        activity,
        ["name"],
        "start_date",
        wins=F.col("won"),
        losses=1 - F.col("won"),
        scored=F.greatest("scored", F.lit(0)),
        received=F.greatest("received", F.lit(0)),
        finish_sum=F.col("finish"),
        finishes=F.col("finish").isNotNull().cast("int"),
    )
    return prior_totals.select(
        "name",
        "start_date",
        F.log((F.col("wins") + 3) / (F.col("losses") + 3)).alias("win_odds"),
        F.log((F.col("scored") + 25) / (F.col("received") + 25)).alias("touch_odds"),
        (F.col("finish_sum") / (F.col("finishes") + 1)).alias("finish"),
        F.log1p("finishes").alias("experience"),
    )
