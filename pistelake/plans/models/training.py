"""Shared helpers for fitting and saving models, scoring with the saved model, and reporting holdout metrics."""

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.operators.graphs import NotConvergedError
from pistelake.sources.files import AnyPath, Location

logger = logging.getLogger(__name__)

# Models are trained on the seasons before this one and evaluated on the rest.
FIRST_HELD_OUT_SEASON = 2020
SEED = 7

_MIN_PROBABILITY = 1e-6


class PredictionResult(NamedTuple):
    """A model's predictions and its evaluation metrics on the labelled rows."""

    predictions: DataFrame
    quality: dict


def fit_and_save(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    stages: Sequence[Estimator],
    folder: AnyPath,
) -> PipelineModel:
    """Fit a pipeline on ``feature_cols``, save it to ``{folder}/model`` (which must not exist), and reload it."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = Pipeline(stages=[assembler, *stages]).fit(train_df)
    last_stage = model.stages[-1]
    if (
        isinstance(last_stage, KMeansModel)
        and last_stage.summary.numIter >= last_stage.getMaxIter()
    ):
        raise NotConvergedError(
            f"the centres are still moving after {last_stage.getMaxIter()} passes"
        )
    model.save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def add_neutral_examples(
    train_df: DataFrame, feature_cols: Sequence[str], labels: Sequence[float]
) -> DataFrame:
    """Add one example with all-zero features per label, so a model can be fitted even if the data has none."""
    neutral_df = train_df.sparkSession.tvf.explode(F.lit(list(labels))).select(
        "col", *(F.lit(0.0) for _ in feature_cols)
    )
    return train_df.select(F.col("label").cast("double"), *feature_cols).union(
        neutral_df
    )


def fit_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    folder: AnyPath,
    *,
    intercept: bool = True,
) -> PipelineModel:
    """Fit and save a lightly regularized logistic regression for the boolean column ``label``."""
    regression = LogisticRegression(regParam=0.001, tol=1e-4, fitIntercept=intercept)
    return fit_and_save(
        add_neutral_examples(train_df, feature_cols, [0.0, 1.0]),
        feature_cols,
        [regression],
        folder,
    )


def with_probability(classifier: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of the positive class, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.greatest(
        F.lit(_MIN_PROBABILITY), F.least(F.lit(1 - _MIN_PROBABILITY), probability)
    )
    return classifier.transform(df).select(*df.columns, clipped.alias("probability"))


def evaluate_classifier(scored: DataFrame, label_col: str) -> dict:
    """Compute ROC AUC and mean log loss over the rows where ``label_col`` is not null."""
    labelled_df = scored.dropna(subset=label_col).select(
        F.col(label_col).cast("double").alias("label"), "probability"
    )
    likelihood = F.when(F.col("label") == 1, F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    row_count, log_loss = labelled_df.agg(
        F.count("*"), -F.avg(F.log(likelihood))
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled_df
        )
        if row_count
        else None
    )
    return {"rows": row_count, "auc": auc, "log_loss": log_loss}


def report(predictions: DataFrame, metrics: dict, folder: AnyPath) -> PredictionResult:
    """Log the metrics, write them to ``quality.json`` next to the model, and return them with the predictions."""
    Location(predictions.sparkSession, f"{folder}/quality.json").write_text(
        json.dumps(metrics)
    )
    logger.info("quality of %s: %s", folder, metrics)
    return PredictionResult(predictions, metrics)
