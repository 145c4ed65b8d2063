"""Cluster athletes into career segments with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.athletes import LAST_MEDAL_PLACE
from pistelake.plans.models import training
from pistelake.plans.reports.wins import OPEN_CATEGORY
from pistelake.sources.files import AnyPath
from pistelake.sources.scratch import materialize

FEATURES = ("log_entries", "log_seasons", "podium_share", "open_share")


def segment_athletes(
    entries: DataFrame, folder: AnyPath, num_segments: int = 5, max_passes: int = 200
) -> DataFrame:
    """Cluster athletes by entry count, active seasons, podium rate and share of open-category entries.

    The saved model includes both the scaler and the centroids, so it can also assign new athletes to segments.
    Raises ``NotConvergedError`` if k-means reaches ``max_passes`` iterations.
    """
    athletes = materialize(
        entries.groupBy("uid").agg(
            F.count("*").alias("entries"),
            F.count_distinct("season").alias("seasons"),
            (F.count_if(F.col("place_num") <= LAST_MEDAL_PLACE) / F.count("*")).alias(
                "podium_share"
            ),
            (F.count_if(F.col("comp_category") == OPEN_CATEGORY) / F.count("*")).alias(
                "open_share"
            ),
        )
    )
    if athletes.isEmpty():
        return athletes.withColumn("segment", F.lit(0))
    features_df = athletes.withColumns(
        {"log_entries": F.log("entries"), "log_seasons": F.log("seasons")}
    )
    scaler = StandardScaler(inputCol="features", outputCol="point", withMean=True)
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        maxIter=max_passes,
        tol=2e-3,
        seed=training.SEED,
    )
    model = training.fit_and_save(features_df, FEATURES, [scaler, k_means], folder)
    return model.transform(features_df).select(*athletes.columns, "segment")
