"""Participation reports by region and athlete cohort. All functions operate on the entries table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pistelake.functions.casts import empty_to_null


def compute_regional_trends(entries: DataFrame) -> DataFrame:
    """Count entries, athletes, competitions and newcomers per region and season, with growth and entry share."""
    group_keys = ["region", "season"]
    # Grouping sets yield one row per athlete and one per competition for each region and season in a single pass.
    entry_counts = (
        entries.withColumn("region", empty_to_null(F.col("region")))
        .groupingSets(
            [[*group_keys, "uid"], [*group_keys, "comp_id"]],
            *group_keys,
            "uid",
            "comp_id"
        )
        .agg(F.count("*").alias("entries"))
        .withColumn(
            "first_season", F.min("season").over(Window.partitionBy("uid", "comp_id"))
        )
    )
    is_athlete = F.col("uid").isNotNull()
    regional_totals = entry_counts.groupBy(*group_keys).agg(
        F.sum(F.when(is_athlete, F.col("entries"))).alias("entries"),
        F.count("uid").alias("athletes"),
        F.count("comp_id").alias("competitions"),
        F.count_if(is_athlete & (F.col("season") == F.col("first_season"))).alias(
            "newcomers"
        ),
    )
    previous_season_window = (
        Window.partitionBy("region").orderBy("season").rangeBetween(-1, -1)
    )
    return (
        regional_totals.withColumn(
            "previous_athletes",
            F.zeroifnull(F.max("athletes").over(previous_season_window)),
        )
        .withColumn("growth", F.try_divide("athletes", "previous_athletes") - 1)
        .withColumn(
            "entry_share",
            F.col("entries") / F.sum("entries").over(Window.partitionBy("season")),
        )
    )


def retention(entries: DataFrame) -> DataFrame:
    """Compute yearly retention for cohorts of athletes grouped by their first season.

    ``active`` counts those who competed in a season; ``remaining`` also includes those who return in a later one.
    """
    careers = entries.groupBy("uid").agg(F.collect_set("season").alias("seasons"))
    cohort_counts = (
        careers.select(
            F.array_min("seasons").alias("cohort"),
            F.array_max("seasons").alias("last"),
            "seasons",
        )
        .withColumn("season", F.explode("seasons"))
        .groupBy("cohort", "season")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("season") == F.col("last")).alias("leaving"),
        )
    )
    # The data is small from here on: at most one row per (cohort, season).
    season_spine = (
        cohort_counts.groupBy("cohort")
        .agg(
            F.sum("leaving").alias("cohort_size"),
            F.max(F.max("season")).over(Window.partitionBy()).alias("latest"),
        )
        .withColumn("season", F.explode(F.sequence("cohort", "latest")))
    )
    remaining_seasons_window = Window.partitionBy("cohort").orderBy(F.desc("season"))
    return (
        season_spine.join(cohort_counts, ["cohort", "season"], "left")
        .fillna(0, ["active", "leaving"])
        .select(
            "cohort",
            (F.col("season") - F.col("cohort")).alias("years_since"),
            "cohort_size",
            "active",
            F.sum("leaving").over(remaining_seasons_window).alias("remaining"),
            (F.col("active") / F.col("cohort_size")).alias("retention"),
        )
    )
