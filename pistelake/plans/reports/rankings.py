"""Season rankings for clubs and athletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.athletes import LAST_MEDAL_PLACE, club_key
from pistelake.operators.groups import top_per_group, with_rank
from pistelake.sources.scratch import materialize

_MEDALS = {"gold": 1, "silver": 2, "bronze": 3}


def build_medal_table(entries: DataFrame) -> DataFrame:
    """Rank each season's medal-winning clubs by gold, then silver, then bronze. Ties on all three share a position."""
    medal_counts = materialize(
        entries.withColumn("club_key", club_key(F.col("club")))
        .filter(F.col("club_key") != "")
        .groupBy("season", "club_key")
        .agg(
            *(
                F.count_if(F.col("place_num") == place).alias(medal)
                for medal, place in _MEDALS.items()
            ),
            F.count("*").alias("entries"),
            F.count_distinct(
                F.when(F.col("place_num") <= LAST_MEDAL_PLACE, F.col("uid"))
            ).alias("medallists"),
        )
        .filter(F.col("medallists") > 0)
    )
    return with_rank(medal_counts, ["season"], list(_MEDALS))


def rank_athletes(entry_facts: DataFrame, best_of: int = 5) -> DataFrame:
    """Rank athletes within each season and event type by the points from their ``best_of`` best results.

    Last place earns one point and each higher place earns one more, so larger fields award more points.
    """
    group_keys = ["season", "short_desc", "uid"]
    points = F.greatest(F.col("field_size") - F.col("place_num") + 1, F.lit(1))
    scored_entries = entry_facts.dropna(subset="place_num").select(
        *group_keys, points.alias("points")
    )
    totals = materialize(
        top_per_group(scored_entries, group_keys, [F.desc("points")], best_of)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("results_counted"), F.sum("points").alias("points"))
    )
    return with_rank(totals, ["season", "short_desc"], ["points"])
