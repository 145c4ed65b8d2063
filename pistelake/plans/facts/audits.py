"""Validate the results recorded by organisers against the bout data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pistelake.functions.athletes import FIRST_PLACE
from pistelake.functions.casts import to_integer
from pistelake.operators.joins import lookup_join
from pistelake.plans.facts import flatten
from pistelake.plans.facts.bouts import (
    FINAL_SIZE,
    from_both_sides,
    poule_bouts,
    tableau_bouts,
)


def recompute_standings(results: DataFrame) -> DataFrame:
    """Recompute each fencer's poule position from the bouts and compare it with the recorded position.

    Fencers are ranked by win ratio, then by touches scored minus received, then by touches scored.
    """
    fencer_keys = ["event_key", "poule", "name"]
    fencer_stats = (
        from_both_sides(poule_bouts(results), "event_key", "poule")
        .groupBy(*fencer_keys)
        .agg(
            F.count("*").alias("bouts"),
            F.sum("won").alias("victories"),
            F.sum("scored").alias("scored"),
            F.sum("received").alias("received"),
        )
    )
    ranking_criteria = (
        F.col("victories") / F.col("bouts"),
        F.col("scored") - F.col("received"),
        F.col("scored"),
    )
    # Duplicate rows are already resolved, so each window partition holds only the fencers of one score sheet.
    poule_window = Window.partitionBy("event_key", "poule").orderBy(
        *map(F.desc, ranking_criteria)
    )
    recorded = flatten.poule_standings(results).groupBy(*fencer_keys)
    recorded = recorded.agg(F.min(to_integer(F.col("poule_pos"))).alias("recorded_pos"))
    return (
        fencer_stats.join(recorded, fencer_keys, "left")
        .select(
            *fencer_stats.columns,
            F.rank().over(poule_window).alias("computed_pos"),
            "recorded_pos"
        )
        .withColumn("agrees", F.col("computed_pos") == F.col("recorded_pos"))
    )


def find_bracket_inconsistencies(results: DataFrame) -> DataFrame:
    """Find elimination bouts whose winner is missing from the next round or, for a final, is not placed first.

    The final placings are treated as an extra round of size 1, so the same two joins check every bout.
    """
    round_size = F.col("tab_size").cast("bigint")
    previous_round_size = (round_size * 2).alias("tab_size")
    final_round_size = F.lit(FINAL_SIZE).alias("tab_size")
    next_rounds = (
        flatten.tableau_rounds(results)
        .filter(round_size > 1)
        .select("event_key", previous_round_size)
    )
    next_rounds = next_rounds.union(
        results.filter(F.array_size("drawtournresults.place") > 0).select(
            "event_key", final_round_size
        )
    )
    qualifiers = (
        flatten.tableau_lines(results)
        .filter(round_size > 1)
        .select("event_key", previous_round_size, "pos", "name")
    )
    champions = flatten.placings(results, ["name", "place"]).filter(
        F.col("place") == FIRST_PLACE
    )
    qualifiers = qualifiers.union(
        champions.select("event_key", final_round_size, F.lit(1), "name")
    )

    bouts = tableau_bouts(results).filter(round_size >= FINAL_SIZE)
    join_keys = {
        "event_key": "event_key",
        "tab_size": "tab_size",
        "bout_no": "pos",
        "winner": "name",
    }
    unmatched = lookup_join(bouts, qualifiers.distinct(), join_keys, "left_anti")
    unmatched = lookup_join(
        unmatched,
        next_rounds.distinct().withColumn("goes_on", F.lit(True)),
        ["event_key", "tab_size"],
        "left",
    )
    is_final = round_size == FINAL_SIZE
    has_next_round = F.col("goes_on").isNotNull()
    problem = (
        F.when(is_final & has_next_round, "champion_not_first")
        .when(is_final, "placings_missing")
        .when(has_next_round, "winner_not_advanced")
        .otherwise("next_round_missing")
    )
    return unmatched.select(
        "event_key",
        "round_key",
        "bout_no",
        "tab_size",
        "winner",
        problem.alias("problem"),
    )
