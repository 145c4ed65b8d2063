"""Bradley-Terry strengths: a fencer of strength s beats one of strength t with probability s / (s + t)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.operators.graphs import Graph, NotConvergedError
from pistelake.operators.joins import lookup_join
from pistelake.plans.ratings.meetings import bout_graph
from pistelake.sources.scratch import IterationState

# Synchronous updates oscillate for pairs who only fence each other. Momentum damps the oscillation
# and speeds up convergence for circuits whose strengths drift slowly as a group.
_MOMENTUM = 0.25


def strengths(
    bouts: DataFrame, tolerance: float = 0.015, max_passes: int = 500
) -> DataFrame:
    """Fit strengths until every fencer's ``expected_wins`` is within a relative ``tolerance`` of ``wins + 1``.

    As a prior, each fencer gets one virtual win and one virtual loss against an opponent of strength 1, which
    keeps the estimates for unbeaten and winless fencers from diverging. The update follows Newman (2023): it
    scales a strength by the ratio of wins to losses, each weighted by the probability of the opposite outcome.
    """
    fencers, edges = bout_graph(bouts)
    strength = F.col("strength")
    wins = F.col("wins")
    losses = F.col("bouts") - F.col("wins")
    win_prob = strength / (strength + F.col("opposing"))
    prior_win_prob = strength / (strength + 1)
    update_factor = (F.sum(wins * (1 - win_prob)) + 1 - prior_win_prob) / (
        F.sum(losses * win_prob) + prior_win_prob
    )
    update_aggs = [
        F.sum("wins").alias("wins"),
        (F.sum(F.col("bouts") * win_prob) + 2 * prior_win_prob).alias("expected_wins"),
        (strength * update_factor * (strength / F.col("before")) ** _MOMENTUM).alias(
            "next"
        ),
    ]
    max_relative_error = F.zeroifnull(
        F.max(F.abs(F.col("expected_wins") / (wins + 1) - 1))
    )

    odds = (wins + 1) / (losses + 1)
    state = IterationState(fencers.withColumns({"strength": odds, "next": odds}))
    with Graph(edges.drop("source_losses")) as graph:
        for _ in range(max_passes):
            opponents = state.rows.select("vertex", "next").toDF("vertex", "opposing")
            current = state.rows.select("vertex", "strength", "next").toDF(
                "target", "before", "strength"
            )
            matchups = lookup_join(
                graph.send(opponents), current, ["target"]
            ).withColumnRenamed("target", "vertex")
            updated = matchups.groupBy("vertex", "strength", "before").agg(*update_aggs)
            if state.advance(updated, misfit=max_relative_error)["misfit"] <= tolerance:
                return fencers.join(
                    state.rows.select("vertex", "strength", "expected_wins"), "vertex"
                ).drop("vertex")
    raise NotConvergedError(
        f"expected wins are not within {tolerance} after {max_passes} passes"
    )
