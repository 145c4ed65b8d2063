"""PageRank over the bout graph: each loss propagates a share of the loser's rank to the winner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.operators.graphs import Graph, NotConvergedError
from pistelake.plans.ratings.meetings import bout_graph
from pistelake.sources.scratch import IterationState

_STEPS_PER_PASS = 6


def pagerank(
    bouts: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    max_passes: int = 100,
) -> DataFrame:
    """Compute each fencer's wins, losses and score. Scores sum to 1, and each is accurate to within ``tolerance``.

    Teleportation and the rank of dangling nodes (unbeaten fencers) are distributed uniformly. Scores are therefore
    proportional to the solution of ``rank = base + damping * inflow`` for any ``base``, so several iterations can
    run in one job without a global aggregation between them. Once no rank changes by more than a fraction of
    ``base``, that fraction bounds the relative error of every rank, and normalising at most doubles the error.
    """
    fencers, edges = bout_graph(bouts)
    edge_weight = (F.col("wins") / F.col("source_losses")).alias("share")
    loss_edges = edges.filter(F.col("wins") > 0).select("source", "target", edge_weight)
    # Zero-weight self-loops keep winless fencers in the result and carry each fencer's previous rank forward.
    self_loops = fencers.select("vertex", "vertex", F.lit(0.0))

    state = IterationState(fencers.select("vertex", F.lit(1.0).alias("rank")))
    damped_inflow = damping * F.sum(F.col("share") * F.col("rank"))
    previous_rank = F.max(
        F.when(F.col("source") == F.col("target"), F.col("rank"))
    ).alias("previous")
    delta = F.col("rank") - F.col("previous")
    base = 1 - damping
    with Graph(loss_edges.union(self_loops)) as graph:
        for _ in range(max_passes):
            ranks = state.rows
            for _ in range(_STEPS_PER_PASS):
                messages = graph.send(ranks.select("vertex", "rank")).groupBy(
                    F.col("target").alias("vertex")
                )
                ranks = messages.agg(
                    (base + damped_inflow).alias("rank"), previous_rank
                )
            metrics = state.advance(
                ranks,
                total=F.sum("rank"),
                drift=F.avg(delta),
                moved=F.max(F.abs(delta)),
            )
            if not metrics["total"] or metrics["moved"] <= base * tolerance / (
                2 + tolerance
            ):
                return _scores(
                    fencers.join(state.rows, "vertex"), metrics["total"] or 1.0
                )
            # Keeping the total rank constant removes the slowest-converging error component.
            base -= metrics["drift"]
    raise NotConvergedError(
        f"PageRank is not within {tolerance} after {max_passes} passes"
    )


def _scores(ranks: DataFrame, total_rank: float) -> DataFrame:
    losses = F.col("bouts") - F.col("wins")
    return ranks.select(
        "name",
        "wins",
        losses.alias("losses"),
        (F.col("rank") / total_rank).alias("score"),
    )
