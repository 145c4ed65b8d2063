"""Reports on bouts: head-to-head records and upset rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.functions.casts import to_integer
from pistelake.operators.groups import deduplicate_and_drop_conflicts
from pistelake.operators.joins import lookup_join
from pistelake.plans.facts.bouts import tableau_bouts
from pistelake.plans.facts.flatten import poule_standings
from pistelake.sources.inputs import SilverTables


def compute_head_to_head(dated_bouts: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of opponents. Touches count only if both scores are non-null."""
    a_won = F.col("winner") < F.col("loser")
    has_both_scores = (
        F.col("winner_touches").isNotNull() & F.col("loser_touches").isNotNull()
    )

    def sum_touches(is_winner: Column) -> Column:
        touches = F.when(is_winner, F.col("winner_touches")).otherwise(
            F.col("loser_touches")
        )
        return F.sum(F.when(has_both_scores, touches).otherwise(0))

    pair_keys = [
        F.least("winner", "loser").alias("name_a"),
        F.greatest("winner", "loser").alias("name_b"),
    ]
    return dated_bouts.groupBy(*pair_keys).agg(
        F.count("*").alias("bouts"),
        F.count_if(F.col("stage") == "tableau").alias("elimination_bouts"),
        F.count_if(a_won).alias("a_wins"),
        F.count_if(~a_won).alias("b_wins"),
        sum_touches(a_won).alias("a_touches"),
        sum_touches(~a_won).alias("b_touches"),
        F.min("start_date").alias("first_met"),
        F.max("start_date").alias("last_met"),
    )


def compute_upset_rates(silver: SilverTables) -> DataFrame:
    """Compute how often the lower seed after the poules wins an elimination bout, by event type and tableau size."""
    standings = poule_standings(silver.results).select(
        "event_key", "name", to_integer(F.col("rank_key")).alias("rank")
    )
    ranks = deduplicate_and_drop_conflicts(standings.dropna(), ["event_key", "name"])
    bouts = tableau_bouts(silver.results).join(
        silver.events.select("event_key", "short_desc"), "event_key"
    )
    for side in ("winner", "loser"):
        bouts = lookup_join(
            bouts,
            ranks.withColumnRenamed("rank", f"{side}_rank"),
            {"event_key": "event_key", side: "name"},
        )
    rank_diff = F.col("winner_rank").cast("bigint") - F.col("loser_rank")
    return (
        bouts.filter(rank_diff != 0)
        .groupBy("short_desc", "tab_size")
        .agg(
            F.count("*").alias("bouts"),
            F.count_if(rank_diff > 0).alias("upsets"),
            (F.count_if(rank_diff > 0) / F.count("*")).alias("upset_rate"),
            F.max(F.when(rank_diff > 0, rank_diff)).alias("biggest_upset"),
        )
    )
