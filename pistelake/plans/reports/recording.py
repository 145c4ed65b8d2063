"""Completeness reports on unrecorded results and the events and hosts they belong to.

An empty placings array means the results were not recorded. A null array means their status is unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.operators.groups import deduplicate_and_drop_conflicts, with_subtotals
from pistelake.operators.joins import lookup_join
from pistelake.plans.facts.bouts import FINAL_SIZE, tableau_bouts
from pistelake.sources.inputs import SilverTables


def unrecorded_results(
    silver: SilverTables, include_unknown: bool = False
) -> DataFrame:
    """Return the result rows with an empty placings array, plus those with a null one if ``include_unknown`` is set."""
    placing_count = (
        F.zeroifnull(_placing_count()) if include_unknown else _placing_count()
    )
    return (
        silver.results.filter(placing_count == 0)
        .select("event_key", "comp_id")
        .join(silver.competitions, "comp_id")
        .join(silver.events, "event_key")
        .select(
            "event_key",
            "comp_name",
            "comp_year",
            "start_date",
            "short_desc",
            "long_desc",
        )
    )


def recover_placings(results: DataFrame) -> DataFrame:
    """Infer placing ranges from elimination bouts for events without recorded results.

    For example, the winner of the final is first, and a loser in the round of 16 is between ninth and sixteenth.
    Names with conflicting placings within an event are dropped.
    """
    placing_counts = results.groupBy("event_key").agg(
        F.max(_placing_count()).alias("placings")
    )
    unrecorded = lookup_join(
        results,
        placing_counts.filter(F.col("placings") == 0),
        ["event_key"],
        "left_semi",
    )
    tableau_size = F.col("tab_size")
    loser_row = ["loser", (tableau_size / 2).cast("int") + 1, tableau_size]
    champion_row = [
        F.when(tableau_size == FINAL_SIZE, F.col("winner")),
        F.lit(1),
        F.lit(1),
    ]
    inferred_placings = (
        tableau_bouts(unrecorded)
        .filter(tableau_size >= FINAL_SIZE)
        .select(
            "event_key",
            F.stack(F.lit(2), *loser_row, *champion_row).alias(
                "name", "best_place", "worst_place"
            ),
        )
    )
    return deduplicate_and_drop_conflicts(
        inferred_placings.dropna(subset="name"), ["event_key", "name"]
    )


def compute_completeness(silver: SilverTables) -> DataFrame:
    """Count events with recorded results by host and year, with subtotals and a grand total."""
    result_status = silver.results.groupBy("event_key").agg(
        F.max(_placing_count()).alias("placings"),
        F.bool_or("detailedresults").alias("has_details"),
    )
    events = (
        silver.events.select("event_key", "comp_id")
        .join(result_status, "event_key", "left")
        .join(silver.competitions.select("comp_id", "host", "comp_year"), "comp_id")
    )
    count_aggs = {
        "events": F.count("*"),
        "recorded": F.count_if(F.col("placings") > 0),
        "unrecorded": F.count_if(F.col("placings") == 0),
        "unknown": F.count_if(F.col("placings").isNull()),
        "detailed": F.count_if("has_details"),
    }
    base_counts = events.groupBy("host", "comp_year").agg(
        *(expr.alias(name) for name, expr in count_aggs.items())
    )
    sum_aggs = (F.sum(name).alias(name) for name in count_aggs)
    totals = with_subtotals(
        base_counts, {"host": "host", "comp_year": "year"}, *sum_aggs
    )
    return totals.withColumn("recorded_share", F.col("recorded") / F.col("events"))


def _placing_count() -> Column:
    """Count placings using a single struct field, so nested schema pruning skips the other five."""
    return F.array_size("drawtournresults.place")
