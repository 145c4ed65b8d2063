"""Reconcile a published most-wins report against point-in-time bronze data or the legacy build."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.documents import recency
from pistelake.operators.joins import lookup_join
from pistelake.plans.reports.wins import most_wins, is_qualifying_competition
from pistelake.plans.silver import models
from pistelake.sources.inputs import SilverTables
from pistelake.sources.scratch import materialize


def most_wins_from_bronze(bronze: DataFrame) -> DataFrame:
    """Compute the most-wins report directly from bronze, parsing results only for qualifying competitions."""
    competitions = materialize(
        models.competitions(bronze).filter(is_qualifying_competition())
    )
    events = models.events(bronze)
    qualifying_docs = lookup_join(
        models.filter_identified_documents(bronze),
        competitions,
        ["comp_id"],
        "left_semi",
    )
    return most_wins(
        SilverTables(competitions, events, models.results(qualifying_docs, events))
    )


def most_wins_at(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the most-wins report from documents loaded at or before ``as_of``. Naive datetimes are treated as UTC."""
    as_of_utc = as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
    return most_wins_from_bronze(
        bronze.filter(
            F.col("loaded_at") <= F.lit(as_of_utc.isoformat()).cast("timestamp_ntz")
        )
    )


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the counts of two most-wins reports, with a ``verdict`` for each name and event type."""
    metric_cols = [
        f"{side}_{metric}" for side in ("old", "new") for metric in ("attended", "won")
    ]
    old, new = (
        report.select("name", "event", "tourns_attended", "tourns_won")
        for report in (old, new)
    )
    old, new = old.toDF("name", "event", *metric_cols[:2]), new.toDF(
        "name", "event", *metric_cols[2:]
    )
    combined = old.unionByName(new, allowMissingColumns=True)
    verdict = F.when(F.isnull("new_won"), "old_only").when(
        F.isnull("old_won"), "new_only"
    )
    verdict = verdict.when(
        F.array(*metric_cols[:2]) == F.array(*metric_cols[2:]), "same"
    ).otherwise("changed")
    comparison = combined.groupBy("name", "event").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    return comparison.withColumn("verdict", verdict)


def repeated_event_keys(results: DataFrame) -> DataFrame:
    """Return each duplicate ``event_key`` in a results table, with its count in ``rows``."""
    return (
        results.groupBy("event_key")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )


def build_competition_overview(bronze: DataFrame, silver: SilverTables) -> DataFrame:
    """Summarize each competition with its latest batch and its record counts in each table."""
    documents = models.filter_identified_documents(bronze).groupBy("comp_id")
    placing_count = F.sum(F.array_size("drawtournresults.place")).alias("placings")
    summaries = [
        documents.agg(
            F.max_by("batch_file", recency()).alias("batch_file"),
            F.count("*").alias("documents"),
        ),
        silver.events.groupBy("comp_id").agg(F.count("*").alias("events")),
        silver.results.groupBy("comp_id").agg(
            F.count("*").alias("results"), placing_count
        ),
    ]
    overview = silver.competitions.select(
        "comp_id", "comp_name", "start_date", "host", "category", "first_event"
    )
    for summary in summaries:
        overview = overview.join(summary, "comp_id", "left")
    return overview.fillna(0, ["documents", "events", "results", "placings"])
