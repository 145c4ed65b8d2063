"""Track the fetch status of each id: run worklists, request outcomes and the retry backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.triage import Outcome, outcome_name, request_outcome
from pistelake.operators import ranges
from pistelake.operators.joins import lookup_join


def build_worklist(runs: DataFrame, bad_ids: DataFrame) -> DataFrame:
    """Return the ids each run must request: its range, excluding known bad ids."""
    ids = ranges.explode_ranges(runs.select("load_id", "id_lo", "id_hi"), "cmp_id")
    return lookup_join(ids, bad_ids, ["cmp_id"], "left_anti")


def get_fetch_outcomes(log: DataFrame) -> DataFrame:
    """Return one outcome per run and requested id. The log may contain duplicate or out-of-order rows."""
    requests = log.select(
        "request_id",
        "load_id",
        "cmp_id",
        "attempt",
        "requested_at",
        "status_code",
        request_outcome().alias("outcome"),
    ).distinct()
    return requests.groupBy("load_id", "cmp_id").agg(
        outcome_name(F.min("outcome")).alias("outcome"),
        F.count("*").alias("requests"),
        F.max("attempt").alias("last_attempt"),
        F.max_by("status_code", F.struct("requested_at", "request_id")).alias(
            "last_status"
        ),
    )


def get_failed_ids(log: DataFrame) -> DataFrame:
    """Return ids for the ledger: those that failed unexpectedly in a run and never succeeded in that run."""
    return (
        _aggregate_outcomes(log)
        .filter(F.col("outcome") == Outcome.BAD)
        .select("cmp_id")
    )


def filter_to_run_ranges(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Join requests to their runs and keep those whose id is within the run's range."""
    return lookup_join(requests, runs, ["load_id"]).filter(ranges.contains_id("cmp_id"))


def build_backlog(runs: DataFrame, log: DataFrame, bad_ids: DataFrame) -> DataFrame:
    """Return ids that a run should have fetched but that have no terminal outcome in any run."""
    request_stats = log.groupBy("cmp_id").agg(
        F.min(request_outcome()).alias("outcome"),
        F.count_distinct("request_id").alias("requests"),
        F.max("requested_at").alias("last_requested_at"),
    )
    expected_ids = ranges.explode_ranges(
        ranges.compute_coverage(runs, "runs"), "cmp_id"
    ).join(bad_ids, "cmp_id", "left_anti")
    state = (
        F.when(F.col("outcome").isNull(), "never_asked")
        .when(F.col("outcome") == Outcome.EXHAUSTED, "exhausted")
        .when(F.col("outcome") == Outcome.RETRY, "interrupted")
    )
    return (
        expected_ids.join(request_stats, "cmp_id", "left")
        .select(
            "cmp_id",
            "runs",
            F.zeroifnull("requests").alias("requests"),
            "last_requested_at",
            state.alias("state"),
        )
        .filter(F.col("state").isNotNull())
    )


def summarize_runs(runs: DataFrame, log: DataFrame, bad_ids: DataFrame) -> DataFrame:
    """Count the successful, unsuccessful and unaccounted ids in each run's range."""
    runs = runs.select("load_id", "id_lo", "id_hi")
    outcomes = lookup_join(
        filter_to_run_ranges(_aggregate_outcomes(log), runs),
        bad_ids,
        ["cmp_id"],
        "left_anti",
    )
    counts = outcomes.groupBy("load_id").agg(
        F.count_if(F.col("outcome") == Outcome.VALID).alias("successful"),
        F.count_if(F.col("outcome") == Outcome.BAD).alias("new_bad"),
    )
    unsuccessful = F.col("known_bad") + F.col("new_bad")
    total = F.col("successful") + unsuccessful
    return (
        ranges.with_count_in_range(runs, bad_ids, "known_bad")
        .join(counts, "load_id", "left")
        .fillna(0, ["successful", "new_bad"])
        .select(
            "load_id",
            ranges.width().alias("range_ids"),
            "known_bad",
            "successful",
            "new_bad",
            unsuccessful.alias("unsuccessful"),
            total.alias("total"),
            (ranges.width() - total).alias("unaccounted"),
        )
    )


def _aggregate_outcomes(log: DataFrame) -> DataFrame:
    return log.groupBy("load_id", "cmp_id").agg(
        F.min(request_outcome()).alias("outcome")
    )
