"""Tests for physical plan properties that matter at scale but are not visible in results on small tables."""

import re

import pytest

from pistelake.catalog import discover_queries
from pistelake.plans.bronze import quality
from pistelake.plans.facts.entries import entries
from pistelake.plans.ingest.loader import get_first_responses
from pistelake.plans.reports.wins import most_wins
from pistelake.plans.silver import models
from pistelake.sources.inputs import read_archive, read_table
from pistelake.sources.ledger import get_ledger_ids
from pistelake.sources.scratch import ScratchSpace
from pistelake.sources.tables import StoredTable
from tests.support import get_executed_plan, spark_settings

pytestmark = pytest.mark.usefixtures("like_a_cluster", "unabridged_plans")

# Prefix of the plan expression that tokenises the events payload.
TOKENISER_PLAN_FRAGMENT = "regexp_extract_all(events#"


@pytest.fixture
def unabridged_plans(spark):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_read_schema_fields(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        (
            "gold_most_wins",
            {"uid", "club", "region", "country", "drawpouleround", "drawtableaux"},
        ),
        (
            "gold_unrecorded_results",
            {"uid", "name", "club", "drawpouleround", "drawtableaux"},
        ),
        ("rolling_form", {"drawpouleround", "drawtableaux", "drawpouleresults"}),
        ("batch_provenance", {"events", "availevents", "host"}),
        ("response_outcomes", {"body"}),
        ("retry_payoff", {"body"}),
    ],
)
def test_large_unused_fields_are_pruned(spark, awkward_dir, name, unread):
    fields = get_read_schema_fields(
        get_executed_plan(discover_queries()[name](spark, awkward_dir))
    )
    assert fields
    assert not fields & unread


@pytest.mark.parametrize(
    "step", [models.competitions, models.events, quality.unkeyed_listings]
)
def test_competitions_and_events_are_built_without_reading_events_payload(
    spark, awkward_dir, step
):
    assert "events" not in get_read_schema_fields(
        get_executed_plan(step(read_table(spark, awkward_dir, "results_bronze")))
    )


def test_preview_pushes_down_doc_id_filter(spark, awkward_dir):
    assert "PushedFilters: [In(doc_id" in get_executed_plan(
        discover_queries()["bronze_preview"](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name.startswith("flatten_")]
)
def test_flattening_does_not_shuffle(spark, awkward_dir, name):
    assert "Exchange" not in get_executed_plan(
        discover_queries()[name](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "events_repair_strict",
        "legacy_repair_damage",
        "event_listing_reconciliation",
        "placing_corrections",
    ],
)
def test_events_payload_is_tokenised_once(spark, awkward_dir, name):
    assert (
        get_executed_plan(discover_queries()[name](spark, awkward_dir)).count(
            TOKENISER_PLAN_FRAGMENT
        )
        == 1
    )


def test_quarantine_tokenises_events_payload_once(spark, awkward_dir):
    assert (
        get_executed_plan(
            quality.quarantine(read_table(spark, awkward_dir, "results_bronze"))
        ).count(TOKENISER_PLAN_FRAGMENT)
        == 1
    )


def test_partial_deduplication_runs_before_shuffle(spark, awkward_dir):
    bronze = read_table(spark, awkward_dir, "results_bronze")
    for df in (
        models.competitions(bronze),
        models.events(bronze),
        entries(read_archive(spark, awkward_dir)),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(df))


def test_sorting_clustered_results_adds_no_shuffle(spark, awkward_dir):
    bronze = read_table(spark, awkward_dir, "results_bronze")
    with ScratchSpace(spark) as scratch:
        results = models.build_clustered_results(
            quality.parse_bronze(bronze, scratch).documents, models.events(bronze)
        )
        plan = get_executed_plan(results.orderBy("event_key"))
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.index("from_json") < plan.index("Exchange rangepartitioning")
    assert TOKENISER_PLAN_FRAGMENT not in plan


def test_most_wins_prunes_competition_partitions(spark, awkward_dir, tmp_path):
    archive = read_archive(spark, awkward_dir)
    stored_competitions = StoredTable(
        spark, tmp_path, models.COMPETITIONS_LAYOUT
    ).replace(archive.competitions)
    plan = get_executed_plan(
        most_wins(archive._replace(competitions=stored_competitions))
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*comp_year#\d+ >= 2015[^\]]*category#\d+ = open",
        plan,
    )
    assert "Expand" not in plan


def count_shuffles_with_columns(df, *columns: str) -> int:
    """Count the Exchange nodes whose input includes any of ``columns``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput (.*)", plan)
    return sum(
        any(re.search(rf"\b{column}#", attributes) for column in columns)
        for attributes in exchange_inputs
    )


def test_result_entries_are_shuffled_twice(spark, awkward_dir):
    bronze = read_table(spark, awkward_dir, "results_bronze")
    with ScratchSpace(spark) as scratch:
        parsed = quality.parse_bronze(bronze, scratch).documents
        events = models.events(bronze)
        for results in (
            models.build_clustered_results(parsed, events),
            models.results(bronze, events),
        ):
            assert (
                count_shuffles_with_columns(results, "events", "entries", "entry") == 2
            )


def test_response_bodies_are_shuffled_once_before_landing(spark, awkward_dir):
    log, runs, ledger = (
        read_table(spark, awkward_dir, name)
        for name in ("fetch_log", "load_runs", "bad_records")
    )
    assert (
        count_shuffles_with_columns(
            get_first_responses(log, runs, get_ledger_ids(ledger)), "body"
        )
        == 1
    )
