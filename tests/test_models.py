"""Tests for model accuracy on held-out data and for target leakage."""

import json
import statistics
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pistelake.operators.graphs import NotConvergedError
from pistelake.plans.facts.entries import entries
from pistelake.plans.models.athlete_returns import predict_returns
from pistelake.plans.models.bout_outcomes import predict_bouts
from pistelake.plans.models.field_sizes import forecast_sizes
from pistelake.plans.models.segments import segment_athletes
from pistelake.plans.models.uid_linkage import compute_candidate_votes, link_entrants
from pistelake.sources.inputs import SilverTables, read_archive
from pistelake.sources.scratch import materialize
from tests.support import assert_same_rows, create_df, read_rows, run_sql


@pytest.fixture
def archive(spark, data_dir):
    return read_archive(spark, data_dir)


def auc(labels, probabilities) -> float:
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    margins = probabilities[labels][:, None] - probabilities[~labels][None, :]
    return (np.sign(margins).mean() + 1) / 2


def transform_placings(archive, condition, transform):
    """Return the archive with ``transform`` applied to the placings of competitions matching ``condition``."""
    results = archive.results.join(
        archive.competitions.select("comp_id", "start_date"), "comp_id", "left"
    )
    placings = F.col("drawtournresults")
    updated = results.withColumn(
        "drawtournresults", F.when(condition, transform(placings)).otherwise(placings)
    )
    return archive._replace(results=materialize(updated.drop("start_date")))


def assert_same_predictions(left, right):
    left, right = sorted(left), sorted(right)
    assert left and [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], abs=1e-4
    )


def test_athlete_returns(archive, data_dir, tmp_path):
    rows = predict_returns(entries(archive), tmp_path / "model").predictions.collect()
    entry_counts = Counter(
        (entry["uid"], entry["season"])
        for entry in run_sql(data_dir, "entry_facts").to_pylist()
    )
    latest_season = max(season for _, season in entry_counts)
    expected = [
        (
            uid,
            season,
            count,
            (uid, season + 1) in entry_counts if season < latest_season else None,
        )
        for (uid, season), count in entry_counts.items()
        if season >= 2020
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert auc(*zip(*(row[-2:] for row in rows if row.returned is not None))) > 0.65

    backtest_predictions = predict_returns(
        entries(archive).where("season <= 2021"), tmp_path / "earlier"
    ).predictions
    expected_predictions = [
        (*row[:3], row.probability) for row in rows if row.season <= 2021
    ]
    assert_same_predictions(
        backtest_predictions.drop("returned").collect(), expected_predictions
    )


def test_field_sizes(archive, data_dir, tmp_path):
    start_dates = {
        row["comp_id"]: row["start_date"]
        for row in read_rows(data_dir, "archive_competitions")
    }
    sizes = dict(
        sorted(
            (row["event_key"], len(row["drawtournresults"] or []))
            for row in read_rows(data_dir, "archive_results")
        )
    )
    events = [
        (
            event["event_key"],
            start_dates[event["comp_id"]],
            sizes.get(event["event_key"]) or None,
        )
        for event in read_rows(data_dir, "archive_events")
        if start_dates.get(event["comp_id"])
    ]
    rows = forecast_sizes(archive, tmp_path / "model").predictions.collect()
    assert_same_rows(
        [row[:-1] for row in rows], [event for event in events if event[1].year >= 2020]
    )
    assert all(row.predicted_size > 0 for row in rows)

    median_size = statistics.median(
        size for _, start, size in events if size and start.year < 2020
    )
    labelled_rows = [row for row in rows if row.actual_size]
    total_error = sum(
        abs(row.actual_size - row.predicted_size) for row in labelled_rows
    )
    assert total_error < 0.85 * sum(
        abs(row.actual_size - median_size) for row in labelled_rows
    )

    cutoff = statistics.median_low(row.start_date for row in rows)
    perturbed = transform_placings(
        archive, F.col("start_date") >= cutoff, lambda placings: F.slice(placings, 1, 2)
    )
    repartitioned = perturbed._replace(events=perturbed.events.repartition(3))
    actual = forecast_sizes(repartitioned, tmp_path / "tampered").predictions.where(
        F.col("start_date") <= cutoff
    )
    expected = [
        (row.event_key, row.predicted_size) for row in rows if row.start_date <= cutoff
    ]
    assert_same_predictions(
        actual.select("event_key", "predicted_size").collect(), expected
    )


def test_uid_linkage(archive, data_dir, tmp_path):
    named_placings = [
        placing
        for placing in run_sql(data_dir, "placings").to_pylist()
        if placing["name"]
    ]
    known_uids = {
        placing["uid"]
        for placing in named_placings
        if placing["is_registered"] and placing["comp_id"] % 10
    }
    entrants_to_link = {
        (
            placing["event_key"],
            placing["name"],
            placing["uid"] if placing["is_registered"] else None,
        )
        for placing in named_placings
        if not (placing["is_registered"] and placing["comp_id"] % 10)
    }
    predictions, metrics = link_entrants(archive, tmp_path / "model")
    rows = predictions.collect()
    assert_same_rows([row[:3] for row in rows], entrants_to_link)
    for row in rows:
        is_unmatched = (row.suggested_uid, row.confidence) == (None, None)
        assert is_unmatched or (
            row.suggested_uid in known_uids and 0 < row.confidence < 1
        )
    accuracy = statistics.mean(
        row.suggested_uid == row.hidden_uid
        for row in rows
        if row.hidden_uid in known_uids
    )
    assert accuracy == pytest.approx(metrics["accuracy"])
    assert accuracy > 0.95

    def overwrite_uids(placings):
        return F.transform(
            placings, lambda placing: placing.withField("uid", F.lit("1"))
        )

    perturbed = link_entrants(
        transform_placings(archive, F.col("comp_id") % 10 == 0, overwrite_uids),
        tmp_path / "tampered",
    )
    assert_same_predictions(
        *(
            df.drop("hidden_uid").dropna().distinct().collect()
            for df in (predictions, perturbed.predictions)
        )
    )


def test_segments(archive, data_dir, tmp_path):
    athletes = segment_athletes(entries(archive), tmp_path).toPandas()
    facts = run_sql(data_dir, "entry_facts").to_pandas()
    facts = facts.assign(
        podium=facts.place_num <= 3, is_open=facts.comp_category == "open"
    )
    expected = facts.groupby("uid").agg(
        {"event_key": "count", "season": "nunique", "podium": "mean", "is_open": "mean"}
    )
    assert_same_rows(
        athletes.drop(columns="segment").itertuples(index=False), expected.itertuples()
    )

    features = np.column_stack(
        [
            np.log(athletes.entries),
            np.log(athletes.seasons),
            athletes.podium_share,
            athletes.open_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(athletes.segment) == set(range(5))
    centroids = np.array(
        [features[athletes.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == athletes.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(features)), athletes.segment].sum()
        <= (features**2).sum() / 2
    )
    assert np.allclose(
        PipelineModel.load(str(tmp_path / "model")).stages[-1].clusterCenters(),
        centroids,
        atol=0.05,
    )


def test_name_match_remains_candidate_without_top_vote_on_any_feature(spark):
    columns = "uid string, letters string, event_key string, name string, club string, region string, short_desc string"
    rows = [{"uid": uid, "letters": "ada"} for uid in "1112"]
    history = create_df(spark, rows, f"{columns}, season int, start_date date")
    name_variants = create_df(
        spark, [("ada", "ada", 1.0)], "letters string, written_as string, weight double"
    )
    votes = compute_candidate_votes(
        history.limit(1).drop("uid"), history, name_variants, min_vote=0.02
    )
    assert_same_rows(votes.select("uid", "name_vote"), [("1", 0.75), ("2", 0.25)])


def test_career_dates_alone_disambiguate_athletes_with_same_name(spark, tmp_path):
    # Sixty synthetic athletes share a name, club and season, and each competes on a different date.
    comp_dates = [(n, date(2020, 1, 1) + timedelta(5 * (n // 10))) for n in range(600)]
    results = [
        (str(n), n, [("1", str(n // 10 + 1), "Ada", "North", "Blades")])
        for n in range(600)
    ]
    placing_type = (
        "struct<place: string, uid: string, name: string, region: string, club: string>"
    )
    silver = SilverTables(
        create_df(spark, comp_dates, "comp_id long, start_date date"),
        create_df(
            spark,
            [(str(n), "WF") for n in range(600)],
            "event_key string, short_desc string",
        ),
        create_df(
            spark,
            results,
            f"event_key string, comp_id long, drawtournresults array<{placing_type}>",
        ),
    )
    assert link_entrants(silver, tmp_path).quality == {"rows": 60, "accuracy": 1.0}


def test_segmentation_raises_when_not_converged(archive, tmp_path):
    with pytest.raises(NotConvergedError):
        segment_athletes(entries(archive), tmp_path, max_passes=1)
