"""Tests that every streaming job converges to the batch result, regardless of arrival order or interruptions."""

import random
from datetime import datetime
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from pistelake import schemas
from pistelake.sources.files import Location
from pistelake.sources.inputs import TABLE_SCHEMAS, read_table
from pistelake.sources.ledger import get_ledger_ids
from pistelake.streaming import queries
from pistelake.streaming.jobs import read_parquet_stream
from pistelake.streaming.landing import ResponseIngestion
from pistelake.streaming.leaderboard import WinsLeaderboard
from pistelake.streaming.monitoring import FetchHealth, LoadProgress, ThrottleEpisodes
from pistelake.streaming.silver import CompetitionsUpsert, UnrecordedEventsMonitor
from tests import brute_force
from tests.support import (
    Stop,
    assert_same_rows,
    collect_dicts,
    create_df,
    read_rows,
    run_sql,
    stopped_at,
    write_rows,
)


def make_sql_runner(name):
    return lambda tables: [
        tuple(row.values()) for row in run_sql(tables, name).to_pylist()
    ]


def most_wins(tables):
    return brute_force.most_wins(
        *brute_force.silver(read_rows(tables, "results_bronze"))
    )


def watch_list(tables):
    return brute_force.watch_list(read_rows(tables, "results_bronze"))


STREAMS = {
    ResponseIngestion: ("fetch_log", make_sql_runner("stream_responses_to_bronze")),
    FetchHealth: ("fetch_log", make_sql_runner("stream_fetch_health")),
    ThrottleEpisodes: ("fetch_log", make_sql_runner("stream_throttle_episodes")),
    LoadProgress: ("fetch_log", make_sql_runner("stream_load_progress")),
    CompetitionsUpsert: (
        "results_bronze",
        make_sql_runner("stream_competitions_upsert"),
    ),
    UnrecordedEventsMonitor: ("results_bronze", watch_list),
    WinsLeaderboard: ("results_bronze", most_wins),
}


def run_until_interrupted(job, stream, max_publishes: int):
    """Inject a failure after the job publishes `max_publishes` tables or batches, or just before commit at the latest."""
    original_apply, move_counter = job.apply, count()

    def apply_then_fail(*args):
        original_apply(*args)
        raise Stop

    with (
        patch.object(job, "apply", apply_then_fail),
        stopped_at(Location, "move_to", lambda *_: next(move_counter) >= max_publishes),
        pytest.raises(StreamingQueryException, match="Stop"),
    ):
        job.catch_up(stream)


@pytest.mark.parametrize("job_class", STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, awkward_dir, tmp_path, job_class
):
    source, compute_expected = STREAMS[job_class]
    static_inputs = {
        ResponseIngestion: [
            get_ledger_ids(read_table(spark, awkward_dir, "bad_records"))
        ],
        LoadProgress: [read_table(spark, awkward_dir, "load_runs")],
    }
    job = job_class(spark, tmp_path / "state", *static_inputs.get(job_class, []))
    rows = read_rows(awkward_dir, source)
    random.Random(3).shuffle(rows)

    for batch_id, max_publishes in enumerate([1, 3, 99]):
        write_rows(
            tmp_path / f"arrivals/{batch_id}.parquet",
            rows[batch_id::3],
            TABLE_SCHEMAS[source],
        )
        stream = read_parquet_stream(
            spark, tmp_path / "arrivals", TABLE_SCHEMAS[source]
        )
        run_until_interrupted(job, stream, max_publishes)
        result = job.catch_up(stream)
        # Corrupt the processed file to verify that it is never read again.
        (tmp_path / f"arrivals/{batch_id}.parquet").write_bytes(b"no longer Parquet")
    assert_same_rows(result, compute_expected(awkward_dir))


def test_leaderboard_on_sample_tables(spark, data_dir):
    assert_same_rows(
        queries.stream_wins_leaderboard(spark, data_dir), most_wins(data_dir)
    )


def test_watch_list_on_sample_tables(spark, data_dir):
    assert_same_rows(
        queries.stream_unrecorded_watch(spark, data_dir), watch_list(data_dir)
    )


def test_document_without_comp_id_is_quarantined_with_all_fields(
    spark, awkward_dir, tmp_path
):
    job = CompetitionsUpsert(spark, tmp_path)
    job.catch_up(
        read_parquet_stream(
            spark, f"{awkward_dir}/results_bronze.parquet", schemas.BRONZE
        )
    )
    null_key_rows = [
        row
        for row in read_rows(awkward_dir, "results_bronze")
        if brute_force.comp_id(row) is None
    ]
    assert any(row["events"] and row["availevents"] for row in null_key_rows)
    assert_same_rows(collect_dicts(job.quarantine.read().drop("reason")), null_key_rows)


def test_micro_batch_does_not_read_state_for_unrelated_keys(spark, tmp_path):
    job = CompetitionsUpsert(spark, tmp_path / "state")
    for batch_id, comp_id in enumerate([1, 1_000_000, 1_000_000]):
        document = {
            "doc_id": batch_id,
            "loaded_at": datetime(2026, 1, 1),
            "cmp": {"cmp_id": str(comp_id)},
        }
        write_rows(
            tmp_path / f"arrivals/{batch_id}.parquet", [document], schemas.BRONZE
        )
        job.catch_up(read_parquet_stream(spark, tmp_path / "arrivals", schemas.BRONZE))
        if comp_id == 1:
            # Corrupt the existing state so that any later read of it fails.
            next(tmp_path.glob("state/competitions/**/part-*")).write_bytes(
                b"no longer Parquet"
            )
    state_df = job.competitions.matching(
        create_df(spark, [(1_000_000,)], "comp_id long"), ["comp_id"]
    )
    assert_same_rows(state_df.select("doc_id", "deliveries"), [(2, 2)])


def test_late_request_merges_adjacent_episodes_and_preserves_earlier_ones(
    spark, tmp_path
):
    def make_throttled_request(second):
        timestamp = datetime(2026, 6, 1, 0, second // 60, second % 60)
        return {
            "request_id": second,
            "load_id": 1,
            "cmp_id": second % 20,
            "requested_at": timestamp,
            "status_code": 429,
        }

    # Per batch: request times in seconds, and the expected request count of each episode afterwards.
    batches = [
        ([0, 100, 120, 200], [1, 1, 1, 1]),
        ([110, 120], [1, 3, 1]),
        ([110], [1, 3, 1]),
        ([210], [1, 3, 2]),
    ]
    job = ThrottleEpisodes(spark, tmp_path / "state")
    for batch_id, (seconds, expected_counts) in enumerate(batches):
        write_rows(
            tmp_path / f"arrivals/{batch_id}.parquet",
            map(make_throttled_request, seconds),
            schemas.FETCH_LOG,
        )
        episodes = job.catch_up(
            read_parquet_stream(spark, tmp_path / "arrivals", schemas.FETCH_LOG)
        )
        assert [
            episode.requests for episode in sorted(episodes.collect())
        ] == expected_counts


def test_leaderboard_retracts_superseded_wins(spark, tmp_path):
    def make_document(day, comp_id, winner):
        return {
            "doc_id": day,
            "loaded_at": datetime(2026, 1, day),
            "cmp": {"cmp_id": comp_id, "comp_start": "2020-01-01", "category": "open"},
            "availevents": [{"event_id": "9", "event": "1", "short_desc": "ME"}],
            "events": (
                repr({"1": {"drawTournResults": [{"place": 1, "name": winner}]}})
                if winner
                else "{'1': {"
            ),
        }

    # Synthetic batches: a win, a late stale version, the event moving to another competition, a truncated correction.
    batches = [
        (make_document(2, "1", "Ada"), ["Ada"]),
        (make_document(1, "1", "Bo"), ["Ada"]),
        (make_document(3, "2", "Cy"), ["Cy"]),
        (make_document(4, "2", None), []),
    ]
    job = WinsLeaderboard(spark, tmp_path / "state")
    for batch_id, (document, expected_winners) in enumerate(batches):
        write_rows(
            tmp_path / f"arrivals/{batch_id}.parquet", [document], schemas.BRONZE
        )
        report = job.catch_up(
            read_parquet_stream(spark, tmp_path / "arrivals", schemas.BRONZE)
        )
        assert [row.name for row in report.collect()] == expected_winners
