"""Test the on-disk output and failure recovery of the loader and import jobs. All responses are synthetic."""

import json
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError

from pistelake import schemas
from pistelake.plans.ingest.loader import Loader
from pistelake.plans.ingest.staging import import_batches
from pistelake.sources.journals import Journal
from pistelake.sources.lake import Lake
from pistelake.sources.ledger import Ledger
from tests.support import (
    Stop,
    assert_same_rows,
    read_data_files,
    create_df,
    stopped_at,
    write_rows,
)

BASE_TIMESTAMP = datetime(2026, 6, 1)


def answer(cmp_id: int, name: str = "Cup") -> dict:
    return {
        "cmp_id": cmp_id,
        "status_code": 200,
        "body": json.dumps(
            {"cmp": {"cmp_id": cmp_id, "name": name}, "events": {"1": None}}
        ),
    }


def failure(cmp_id: int) -> dict:
    return {"cmp_id": cmp_id, "failure": "unexpected"}


def make_fetch_log(spark, requests_by_run: dict[int, list[dict]]):
    requests = [
        request | {"load_id": load_id}
        for load_id, requests in requests_by_run.items()
        for request in requests
    ]
    rows = [
        row
        | {
            "request_id": n,
            "attempt": 1,
            "requested_at": BASE_TIMESTAMP + timedelta(minutes=n),
        }
        for n, row in enumerate(requests)
    ]
    return create_df(spark, rows, schemas.FETCH_LOG)


def read_landed_records(loader: Loader):
    return loader.lake.read().select("batch_file", "cmp.cmp_id", "cmp.name")


def test_load_range_writes_single_snappy_batch(spark, tmp_path):
    (tmp_path / "bad_ids").write_text("2\n# note\n")
    loader = Loader.in_folder(spark, tmp_path)
    fetch_log_df = make_fetch_log(
        spark,
        {
            1: [
                answer(1),
                answer(1, "Again"),
                answer(2),
                failure(3),
                answer(4) | {"body": "<html>"},
                answer(9),
            ]
        },
    )
    summary_df = loader.load_range(fetch_log_df, 1, 6, "weekly")

    assert_same_rows(
        summary_df.select("total", "successful", "unsuccessful", "unaccounted"),
        [(4, 2, 2, 1)],
    )
    assert_same_rows(
        read_landed_records(loader), [("weekly_load_1_6.parquet", "1", "Cup")]
    )
    assert loader.lake.read().first().events == '{"1":None}'
    assert list(
        tmp_path.glob("bronze/*/batch=weekly_load_1_6.parquet/*.snappy.parquet")
    )
    assert_same_rows(loader.unreadable.read().select("cmp_id", "body"), [(4, "<html>")])
    assert_same_rows(loader.ledger.lines(), [("2",), ("# note",), ("3",)])
    assert (tmp_path / "bad_ids").read_text() == "2\n# note\n"


def test_later_run_replaces_entire_batch_and_archives_previous_version(spark, tmp_path):
    loader = Loader.in_folder(spark, tmp_path)
    first_run = {1: [answer(1), answer(2)]}
    loader.load_range(make_fetch_log(spark, first_run), 1, 3, "weekly")
    loader.load_range(
        make_fetch_log(spark, first_run | {2: [answer(2, "Corrected")]}), 1, 3, "weekly"
    )
    loader.load_range(make_fetch_log(spark, first_run), 1, 3, "weekly")
    assert_same_rows(
        read_landed_records(loader), [("weekly_load_1_3.parquet", "2", "Corrected")]
    )
    assert (
        len(list(tmp_path.glob("bronze/_superseded/**/batch=weekly_load_1_3.parquet")))
        == 1
    )


def test_run_with_no_valid_records_permanently_supersedes_earlier_runs(spark, tmp_path):
    loader = Loader.in_folder(spark, tmp_path)
    first_run = {1: [answer(1)]}
    for runs, expected_count in [
        (first_run, 1),
        (first_run | {2: [answer(1) | {"body": "<html>"}]}, 0),
        (first_run, 0),
    ]:
        loader.load_range(make_fetch_log(spark, runs), 1, 3, "weekly")
        assert read_landed_records(loader).count() == expected_count


@pytest.mark.parametrize(
    ("unwritten", "landed_before"), [("unreadable_answers", 0), ("landed_runs", 2)]
)
def test_rerun_after_interruption_is_idempotent(
    spark, tmp_path, unwritten, landed_before
):
    loader = Loader.in_folder(spark, tmp_path)
    runs_df = create_df(
        spark,
        [
            (1, "a", 1, 5, BASE_TIMESTAMP),
            (2, "b", 1, 5, BASE_TIMESTAMP + timedelta(days=1)),
        ],
        schemas.LOAD_RUNS,
    )
    fetch_log_df = make_fetch_log(
        spark, {1: [answer(1), failure(2)], 2: [answer(2), failure(3)]}
    )
    with stopped_at(
        Journal, "append", lambda journal, _: str(journal.root).endswith(unwritten)
    ), pytest.raises(Stop):
        loader.load_runs(runs_df, fetch_log_df)
    assert read_landed_records(loader).count() == landed_before

    for _ in range(2):
        summaries_df = loader.load_runs(runs_df, fetch_log_df)
        assert_same_rows(
            summaries_df.select("load_id", "successful", "new_bad"),
            [(1, 1, 1), (2, 1, 1)],
        )
        assert_same_rows(
            read_landed_records(loader),
            [("a_load_1_5.parquet", "1", "Cup"), ("b_load_1_5.parquet", "2", "Cup")],
        )
        assert_same_rows(loader.ledger.lines(), [("2",), ("3",)])
    assert loader.lake.read().select("loaded_at").distinct().count() == 1


def test_write_failure_aborts_load(spark, tmp_path):
    loader = Loader.in_folder(spark, tmp_path)
    with pytest.raises(Py4JJavaError, match="Mkdirs failed"):
        loader.load_range(
            make_fetch_log(spark, {1: [answer(1), failure(2)]}),
            1,
            3,
            "too long for a file name " * 20,
        )
    assert read_landed_records(loader).isEmpty()
    assert loader.ledger.ids().isEmpty()


def test_ledger_is_append_only_and_deduplicates_ids(spark, tmp_path):
    ledger = Ledger(spark, tmp_path / "bad_ids")
    assert ledger.ids().isEmpty()
    ledger.append(create_df(spark, [(1,), (1,), (2,)], "cmp_id bigint"))
    files_before = read_data_files(tmp_path)
    for _ in range(2):
        ledger.append(create_df(spark, [(2,), (3,)], "cmp_id bigint"))
    assert_same_rows(ledger.lines(), [("1",), ("2",), ("3",)])
    assert files_before.items() <= read_data_files(tmp_path).items()


def test_import_copies_files_unchanged_in_numeric_order_and_resumes(spark, tmp_path):
    schemas_by_path = {
        "initial_load_100_110.parquet": schemas.record(cmp_id=schemas.ID),
        "initial_load_20_30 (a+b).parquet/part-0.parquet": schemas.record(
            cmp_id=schemas.TEXT
        ),
        "initial_load_20_30 (a+b).parquet/part-1.parquet": schemas.record(
            cmp_id=schemas.TEXT
        ),
        "initial_load_3_9.parquet": schemas.record(notice=schemas.TEXT),
        "initial_fix_load_1_2.parquet": schemas.BRONZE,
        "weekly_load_1_2.parquet": schemas.BRONZE,
    }
    for path, schema in schemas_by_path.items():
        write_rows(tmp_path / "staging" / path, [{}], schema)
    staging = Lake(spark, tmp_path / "staging")
    lake = Lake(spark, tmp_path / "lake")
    with stopped_at(
        Journal, "add_batch", lambda *args: "finished" in args[-1].columns
    ), pytest.raises(Stop):
        import_batches(staging, lake)
    assert (lake.files().count(), lake.read().count()) == (4, 0)

    for _ in range(2):
        report = import_batches(staging, lake)
        assert_same_rows(
            report.imported.select("range_start", "import_order"),
            [(3, 1), (20, 2), (100, 3)],
        )
        assert_same_rows(report.unnumbered, [("initial_fix_load_1_2.parquet",)])
        batch_names = [
            row.batch_file
            for row in lake.read().orderBy("loaded_at", "doc_id").collect()
        ]
        assert batch_names == [
            path.partition("/")[0] for path in reversed(list(schemas_by_path)[:4])
        ]
        source_files = read_data_files(tmp_path / "staging")
        assert read_data_files(tmp_path / "lake") == {
            path: source_files[path] for path in list(schemas_by_path)[:4]
        }
