"""End-to-end CLI tests, from request log ingestion to member queries. All responses are synthetic."""

import json
from datetime import datetime

import pyarrow.parquet
import pytest

from pistelake import cli, schemas
from pistelake.catalog import discover_queries
from pistelake.sources.lake import Lake
from tests.support import assert_same_rows, read_rows, write_rows


def answer(cmp_id: int, winner: str) -> dict:
    body = {
        "cmp": {"cmp_id": cmp_id, "comp_start": "2020-05-01", "category": "open"},
        "availEvents": [{"event_id": cmp_id, "event": 1, "short_desc": "WF"}],
        "events": {"1": {"drawTournResults": [{"place": 1, "name": winner}]}},
    }
    return make_request(cmp_id) | {"status_code": 200, "body": json.dumps(body)}


def make_request(cmp_id: int) -> dict:
    return {
        "request_id": cmp_id,
        "load_id": 1,
        "cmp_id": cmp_id,
        "attempt": 1,
        "requested_at": datetime(2026, 6, 1),
    }


@pytest.fixture
def run(spark):
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def log(tmp_path):
    requests = [
        answer(1, "Ada Nonell"),
        answer(2, "Ada Nonell"),
        make_request(3) | {"failure": "unexpected"},
    ]
    write_rows(tmp_path / "log/first.parquet", requests, schemas.FETCH_LOG)
    return tmp_path / "log"


def test_load_refresh_and_query(run, log, tmp_path):
    lakehouse_dir = tmp_path / "lakehouse"
    run("load", lakehouse_dir, 1, 5, "weekly", "--log", log)
    run("plan", lakehouse_dir, 2, 5, "--output", tmp_path / "plan.parquet")
    assert sorted(row["cmp_id"] for row in read_rows(tmp_path, "plan")) == [2, 4]

    run("refresh", lakehouse_dir)
    run(
        "sql",
        lakehouse_dir,
        "SELECT name, tourns_won FROM most_wins",
        "--output",
        tmp_path / "wins.parquet",
    )
    assert read_rows(tmp_path, "wins") == [{"name": "Ada Nonell", "tourns_won": 2}]

    run(
        "sql",
        lakehouse_dir,
        "SELECT count(*) AS n FROM results_bronze",
        "--output",
        tmp_path / "bronze.parquet",
    )
    assert read_rows(tmp_path, "bronze") == [{"n": 2}]

    run("compact", lakehouse_dir)
    for query_name, column in [
        ("top_winners_per_event", "tourns_won"),
        ("batch_provenance", "documents"),
    ]:
        run(
            "query",
            query_name,
            lakehouse_dir,
            "--output",
            tmp_path / f"{query_name}.parquet",
        )
        assert [row[column] for row in read_rows(tmp_path, query_name)] == [2]
    run("export", lakehouse_dir, tmp_path / "export")
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in tmp_path.glob("export/part-*")
        )
        == 2
    )


def test_convert_loads_batches_with_conflicting_schemas(run, spark, tmp_path):
    batches = {
        "old_load_1_2.parquet": {
            "cmp": {"cmp_id": 1, "venue": "Hall"},
            "firstevent": 4,
            "availEvents": [],
        },
        "old load+2 (50%).parquet": {
            "cmp": {"cmp_id": "02"},
            "firstevent": None,
            "availEvents": [{"event": 7}],
        },
        "old_load_3_4.parquet": {"cmp": None, "firstevent": "x", "availEvents": None},
    }
    (tmp_path / "old").mkdir()
    for name, document in batches.items():
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist([document]), tmp_path / "old" / name
        )
    for _ in range(2):
        run("convert", tmp_path, tmp_path / "old", "converted")

    bronze_df = Lake(spark, tmp_path / "bronze").read()
    assert_same_rows(
        bronze_df.select("batch_file", "cmp.cmp_id", "firstevent", "availevents.event"),
        zip(batches, ["1", "02", None], ["4", None, "x"], [[], ["7"], None]),
    )
    assert "Hall" in [
        row["cmp"]["venue"]
        for row in spark.read.parquet(*bronze_df.inputFiles()).collect()
        if row.cmp
    ]


def test_convert_and_import_reject_incompatible_schema(run, tmp_path):
    write_rows(
        tmp_path / "old/odd.parquet", [("Cup",)], schemas.record(cmp=schemas.TEXT)
    )
    with pytest.raises(ValueError, match="cmp.cmp_id"):
        run("convert", tmp_path, tmp_path / "old", "converted")
    assert not (tmp_path / "bronze").exists()
    with pytest.raises(ValueError, match="cmp.cmp_id"):
        run("import", tmp_path, tmp_path / "old", "--all")
    assert not list((tmp_path / "bronze").iterdir())


def test_train_saves_model(run, awkward_dir, tmp_path):
    run("train", awkward_dir, "athlete-returns", tmp_path / "returns")
    assert (tmp_path / "returns/model/metadata").is_dir()
    assert json.loads((tmp_path / "returns/quality.json").read_text())["rows"] > 0


def test_stream_then_update_with_history(run, log, awkward_dir, tmp_path, capsys):
    lakehouse_dir = tmp_path / "lakehouse"
    run("stream", lakehouse_dir, "landing", log)
    assert capsys.readouterr().out.count("bronze") == 2

    run("update", lakehouse_dir, lakehouse_dir / "bronze", "--history", awkward_dir)
    run(
        "sql",
        lakehouse_dir,
        "SELECT count(*) AS n FROM competitions_silver",
        "--output",
        tmp_path / "count.parquet",
    )
    assert read_rows(tmp_path, "count") == [
        {"n": len(read_rows(awkward_dir, "archive_competitions")) + 2}
    ]


def test_import_and_inspect(run, tmp_path, capsys):
    write_rows(
        tmp_path / "staging/initial_load_1_9.parquet",
        [{"firstevent": "7"}],
        schemas.BRONZE,
    )
    run("import", tmp_path, tmp_path / "staging")
    assert "initial_load_1_9.parquet" in capsys.readouterr().out
    run("inspect", tmp_path / "bronze", "--schema")
    assert json.loads(capsys.readouterr().out) == schemas.BRONZE.jsonValue()


def test_queries_are_listed_and_run_by_name(run, awkward_dir, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_queries()
    )
    run("query", "response_outcomes", awkward_dir, "--rows", 3)
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_refresh_fails_without_writing_when_bronze_path_is_missing(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("refresh", tmp_path, "--bronze", tmp_path / "mistyped")
    assert not list(tmp_path.iterdir())
