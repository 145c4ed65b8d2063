import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet
import pytest

from pistelake import schemas
from pistelake.plans.lakehouse import audits, queries
from pistelake.plans.lakehouse.builds import Lakehouse, import_and_refresh
from pistelake.sources.inputs import read_archive, read_table, table_path
from pistelake.sources.lake import Lake
from pistelake.sources.tables import StoredTable
from tests import brute_force
from tests.support import (
    Stop,
    assert_same_rows,
    read_data_files,
    collect_dicts,
    read_rows,
    run_sql,
    stopped_at,
    write_rows,
)


def read_merged_history(data_dir):
    competitions, events, results = brute_force.silver(
        read_rows(data_dir, "results_bronze")
    )
    return (
        {row["comp_id"]: row for row in read_rows(data_dir, "archive_competitions")}
        | competitions,
        {row["event_key"]: row for row in read_rows(data_dir, "archive_events")}
        | events,
        brute_force.merge_results(read_rows(data_dir, "archive_results"), results),
    )


def interrupt_before(method_name: str, table_name: str):
    return stopped_at(
        StoredTable,
        method_name,
        lambda table, *_: str(table.root).endswith(f"/{table_name}"),
    )


def read_version_pointers(tables_dir) -> dict[str, str]:
    return {
        pointer.parent.name: pointer.read_text()
        for pointer in tables_dir.glob("*/current.json")
    }


def test_full_refresh(spark, tables):
    report = queries.lakehouse_full_refresh(spark, tables).collect()
    assert_same_rows(
        report,
        brute_force.most_wins(*brute_force.silver(read_rows(tables, "results_bronze"))),
    )
    assert report and report == sorted(report, key=lambda row: -row.tourns_won)


def test_incremental_update(spark, data_dir):
    assert_same_rows(
        queries.lakehouse_incremental_update(spark, data_dir),
        brute_force.most_wins(*read_merged_history(data_dir)),
    )


def test_responses_propagate_to_unrecorded_report(spark, tables):
    pending_keys = {
        (row["load_id"], row["requested_id"])
        for row in run_sql(tables, "ingest_id_ranges").to_pylist()
    }
    documents = read_rows(tables, "results_bronze")
    for request in sorted(
        read_rows(tables, "fetch_log"), key=lambda request: request["request_id"]
    ):
        if (
            request["status_code"] == 200
            and (key := (request["load_id"], request["cmp_id"])) in pending_keys
        ):
            pending_keys.remove(key)
            body = {
                name.lower(): value
                for name, value in brute_force.parse_json_object(
                    request["body"]
                ).items()
            }
            lineage = {
                "doc_id": request["request_id"],
                "loaded_at": datetime.max,
                "events": repr(body.get("events")),
            }
            documents.append(brute_force.typed(body, schemas.BRONZE) | lineage)
    expected = brute_force.unrecorded(*brute_force.silver(documents))
    assert expected
    assert_same_rows(queries.responses_to_unrecorded_report(spark, tables), expected)


def test_refresh_resumes_after_interruption_and_restarts_on_new_batch(
    spark, awkward_dir, tmp_path
):
    documents = read_rows(awkward_dir, "results_bronze")
    write_rows(tmp_path / "lake/first.parquet", documents[:40], schemas.BRONZE)
    tables_dir = tmp_path / "tables"
    lake = Lake(spark, tmp_path / "lake")
    lakehouse = Lakehouse(spark, tables_dir)
    with interrupt_before("_publish", "results"), pytest.raises(Stop):
        lakehouse.refresh(lake)
    published_versions = read_version_pointers(tables_dir)
    assert set(published_versions) == {"competitions", "events", "quarantine"}

    lakehouse.refresh(lake)
    files_after_resume = read_data_files(tables_dir)
    lakehouse.refresh(lake)
    assert read_data_files(tables_dir) == files_after_resume
    assert published_versions.items() < read_version_pointers(tables_dir).items()
    assert any("/comp_year=2016/category=open/" in path for path in files_after_resume)
    assert any("/short_desc=ME/category=senior/" in path for path in files_after_resume)

    write_rows(tmp_path / "lake/second.parquet", documents[40:], schemas.BRONZE)
    lakehouse.refresh(lake)
    assert_same_rows(
        lakehouse.unrecorded_results.read(),
        brute_force.unrecorded(*brute_force.silver(documents)),
    )
    assert_same_rows(
        lakehouse.quarantine.read().select(
            "doc_id", "reason", "occurrences", "batch_file"
        ),
        brute_force.faults(documents),
    )


def test_interrupted_update_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    lake = Lake(spark, table_path(awkward_dir, "results_bronze"))
    lakehouse = Lakehouse(spark, tmp_path)
    lakehouse.adopt(read_archive(spark, awkward_dir))
    with interrupt_before("_stage", "results"), pytest.raises(Stop):
        lakehouse.update(lake)
    assert_same_rows(
        collect_dicts(lakehouse.results.read()),
        read_rows(awkward_dir, "archive_results"),
    )

    lakehouse.adopt(read_archive(spark, awkward_dir))
    lakehouse.update(lake)
    files_after_resume = read_data_files(tmp_path)
    lakehouse.update(lake)
    assert read_data_files(tmp_path) == files_after_resume

    history = read_merged_history(awkward_dir)
    assert_same_rows(collect_dicts(lakehouse.results.read()), history[2])
    assert_same_rows(lakehouse.most_wins.read(), brute_force.most_wins(*history))
    assert_same_rows(
        lakehouse.unrecorded_results.read(), brute_force.unrecorded(*history)
    )
    assert lakehouse.quarantine.read().count() == len(
        brute_force.faults(read_rows(awkward_dir, "results_bronze"))
    )
    failed_checks = (
        lakehouse.key_report.read()
        .filter("NOT passed")
        .select("table_name", "rule")
        .collect()
    )
    assert ("results", "key_unique") in failed_checks


def test_import_of_raw_batches_with_mixed_types_is_deterministic(spark, tmp_path):
    (tmp_path / "staging").mkdir()
    for version in range(1, 13):
        id_type = str if version % 2 else int
        documents = [
            {
                "cmp": {"cmp_id": id_type(7), "name": name}
                | ({"venue": "Hall"} if version == 3 else {}),
                "availEvents": [
                    {"event_id": id_type(9), "event": id_type(1), "short_desc": "ME"}
                ],
                "events": repr({"1": {"drawTournResults": [{"name": name}] * version}}),
            }
            for name in ("earlier row", f"v{version}")
        ]
        batch_path = tmp_path / f"staging/initial_load_{version}_{version + 1}.parquet"
        pyarrow.parquet.write_table(pyarrow.Table.from_pylist(documents), batch_path)
        os.utime(batch_path, (0, 1_000 - version))

    for dir_name in ("first", "second [2]", "third"):
        overview = import_and_refresh(
            spark, {"history": Lake(spark, tmp_path / "staging")}, tmp_path / dir_name
        )
        assert overview.collect() == [
            (
                7,
                "v12",
                None,
                None,
                None,
                None,
                "initial_load_12_13.parquet",
                24,
                1,
                1,
                12,
            )
        ]
    assert spark.sql(
        "SELECT count(cmp.venue), count(DISTINCT doc_id) FROM results_bronze"
    ).first() == (2, 24)


def test_point_in_time_report_ignores_later_documents(spark, data_dir):
    documents = read_rows(data_dir, "results_bronze")
    as_of = sorted(document["loaded_at"] for document in documents)[len(documents) // 2]
    expected = brute_force.most_wins(
        *brute_force.silver([row for row in documents if row["loaded_at"] <= as_of])
    )
    as_of_sydney = (as_of + timedelta(hours=11)).replace(
        tzinfo=timezone(timedelta(hours=11))
    )
    assert expected
    assert_same_rows(
        audits.most_wins_at(
            read_table(spark, data_dir, "results_bronze"), as_of_sydney
        ),
        expected,
    )


def test_reconciles_legacy_build_with_current_build(spark, tmp_path):
    # Synthetic winners: one corrected later, one with 'None' in the name, one with an escape that is invalid in JSON.
    comp_winners = [(1, "Ada"), (1, "Bo"), (2, "Ada"), (3, "Nonell"), (4, "Cy\xa0Vik")]
    documents = [
        {
            "doc_id": doc_id,
            "loaded_at": datetime(2026, 1, 1),
            "cmp": {
                "cmp_id": str(comp_id),
                "comp_start": "2020-01-01",
                "category": "open",
            },
            "availevents": [
                {"event_id": str(comp_id), "event": "1", "short_desc": "ME"}
            ],
            "events": repr({"1": {"drawTournResults": [{"place": 1, "name": winner}]}}),
        }
        for doc_id, (comp_id, winner) in enumerate([*comp_winners, (5, None)])
    ]
    write_rows(tmp_path / "results_bronze.parquet", documents, schemas.BRONZE)
    assert_same_rows(
        queries.legacy_build_reconciliation(spark, str(tmp_path)),
        [
            ("Ada", "ME", 2, 2, 1, 1, "changed"),
            ("Bo", "ME", 1, 1, 1, 1, "same"),
            (None, "ME", 1, 1, 1, 1, "same"),
            ("nullll", "ME", 1, 1, None, None, "old_only"),
            ("Nonell", "ME", None, None, 1, 1, "new_only"),
            ("Cy\xa0Vik", "ME", None, None, 1, 1, "new_only"),
        ],
    )
