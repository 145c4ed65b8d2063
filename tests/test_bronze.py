import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import VariantVal

from pistelake import schemas
from pistelake.operators.schema_discovery import (
    OVERFLOW_FIELD,
    discover_fields,
    normalise,
)
from pistelake.operators.schema_union import schema_differences, union_with_schema_merge
from pistelake.plans.bronze import drift, inspection, quality, queries, repair
from pistelake.sources.inputs import read_table
from pistelake.sources.lake import Lake
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_data_files,
    collect_dicts,
    create_df,
    read_rows,
    write_rows,
)


def test_strict_repair_preserves_all_values(spark, tables):
    expected = []
    for document in read_rows(tables, "results_bronze"):
        parsed = brute_force.parse_dict_literal(document["events"])
        status = (
            "absent"
            if document["events"] in (None, "None", "[]")
            else "unreadable" if parsed is None else "ok"
        )
        expected.append((document["doc_id"], status, brute_force.size(parsed), parsed))
    repaired = queries.events_repair_strict(spark, tables).collect()
    assert_same_rows(
        [
            (*row[:3], row.events_json and json.loads(row.events_json))
            for row in repaired
        ],
        expected,
    )


def test_legacy_repair_errors_distinguish_lost_from_altered_documents(spark):
    # Synthetic result payloads: valid, a name containing 'None', an escape sequence, a bare True, and unparseable text.
    payloads = [
        repr({"1": {"detailedResults": True, "name": "O'Hale", "club": None}}),
        repr({"1": {"name": "Bo Nonell"}, "2": {"name": "Ada"}}),
        repr({"1": {"name": "Ada\xa0Vik"}, "2": None}),
        repr({"1": {"isFinal": True}}),
        "{'1': {'name': 'Bo Non",
        None,
    ]
    documents = [
        {"doc_id": n, "cmp": {"cmp_id": "9"}, "events": payload}
        for n, payload in enumerate(payloads)
    ]
    errors_df = repair.find_legacy_repair_errors(
        create_df(spark, documents, schemas.BRONZE)
    )
    assert_same_rows(
        errors_df, [(1, 9, "altered", 2, 1), (2, 9, "lost", 2, 2), (3, 9, "lost", 1, 1)]
    )


def test_legacy_repair_errors_match_reference_on_full_tables(spark, tables):
    expected = []
    for document in read_rows(tables, "results_bronze"):
        if entries := brute_force.parse_dict_literal(document["events"]):
            repair_fails = brute_force.defeats_legacy_repair(entries)
            corrupted_keys = [
                key
                for key, entry in entries.items()
                if repair_fails or "None" in json.dumps([key, entry])
            ]
            error_summary = (
                "lost" if repair_fails else "altered",
                len(entries),
                len(corrupted_keys),
            )
            expected += (
                [(document["doc_id"], brute_force.comp_id(document), *error_summary)]
                if corrupted_keys
                else []
            )
    assert expected
    assert_same_rows(queries.legacy_repair_damage(spark, tables), expected)


def test_quarantine_reports_all_validation_errors(spark, tables):
    assert_same_rows(
        queries.bronze_quarantine(spark, tables),
        brute_force.faults(read_rows(tables, "results_bronze")),
    )


def test_quarantine_keeps_documents_unchanged(spark, awkward_dir):
    bronze_df = read_table(spark, awkward_dir, "results_bronze")
    quarantined_df = quality.quarantine(bronze_df).select(*bronze_df.columns)
    assert not quarantined_df.isEmpty()
    assert quarantined_df.subtract(bronze_df).isEmpty()


def test_records_excluded_from_competitions_and_events_are_quarantined(
    spark, awkward_dir
):
    bronze_df = read_table(spark, awkward_dir, "results_bronze")
    documents = read_rows(awkward_dir, "results_bronze")
    unidentified_doc_ids = {
        document["doc_id"]
        for document in documents
        if brute_force.comp_id(document) is None
    }
    expected_documents = [
        document | {"reason": "bad_comp_id"}
        for document in documents
        if document["doc_id"] in unidentified_doc_ids
    ]
    assert_same_rows(
        collect_dicts(quality.find_unidentified_documents(bronze_df)),
        expected_documents,
    )

    expected_listings = [
        (
            document["doc_id"],
            index,
            (
                "bad_comp_id"
                if document["doc_id"] in unidentified_doc_ids
                else "bad_listing"
            ),
        )
        for document in documents
        for index, listing in enumerate(document["availevents"] or [])
        if document["doc_id"] in unidentified_doc_ids
        or not brute_force.is_usable(listing)
    ]
    assert {reason for *_, reason in expected_listings} == {
        "bad_comp_id",
        "bad_listing",
    }
    assert_same_rows(
        quality.unkeyed_listings(bronze_df).select("doc_id", "index", "reason"),
        expected_listings,
    )


def test_listing_reconciliation(spark, tables):
    expected = []
    for comp_id, documents in brute_force.group_by_competition(
        read_rows(tables, "results_bronze")
    ).items():
        listings = filter(None, reversed(documents[-1]["availevents"] or []))
        listed = {
            brute_force.integer(listing["event"], 32): listing["short_desc"]
            for listing in listings
        }
        delivered = dict(brute_force.parse_numbered_results(documents[-1]))
        for event_number in listed.keys() - delivered.keys() - {None}:
            expected.append(
                (comp_id, event_number, "listed_only", listed[event_number], None)
            )
        for event_number in delivered.keys() - listed.keys():
            expected.append(
                (
                    comp_id,
                    event_number,
                    "delivered_only",
                    None,
                    brute_force.size(delivered[event_number]["drawTournResults"]),
                )
            )
    assert_same_rows(queries.event_listing_reconciliation(spark, tables), expected)


def test_register_picks_up_new_batches_without_rewriting_files(
    spark, awkward_dir, tmp_path
):
    documents = read_rows(awkward_dir, "results_bronze")
    write_rows(tmp_path / "lake/a.parquet", documents[:20], schemas.BRONZE)
    lake = Lake(spark, tmp_path / "lake")
    assert lake.register("registered_lake").count() == 20

    write_rows(
        tmp_path / "lake/b.parquet/part-0.parquet", documents[20:], schemas.BRONZE
    )
    files_before = read_data_files(tmp_path)
    lake.register("registered_lake")
    assert_same_rows(
        collect_dicts(spark.sql("SELECT * FROM registered_lake")), documents
    )
    assert read_data_files(tmp_path) == files_before
    spark.range(1).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="is taken"):
        lake.register("somebody_elses")


def test_missing_lineage_columns_are_derived_from_file_metadata(spark, tmp_path):
    schema_without_lineage = schemas.record(
        cmp=schemas.COMPETITION, availEvents=schemas.BRONZE["availevents"].dataType
    )
    write_rows(
        tmp_path / "initial_load_1_3.parquet",
        [({"cmp_id": "1"}, [{"event": "4"}])] * 2,
        schema_without_lineage,
    )
    first, second = Lake(spark, tmp_path).read().orderBy("doc_id").collect()
    assert (first.batch_file, first.availevents[0].event) == (
        "initial_load_1_3.parquet",
        "4",
    )
    assert isinstance(first.loaded_at, datetime)
    assert second.doc_id == first.doc_id + 1


def test_schema_json_matches_bronze_schema(spark, awkward_dir):
    schema_json = inspection.schema_json(
        read_table(spark, awkward_dir, "results_bronze")
    )
    assert json.loads(schema_json) == schemas.BRONZE.jsonValue()


def test_union_preserves_values_under_schema_drift(spark):
    tables = {
        "old": create_df(
            spark,
            [(1, {"k": {"n": 2}}, [1])],
            "id int, tags map<string, struct<n int>>, odd array<int>",
        ),
        "new": create_df(
            spark,
            [(2**40, {"k": {"n": "x", "m": True}}, "y")],
            "ID bigint, tags map<string, struct<m boolean, n string>>, odd string",
        ),
    }
    assert_same_rows(
        union_with_schema_merge(tables),
        [
            ("new", 2**40, {"k": (True, "x")}, "y"),
            ("old", 1, {"k": (None, "2")}, "[1]"),
        ],
    )
    assert dict(schema_differences(tables)) == {
        "id": {"old": "int", "new": "bigint"},
        "odd": {"old": None, "new": "string"},
        "odd[]": {"old": "int", "new": None},
        "tags.*.m": {"old": None, "new": "boolean"},
        "tags.*.n": {"old": "int", "new": "string"},
    }


def normalise_with_discovered_schema(spark, documents):
    rows = [(json.dumps(document), "log", 2000) for document in documents]
    documents_df = create_df(spark, rows, "json string, source string, year int")
    return normalise(documents_df, discover_fields(documents_df, min_support=0.02))


def test_schema_discovery_resolves_type_and_name_conflicts(spark):
    documents = [
        {"n": 1, "code": 7, "mixed": {"a": 1}, "by_number": {"1": {"x": 1.5}}},
        {"n": "2", "code": "07", "mixed": 3, "by_number": [], "N": []},
        {
            "by_number": {"2": None, "team": {"x": 2, "y": None}},
            "by_name": [{f"name {n}": True} for n in range(60)],
        },
    ]
    normalised_df = normalise_with_discovered_schema(spark, documents).select(
        "document.*"
    )
    assert normalised_df.schema.simpleString() == (
        "struct<N:array<string>,by_name:array<map<string,boolean>>,by_number:map<string,struct<x:double,y:string>>,"
        "code:string,mixed:variant,n_:bigint>"
    )
    assert_same_rows(
        normalised_df.select("n_", "code", F.to_json("mixed"), "by_number"),
        [
            (1, "7", '{"a":1}', {"1": (1.5, None)}),
            (2, "07", "3", None),
            (None, None, None, {"2": None, "team": (2.0, None)}),
        ],
    )


def test_rare_keys_go_to_overflow_map_and_common_keys_stay_typed(spark):
    documents = [
        {
            "cmp": {"name": "Cup"},
            "availEvents": [{"event": n}],
            "events": {"1": {"size": n}},
        }
        for n in range(99)
    ]
    documents += [{"404": "not found"}, {f"rare {n}": {"n": n} for n in range(1_000)}]
    documents += [
        {
            "cmp": {"name": "Odd", "7": [1]},
            "availEvents": [{"note": True}],
            "events": {"team": {"size": 1}},
        }
    ]
    normalised_df = normalise_with_discovered_schema(spark, documents)
    assert dict(normalised_df.select("document.*").dtypes) == {
        "availEvents": "array<struct<event:bigint,other_keys:map<string,boolean>>>",
        "cmp": "struct<name:string,other_keys:map<string,array<bigint>>>",
        "events": "map<string,struct<size:bigint>>",
        "other_keys": "map<string,variant>",
    }
    actual_leaves = [
        collect_leaf_values(row["document"]) for row in collect_dicts(normalised_df)
    ]
    assert sorted(map(sorted, actual_leaves)) == sorted(
        sorted(collect_leaf_values(document)) for document in documents
    )


def collect_leaf_values(value, path=()):
    if isinstance(value, VariantVal):
        value = value.toPython()
    if isinstance(value, dict | list):
        children = value.items() if isinstance(value, dict) else enumerate(value)
        return {
            leaf
            for key, child in children
            for leaf in collect_leaf_values(
                child, path if key == OVERFLOW_FIELD else (*path, key)
            )
        }
    return set() if value is None else {(path, str(value))}


def test_normalising_to_discovered_schema_preserves_document_values(spark, data_dir):
    bronze_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("results_bronze", "early_bronze")
    }
    documents_df = drift.union_documents(
        read_table(spark, data_dir, "fetch_log"), bronze_tables
    )
    normalised_rows = {
        (row["source"], row["doc_id"]): row
        for row in collect_dicts(normalise(documents_df, discover_fields(documents_df)))
    }

    expected = {}
    for name in bronze_tables:
        for row in read_rows(data_dir, name):
            results = brute_force.parse_dict_literal(row["events"])
            document = {
                field: row.get(field.lower())
                for field in ("cmp", "firstevent", "availEvents", "notice")
            }
            unreadable = (
                row["events"]
                if results is None and row["events"] not in ("None", "[]")
                else None
            )
            expected[name, row["doc_id"]] = (
                collect_leaf_values(document | {"events": results}),
                unreadable,
            )
    for row in read_rows(data_dir, "fetch_log"):
        if row["status_code"] == 200:
            document = brute_force.parse_json_object(row["body"])
            expected["fetch_log", row["request_id"]] = collect_leaf_values(document), (
                row["body"] if document is None else None
            )
    assert {
        key: (collect_leaf_values(row["document"]), row["unreadable"])
        for key, row in normalised_rows.items()
    } == expected


def test_schema_discovery_lists_deeply_nested_fields(spark, data_dir):
    field_types = dict(
        queries.unified_schema_discovery(spark, data_dir)
        .select("path", "data_type")
        .collect()
    )
    assert field_types["events{}.drawPouleRound.poules{}{}.matches{}"] == "string"
    assert field_types["events{}.drawTableaux{}.tableau_data[].pos"] == "bigint"
    assert field_types["events{}.isFinal"] == "boolean"
    assert "notice" in field_types
