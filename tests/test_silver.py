from collections import Counter
from datetime import date, datetime
from itertools import pairwise
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.plans.silver import integrity, maintenance, merges, models, queries
from pistelake.sources.inputs import read_archive, read_table
from pistelake.sources.layouts import Layout
from pistelake.sources.tables import StoredTable
from tests import brute_force
from tests.brute_force import size
from tests.support import assert_same_rows, collect_dicts, create_df, frozen, read_rows

get_event_identifiers = itemgetter("event_key", "comp_id", "event_number")


def test_results_preserve_all_nested_values(spark, tables):
    bronze_df = read_table(spark, tables, "results_bronze")
    results_df = models.results(bronze_df, models.events(bronze_df))
    assert results_df.schema.simpleString() == schemas.RESULTS.simpleString()
    assert_same_rows(
        collect_dicts(results_df),
        brute_force.results(read_rows(tables, "results_bronze")),
    )


def test_results_summary(spark, tables):
    expected = []
    for row in brute_force.results(read_rows(tables, "results_bronze")):
        *key, detailed, poule_round, standings, tableaux, placings = row.values()
        names = [
            placing["name"]
            for placing in placings or []
            if placing and placing["name"] is not None
        ]
        sizes = map(
            size, (poule_round and poule_round["poules"], standings, tableaux, placings)
        )
        expected.append(
            (*key, detailed, *sizes, None if placings is None else "|".join(names))
        )
    assert_same_rows(queries.results_silver(spark, tables), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_models_are_independent_of_bronze_partitioning(spark, awkward_dir):
    bronze_df = read_table(spark, awkward_dir, "results_bronze")
    shuffled_df = bronze_df.repartition(7).sortWithinPartitions(F.rand(1))
    for model in (models.competitions, models.events):
        assert_same_rows(model(shuffled_df), model(bronze_df))


def test_events_can_be_deduplicated_per_competition(spark):
    available_events = [{"event_id": "9", "short_desc": "ME"}]
    documents = [
        {
            "doc_id": n,
            "loaded_at": datetime(2026, 1, 1),
            "cmp": {"cmp_id": str(n)},
            "availevents": available_events,
        }
        for n in (1, 2)
    ]
    bronze_df = create_df(spark, documents, schemas.BRONZE)
    assert_same_rows(models.events(bronze_df).select("event_key"), [("2_9_ME",)])
    per_competition_df = models.events(
        bronze_df, identity=(*models.EVENT_IDENTITY, "comp_id")
    )
    assert_same_rows(per_competition_df.select("event_key"), [("1_9_ME",), ("2_9_ME",)])


def test_placing_corrections(spark, tables):
    def extract_places(document):
        places = {}
        for event_number, entry in brute_force.parse_numbered_results(document):
            for placing in filter(None, entry["drawTournResults"] or []):
                if placing["uid"] not in (None, "", "0"):
                    places.setdefault((event_number, placing["uid"]), placing["place"])
        return places

    parseable_rows = [
        row
        for row in read_rows(tables, "results_bronze")
        if brute_force.parse_dict_literal(row["events"]) is not None
    ]
    expected = []
    for comp_id, documents in brute_force.group_by_competition(parseable_rows).items():
        old, new = extract_places(documents[0]), extract_places(documents[-1])
        for key in {key for key, _ in old.items() ^ new.items()}:
            change_type = (
                "added" if key not in old else "removed" if key not in new else "moved"
            )
            expected.append((comp_id, *key, change_type, old.get(key), new.get(key)))
    assert_same_rows(queries.placing_corrections(spark, tables), expected)


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, tmp_path):
    def create_competitions_df(*rows):
        records = [
            {
                "comp_id": key,
                "comp_year": year,
                "category": category,
                "start_date": date(year, 1, 1),
            }
            for key, year, category in rows
        ]
        return create_df(spark, records, schemas.COMPETITIONS)

    table = StoredTable(spark, tmp_path, models.COMPETITIONS_LAYOUT)
    before_df = table.replace(
        create_competitions_df(
            (1, 2001, "u17/u20"), (2, 2002, "open "), (3, 2003, "a}b")
        )
    )
    unchanged_files = {
        file.path
        for file in before_df.filter("comp_id > 1")
        .select(F.input_file_name().alias("path"))
        .collect()
    }
    updates_df = create_competitions_df(
        (1, 2005, "open"), (2, 2002, "open "), (4, 2005, None)
    )
    assert merges.upsert(table, updates_df, "comp_id") == (1, 2)

    after_df = table.read()
    assert_same_rows(
        after_df, updates_df.union(create_competitions_df((3, 2003, "a}b")))
    )
    assert len(unchanged_files & set(after_df.inputFiles())) == 2
    assert [file.parts[-3] for file in tmp_path.glob("superseded/**/part-*")] == [
        "comp_year=2001"
    ]
    assert merges.upsert(table, updates_df, "comp_id") == (0, 0)
    assert set(table.read().inputFiles()) == set(after_df.inputFiles())


def test_results_merge(spark, tables):
    updates = brute_force.results(read_rows(tables, "results_bronze"))
    expected = []
    for row in brute_force.merge_results(read_rows(tables, "archive_results"), updates):
        placings = row["drawtournresults"]
        top_name = placings[0]["name"] if placings and placings[0] else None
        origin = "bronze" if any(row is update for update in updates) else "archive"
        expected.append(
            (
                *get_event_identifiers(row),
                row["detailedresults"],
                size(placings),
                top_name,
                origin,
            )
        )
    assert_same_rows(queries.results_incremental_merge(spark, tables), expected)


def test_results_merge_is_idempotent(spark, awkward_dir, tmp_path):
    existing = read_rows(awkward_dir, "archive_results")
    updates = brute_force.results(read_rows(awkward_dir, "results_bronze"))
    expected = brute_force.merge_results(existing, updates)
    table = StoredTable(spark, tmp_path, models.RESULT_HISTORY_LAYOUT)
    table.replace(create_df(spark, existing, schemas.RESULTS))
    for deleted_count in (len(existing) + len(updates) - len(expected), len(updates)):
        assert merges.replace_competitions(
            table, create_df(spark, updates, schemas.RESULTS)
        ) == (deleted_count, len(updates))
        assert_same_rows(collect_dicts(table.read()), expected)


def test_compaction_counts_duplicates_and_versions(spark, tables):
    rows = read_rows(tables, "archive_results")
    row_counts = Counter(map(frozen, rows))
    distinct_rows = {frozen(row): row for row in rows}
    version_counts = Counter(row["event_key"] for row in distinct_rows.values())
    expected = [
        (
            *get_event_identifiers(row),
            row_counts[key],
            version_counts[row["event_key"]],
            size(row["drawtournresults"]),
        )
        for key, row in distinct_rows.items()
    ]
    assert_same_rows(queries.results_compact_and_cluster(spark, tables), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_compacted_files_are_sorted_and_do_not_overlap(spark, awkward_dir, tmp_path):
    table = StoredTable(spark, tmp_path, Layout(cluster_by=("event_key",)))
    compacted_df = table.replace(
        maintenance.deduplicate_results(
            read_table(spark, awkward_dir, "archive_results")
        )
    )
    source_rows = read_rows(awkward_dir, "archive_results")
    assert set(map(frozen, collect_dicts(compacted_df.drop("copies")))) == set(
        map(frozen, source_rows)
    )

    keys_per_file = sorted(
        [row["event_key"] for row in read_rows(file.parent, file.stem)]
        for file in tmp_path.rglob("part-*.snappy.parquet")
    )
    assert len(keys_per_file) > 1
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] < next_keys[0] for prev_keys, next_keys in pairwise(keys_per_file)
    )


def test_json_export_round_trips(spark, awkward_dir, tmp_path):
    exported_df = maintenance.export_json(
        read_table(spark, awkward_dir, "archive_results"), tmp_path / "export"
    )
    assert_same_rows(
        collect_dicts(exported_df), read_rows(awkward_dir, "archive_results")
    )
    assert any(
        '"drawtournresults":null' in file.read_text("utf-8")
        for file in tmp_path.rglob("part-*")
    )


def test_audit_counts_match_violation_rows(spark, awkward_dir):
    archive = read_archive(spark, awkward_dir)
    null_key_df = create_df(spark, [{"comp_id": 7}, {"comp_id": 7}], schemas.EVENTS)
    archive = archive._replace(events=archive.events.union(null_key_df))
    audit = integrity.audit_keys(archive)
    violation_counts = (
        audit.report.filter("NOT passed")
        .select("table_name", "rule", "bad_rows")
        .collect()
    )
    assert ("events", "key_not_null", 2) in violation_counts
    assert_same_rows(
        audit.violations.groupBy("table_name", "rule").count(), violation_counts
    )
