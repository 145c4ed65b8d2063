"""Tests for reports that have no plain SQL equivalent, and for the optional parameters of those that do."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.errors import AnalysisException, ParseException

from pistelake.operators.confined_sql import run_sandboxed_sql
from pistelake.plans.identity.queries import name_variant_pairs
from pistelake.plans.reports import (
    publication,
    queries,
    recording,
    sketches,
    views,
    wins,
)
from pistelake.sources.inputs import read_archive
from pistelake.sources.lake import Lake
from pistelake.sources.tables import StoredTable
from tests.brute_force import is_one_edit_apart
from tests.support import assert_same_rows, read_rows, run_sql


def test_most_wins_is_sorted_descending(spark, data_dir):
    win_counts = [
        row.tourns_won for row in queries.gold_most_wins(spark, data_dir).collect()
    ]
    assert win_counts == sorted(win_counts, reverse=True)


def test_most_wins_filters_by_category_and_year(spark, data_dir):
    appearances = run_sql(data_dir, "appearances").to_pylist()
    winning_rows = [
        row
        for row in appearances
        if row["won"] and row["category"] == "u20" and (row["comp_year"] or 0) >= 2005
    ]
    win_counts = Counter(
        (name, event)
        for name, event, _ in {
            (row["name"], row["event"], row["comp_id"]) for row in winning_rows
        }
    )
    report = wins.most_wins(
        read_archive(spark, data_dir), since_year=2005, category="u20"
    )
    assert_same_rows(
        report.select("name", "event", "tourns_won"),
        [(*key, count) for key, count in win_counts.items()],
    )


def test_unrecorded_results_can_include_unknown_results(spark, awkward_dir):
    archive = read_archive(spark, awkward_dir)
    joined_df = archive.results.join(archive.competitions, "comp_id").join(
        archive.events, "event_key"
    )
    expected = [
        (row.event_key,) for row in joined_df.collect() if not row.drawtournresults
    ]
    assert_same_rows(
        recording.unrecorded_results(archive, include_unknown=True).select("event_key"),
        expected,
    )


def test_sandboxed_sql_has_read_only_access_to_published_views(spark, awkward_dir):
    lake = Lake(spark, f"{awkward_dir}/results_bronze.parquet")
    view_names = views.publish_views(read_archive(spark, awkward_dir), lake)
    for name in view_names:
        assert (
            run_sandboxed_sql(
                spark, f"SELECT count(*) FROM {name};", view_names
            ).first()[0]
            > 0
        )
    with pytest.raises(ParseException):
        run_sandboxed_sql(spark, "DROP VIEW most_wins", view_names)


def test_sandboxed_sql_rejects_access_outside_allowed_views(spark, tmp_path):
    (tmp_path / "secret").write_text("made up for this test")
    for name in ("public", "private"):
        spark.range(3).createOrReplaceTempView(name)
    allowed_query = "WITH t AS (TABLE PUBLIC) SELECT * FROM t JOIN VALUES (1) v(id) USING (id) WHERE id IN (SELECT 1)"
    assert run_sandboxed_sql(spark, allowed_query, ["public"]).collect() == [(1,)]
    for statement in [
        f"SELECT * FROM text.`{tmp_path}/secret`",
        "SELECT * FROM private",
        "WITH t AS (SELECT (SELECT max(id) FROM private)) SELECT * FROM t",
        "SELECT * FROM public, LATERAL (SELECT * FROM private)",
        "SELECT `Reflect`('java.lang.System', 'setProperty', 'made.up', 'x')",
        "SELECT java_method('java.lang.System', 'getenv')",
        "SELECT IDENTIFIER('try_ref' || 'lect')('java.lang.System', 'getenv')",
        "SELECT '${env:HOME}'",
        "SELECT TRANSFORM(id) USING 'cat' FROM public",
    ]:
        with pytest.raises((PermissionError, AnalysisException)):
            run_sandboxed_sql(spark, statement, ["public"])


def test_publish_results_overwrites_previous_release(spark, awkward_dir, tmp_path):
    archive = read_archive(spark, awkward_dir)
    publication.publish_results(archive, tmp_path)
    assert_same_rows(
        StoredTable(spark, tmp_path / "lines").read(), publication.result_lines(archive)
    )
    index = publication.publish_results(
        archive._replace(results=archive.results.limit(0)), tmp_path
    )
    assert {row.lines for row in index.collect()} == {0}


def test_name_variant_pairs(spark, tables):
    events, uids = defaultdict(set), defaultdict(set)
    for placing in run_sql(tables, "placings").to_pylist():
        if name := re.sub(
            "[ \t\xa0\N{ZERO WIDTH SPACE}]+", " ", (placing["name"] or "").lower()
        ).strip(" "):
            events[name].add(placing["event_key"])
            uids[name] |= {placing["uid"]} - {None, "", "0"}
    pairs = [
        pair for pair in combinations(sorted(events), 2) if is_one_edit_apart(*pair)
    ]
    expected = [
        (a, b, len(events[a]), len(events[b]), bool(uids[a] & uids[b]))
        for a, b in pairs
    ]
    assert_same_rows(name_variant_pairs(spark, tables), expected)


def test_approx_active_athletes_error_is_within_five_percent(spark, tables):
    years = {
        row["comp_id"]: row["comp_year"]
        for row in read_rows(tables, "archive_competitions")
    }
    uids_by_group = defaultdict(set)
    for placing in run_sql(tables, "placings").to_pylist():
        if placing["is_registered"] and placing["comp_id"] in years:
            region = placing["region"] or None
            year = years[placing["comp_id"]]
            for group in (
                ("region_year", region, year),
                ("region", region, None),
                ("year", None, year),
                ("all", None, None),
            ):
                uids_by_group[group].add(placing["uid"])
    estimates = queries.approx_active_athletes(spark, tables).collect()
    assert_same_rows([row[:3] for row in estimates], uids_by_group.keys())
    for row in estimates:
        assert row.athletes == pytest.approx(
            len(uids_by_group[row[:3]]), rel=0.05, abs=2
        )


def test_approx_latency_rank_error_is_within_half_a_percent(spark, tables):
    latencies = defaultdict(dict)
    for request in read_rows(tables, "fetch_log"):
        if request["elapsed_ms"] is not None:
            latencies[request["status_code"]][request["request_id"]] = request[
                "elapsed_ms"
            ]
    estimates = queries.approx_fetch_latency(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [
            (status, p, len(latencies[status]))
            for status in latencies
            for p in (50, 90, 99)
        ],
    )
    for status, percentile, count, estimate in estimates:
        values = latencies[status].values()
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.005) * count - 1
        )


def assert_frequent_values(estimates, exact_counts: Counter, total: int):
    estimates_by_key = {(row.field, row.value): row for row in estimates}
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates_by_key.keys()
    for key, row in estimates_by_key.items():
        assert exact_counts[key] >= 0.001 * total
        assert (row.occurrences, row.total) == (
            pytest.approx(exact_counts[key], abs=0.001 * total),
            total,
        )


def test_frequent_values(spark, tables):
    placings = run_sql(tables, "placings").to_pylist()
    fields = ("uid", "name", "club", "region", "country")
    exact_counts = Counter(
        (field, row[field])
        for row in placings
        for field in fields
        if row[field] is not None
    )
    assert_frequent_values(
        queries.approx_frequent_values(spark, tables).collect(),
        exact_counts,
        len(placings),
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    total = 600_000
    uid_expr = "CASE WHEN id % 500 = 0 THEN 'frequent' WHEN id % 1100 = 1 THEN 'rare' ELSE string(id) END"
    null_fields = ", ".join(
        f"'{field}', string(NULL)" for field in ("name", "club", "region", "country")
    )
    results = spark.range(0, total, 1, 6).selectExpr(
        f"array(named_struct('uid', {uid_expr}, {null_fields})) AS drawtournresults"
    )
    assert_frequent_values(
        sketches.estimate_frequent_values(results).collect(),
        Counter({("uid", "frequent"): total // 500}),
        total,
    )
