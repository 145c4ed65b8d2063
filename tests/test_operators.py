"""Tests comparing the generic operators with brute-force results on skewed, multi-partition data."""

import random
from collections import Counter
from itertools import combinations, groupby, product

import pytest
from pyspark.sql import functions as F

from pistelake.operators import ranges, similarity
from pistelake.operators.graphs import (
    Graph,
    NotConvergedError,
    detect_communities,
    connected_components,
)
from pistelake.operators.joins import lookup_join
from pistelake.operators.ordered import collapse_runs, with_row_index
from tests.brute_force import is_one_edit_apart
from tests.support import assert_same_rows, get_executed_plan, create_df, spark_settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RANGE_SCHEMA = "id_lo bigint, id_hi bigint"


@pytest.fixture
def rng():
    return random.Random(5)


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_join_allows_aqe_skew_handling(spark):
    df = spark.range(0, 60_000, 1, 8).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    joined = lookup_join(df, df.groupBy("key").count(), ["key"])
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with spark_settings(spark, low_skew_thresholds):
        assert "skew=true" in get_executed_plan(joined)
    assert joined.filter("key IS NULL AND count = 20000").count() == 20_000


def test_row_index_is_contiguous_across_partitions(spark, rng):
    rows = [
        (rng.choice([3, 3, rng.randrange(50)]), n) for n in rng.sample(range(1000), 300)
    ]
    indexed = with_row_index(
        create_df(spark, rows, "key int, n int"), ["key", "n"], "index"
    )
    assert_same_rows(
        indexed, [(*row, index) for index, row in enumerate(sorted(rows), 1)]
    )


@pytest.mark.parametrize("values", ["a", "ab", "a" * 60 + "b"])
def test_collapse_runs_merges_across_partitions(spark, rng, values):
    rows = [
        (rng.choice([3, 3, rng.randrange(9)]), time, rng.choice(values))
        for time in rng.sample(range(1000), 400)
    ]
    expected, run_counts = [], Counter()
    for (key, value), run in groupby(sorted(rows), lambda row: (row[0], row[2])):
        times = [time for _, time, _ in run]
        run_counts[key] += 1
        expected.append((key, run_counts[key], value, times[0], times[-1], len(times)))
    assert_same_rows(
        collapse_runs(
            create_df(spark, rows, "key int, time int, value string"),
            "key",
            ["time"],
            "value",
        ),
        expected,
    )


def test_range_operators(spark, rng):
    spans = [
        (lo := rng.randrange(-50, 400), lo + rng.randrange(-3, 15)) for _ in range(50)
    ] + [(10, 20), (20, 30)] * 9
    ids = [rng.randrange(-50, 400) for _ in range(120)]
    ranges_df = create_df(spark, spans, RANGE_SCHEMA)
    ids_df = create_df(spark, [(n,) for n in ids], "id bigint")
    coverage = Counter(n for span in spans for n in range(*span))

    assert_same_rows(
        ranges.explode_ranges(ranges_df, "id"), [(n,) for n in coverage.elements()]
    )
    assert_same_rows(
        ranges.explode_ranges(ranges.compute_coverage(ranges_df, "depth"), "id").select(
            "id", "depth"
        ),
        coverage.items(),
    )
    counts = [(lo, hi, sum(lo <= n < hi for n in ids)) for lo, hi in spans]
    assert_same_rows(ranges.with_count_in_range(ranges_df, ids_df, "inside"), counts)
    missing_ids = coverage.keys() - ids
    gap_starts = sorted(n for n in missing_ids if n - 1 not in missing_ids)
    gap_ends = sorted(n + 1 for n in missing_ids if n + 1 not in missing_ids)
    assert_same_rows(ranges.find_gaps(ranges_df, ids_df), zip(gap_starts, gap_ends))


def test_sweep_line_operators_do_not_explode_ranges(spark):
    max_long = 2**63 - 1
    ranges_df = create_df(spark, [(0, max_long), (5, 10**15)], RANGE_SCHEMA)
    ids_df = create_df(spark, [(7,), (10**16,), (max_long,)], "id bigint")
    assert_same_rows(
        ranges.with_count_in_range(ranges_df, ids_df, "inside"),
        [(0, max_long, 2), (5, 10**15, 1)],
    )
    assert_same_rows(
        ranges.find_gaps(ranges_df, ids_df),
        [(0, 7), (8, 10**16), (10**16 + 1, max_long)],
    )
    assert_same_rows(
        ranges.explode_ranges(
            create_df(spark, [(max_long - 2, max_long)], RANGE_SCHEMA), "id"
        ),
        [(max_long - 2,), (max_long - 1,)],
    )


def test_single_wide_range_is_distributed_across_partitions(spark):
    ids_df = ranges.explode_ranges(
        create_df(spark, [(1, 20_000_001)], RANGE_SCHEMA), "id"
    )
    assert ids_df.agg(F.count("*"), F.sum("id")).first() == (
        20_000_000,
        20_000_000 * 20_000_001 // 2,
    )
    assert largest_partition_share(ids_df) < 0.2


def test_connected_components_on_long_chain_star_and_pair(spark):
    groups = [range(300), range(1000, 1200), range(2000, 2002)]
    edges = (
        [(n, n + 1) for n in groups[0][:-1]]
        + [(n, 1000) for n in groups[1]]
        + [(2000, 2001), (2001, 2000)]
    )
    labelled = connected_components(create_df(spark, edges, "a int, b int"))
    components = (
        labelled.groupBy("component")
        .agg(F.sort_array(F.collect_list("vertex")))
        .collect()
    )
    assert sorted(members for _, members in components) == list(map(list, groups))


def test_hub_edges_are_sharded_and_receive_source_value(spark):
    edges = [(0, n) for n in range(1, 600)] + [(n, 0) for n in range(1, 200)]
    values = create_df(spark, [(n, 2 * n) for n in range(600)], "vertex int, value int")
    with Graph(
        create_df(spark, edges, "source int, target int"), min_hub_degree=10
    ) as graph:
        assert largest_partition_share(graph.edges) < 0.5
        assert_same_rows(
            graph.send(values).select("source", "target", "value"),
            [(a, b, 2 * a) for a, b in edges],
        )


@pytest.mark.parametrize("width", ["2", "200"])
def test_message_passing_does_not_shuffle_edges(spark, width):
    ring = create_df(
        spark, [(n, (n + 1) % 50) for n in range(50)], "source int, target int"
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": width}), Graph(
        ring
    ) as graph:
        plan = get_executed_plan(
            graph.send(ring.groupBy(F.col("target").alias("vertex")).count())
        )
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_community_detection_recovers_planted_groups(spark, rng):
    groups = [range(start, start + 12) for start in (0, 100, 200)] + [range(300, 302)]
    intra_group_edges = [
        (a, b, rng.randint(1, 3)) for group in groups for a, b in combinations(group, 2)
    ]
    edges = intra_group_edges + [(0, 100, 1), (101, 200, 1), (201, 1, 1)]
    labelled = detect_communities(
        create_df(
            spark,
            edges + [(b, a, n) for a, b, n in edges],
            "source int, target int, weight int",
        )
    )
    communities = (
        labelled.groupBy("community")
        .agg(F.sort_array(F.collect_list("vertex")))
        .collect()
    )
    assert sorted(members for _, members in communities) == list(map(list, groups))


def test_hub_does_not_merge_communities(spark):
    groups = [range(start, start + 8) for start in range(0, 60, 10)]
    edges = [(a, b, 1) for group in groups for a, b in combinations(group, 2)]
    edges += [(99, member, 3) for group in groups for member in group]
    labelled = detect_communities(
        create_df(
            spark,
            edges + [(b, a, n) for a, b, n in edges],
            "source int, target int, weight int",
        )
    )
    communities = (
        labelled.filter("vertex != 99")
        .groupBy("community")
        .agg(F.sort_array(F.collect_list("vertex")))
        .collect()
    )
    assert sorted(members for _, members in communities) == list(map(list, groups))


def test_community_detection_raises_when_not_converged(spark):
    ring = [(n, (n + step) % 40, 1) for n in range(40) for step in (-1, 1)]
    with pytest.raises(NotConvergedError):
        detect_communities(
            create_df(spark, ring, "source int, target int, weight int"), max_passes=1
        )


def test_one_edit_pairs(spark):
    words = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab\U0001f93a", repeat=length)
    ]
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(
        similarity.one_edit_pairs(
            create_df(spark, [(word,) for word in words], "word string")
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_sets(spark, rng, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "_COPIES_PER_BLOCK", 7)
    sets = [
        {0, *rng.sample(range(16), rng.randint(1, 10)), rng.randrange(10, 300)}
        for _ in range(120)
    ]
    sets += [{0, 1, 2, 3}] * 40 + [{0, 1, 2, 4}] * 9
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 4
        and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    members = create_df(
        spark,
        [(set_id, item) for set_id, items in enumerate(sets) for item in items] * 2,
        "owner int, item int",
    )
    assert_same_rows(
        similarity.similar_sets(members, threshold, min_size=4, miss_rate=1e-6),
        expected,
    )


def test_similar_sets_prunes_candidates_and_finds_duplicates_in_small_league(
    spark, rng
):
    rankings = [rng.sample(range(12), 12) for _ in range(1_000)]
    # Rotating three athletes leaves 9 of 15 placings in common, a Jaccard similarity exactly at the threshold.
    rankings += [
        [*ranking[1:3], ranking[0], *ranking[3:]] for ranking in rankings[:300]
    ] + rankings[300:400]
    placings = [
        (event_id, 100 * uid + place)
        for event_id, uids in enumerate(rankings)
        for place, uid in enumerate(uids)
    ]
    members = create_df(spark, placings, "owner int, item int")
    candidates = similarity.candidate_pairs(
        members.toDF("id", "item").withColumn("size", F.lit(12)), 0.6, 0.01
    )
    assert candidates.count() < 0.003 * len(rankings) ** 2 / 2

    similarity_by_pair = {
        (row.a, row.b): row.similarity
        for row in similarity.similar_sets(members, 0.6).collect()
    }
    assert (
        sum(
            similarity_by_pair.get((event_id, event_id + 1_000)) == 0.6
            for event_id in range(300)
        )
        >= 0.95 * 300
    )
    assert all(
        similarity_by_pair[event_id, event_id + 1_000] == 1
        for event_id in range(300, 400)
    )
