"""Test label propagation against a reference implementation that recomputes all votes in every iteration."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, count

import pytest
from pyspark.sql import functions as F

from pistelake.operators import graphs
from tests.support import create_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

NUM_VERTICES = 120


def compute_reference_communities(edges, hashes) -> dict:
    degrees = Counter()
    for _, target, weight in edges:
        degrees[target] += weight
    total_weight = degrees.total()
    labels = {vertex: vertex for vertex in degrees}
    best_modularity = -1.0
    best_iteration = 0
    best_labels = labels
    for iteration in count():
        volumes, votes = Counter(), defaultdict(Counter)
        for source, target, weight in edges:
            volumes[labels[target]] += weight
            votes[target][labels[source]] += weight
        internal_weight = sum(
            votes[vertex][current_label] for vertex, current_label in labels.items()
        )
        modularity = internal_weight / total_weight - sum(
            (volume / total_weight) ** 2 for volume in volumes.values()
        )
        if modularity > best_modularity + 1e-9:
            best_modularity = modularity
            best_iteration = iteration
            best_labels = dict(labels)
        if iteration - best_iteration >= 3:
            return best_labels
        for vertex, current_label in labels.items():
            degree, candidates = degrees[vertex], []
            for label in {current_label, *votes[vertex]}:
                expected_weight = degree * (
                    (volumes[label] - degree * (label == current_label)) / total_weight
                )
                candidates.append(
                    (
                        votes[vertex][label] - expected_weight,
                        label == current_label,
                        hashes[label],
                        label,
                    )
                )
            proposed_label = max(candidates)[-1]
            if (hashes[proposed_label] > hashes[current_label]) == (iteration % 2 == 0):
                labels[vertex] = proposed_label


@pytest.mark.parametrize("min_hub_degree", [graphs.MIN_HUB_DEGREE, 10])
def test_label_propagation_sends_only_label_changes_and_matches_reference(
    spark, monkeypatch, min_hub_degree
):
    rng = random.Random(3)
    pairs = [
        (a, b)
        for a, b in combinations(range(NUM_VERTICES), 2)
        if a == 0 or (b - a < 6 and rng.random() < 0.4)
    ]
    edges = [(a, b, rng.randint(1, 3)) for a, b in pairs]
    edges += [(b, a, weight) for a, b, weight in edges]
    message_counts = []
    original_send = graphs.Graph.send

    def counting_send(graph, vertices):
        assert graph.hubs.count() == (min_hub_degree < NUM_VERTICES)
        message_counts.append(original_send(graph, vertices).count())
        return original_send(graph, vertices)

    monkeypatch.setattr(graphs.Graph, "send", counting_send)
    monkeypatch.setattr(
        graphs, "Graph", partial(graphs.Graph, min_hub_degree=min_hub_degree)
    )
    communities_df = graphs.detect_communities(
        create_df(spark, edges, "source bigint, target bigint, weight int")
    )

    hashes = dict(spark.range(NUM_VERTICES).select("id", F.xxhash64("id")).collect())
    assert dict(communities_df.collect()) == compute_reference_communities(
        edges, hashes
    )
    assert sum(message_counts) < 3 * len(edges)
