from collections import Counter

import numpy as np
import pytest

from pistelake.operators.graphs import NotConvergedError
from pistelake.plans.ratings import queries
from pistelake.plans.ratings.pagerank import pagerank
from pistelake.plans.ratings.strengths import strengths
from tests.support import create_df

# Graphs on which naive iteration converges slowly or oscillates: an imbalanced pair, a chain, a cycle and a star.
EDGE_CASE_BOUTS = [
    *[("duel a", "duel b")] * 300,
    *[("duel b", "duel a")] * 20,
    *[(f"chain {n + 1}", f"chain {n}") for n in range(30)],
    *[(f"ring {(n + 1) % 3}", f"ring {n}") for n in range(3)],
    *[("ring 0", f"novice {n}") for n in range(80)],
]


def make_bouts_df(spark, pairs):
    return create_df(
        spark,
        [(*pair, 5, 0) for pair in pairs],
        "winner string, loser string, winner_touches int, loser_touches int",
    )


def assert_pagerank(pagerank_df, pairs):
    wins, losses = (Counter(names) for names in zip(*pairs))
    index = {name: i for i, name in enumerate(wins | losses)}
    transition_matrix = np.zeros((len(index), len(index)))
    for winner, loser in pairs:
        transition_matrix[index[winner], index[loser]] += 1 / losses[loser]
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / len(index)
    exact_scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix,
        np.full(len(index), 0.15 / len(index)),
    )
    rows = sorted(pagerank_df.collect())
    assert rows == [
        (
            name,
            wins[name],
            losses[name],
            pytest.approx(exact_scores[index[name]], rel=0.001),
        )
        for name in sorted(index)
    ]
    assert sum(row.score for row in rows) == pytest.approx(1)


def assert_strengths(strengths_df, pairs):
    rows = sorted(strengths_df.collect())
    strength_by_name = {row.name: row.strength for row in rows}
    expected_wins = {
        name: 2 * strength / (strength + 1)
        for name, strength in strength_by_name.items()
    }
    for pair in pairs:
        for name in pair:
            expected_wins[name] += strength_by_name[name] / sum(
                map(strength_by_name.get, pair)
            )
    wins, losses = (Counter(names) for names in zip(*pairs))
    assert [row[:3] for row in rows] == [
        (name, wins[name] + losses[name], wins[name]) for name in sorted(wins | losses)
    ]
    for row in rows:
        assert row.expected_wins == pytest.approx(expected_wins[row.name])
        assert row.expected_wins == pytest.approx(row.wins + 1, rel=0.02)


def test_pagerank_on_edge_case_graphs(spark):
    assert_pagerank(pagerank(make_bouts_df(spark, EDGE_CASE_BOUTS)), EDGE_CASE_BOUTS)


def test_strengths_on_edge_case_graphs(spark):
    assert_strengths(strengths(make_bouts_df(spark, EDGE_CASE_BOUTS)), EDGE_CASE_BOUTS)


@pytest.mark.parametrize("rating", [pagerank, strengths])
def test_rating_raises_when_not_converged(spark, rating):
    with pytest.raises(NotConvergedError):
        rating(make_bouts_df(spark, EDGE_CASE_BOUTS), max_passes=1)
