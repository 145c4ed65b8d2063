import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pistelake.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    check_contamination,
    score_upper_bounds,
    find_candidate_passages,
    smith_waterman,
)
from pistelake.llm.queries import benchmark_contamination
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, create_df, read_rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def best_local_score(item, passage):
    scores = {}
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores.get((i - 1, j - 1), 0) + (
                MATCH if item_token == passage_token else -MISMATCH
            )
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - GAP,
                scores.get((i, j - 1), 0) - GAP,
            )
    return max(scores.values(), default=0)


def run_contamination_check(spark, texts, items):
    benchmark_df = create_df(spark, list(enumerate(items)), "item_id long, text string")
    return sorted(
        check_contamination(documents(spark, enumerate(texts)), benchmark_df).collect()
    )


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_local_score(item, passage)
        == best_local_score(item, passage[start:end])
    )


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=4))
@settings(deadline=None)
def test_alignment_score_never_exceeds_upper_bound(pairs):
    items, passages = (
        pa.array(sequences, pa.list_(pa.int32()))
        for sequences in zip(*pairs, strict=True)
    )
    for (item, passage), upper_bound in zip(
        pairs, score_upper_bounds(items, passages), strict=True
    ):
        assert (
            best_local_score(item, passage)
            <= upper_bound
            <= MATCH * sum(word in item for word in passage)
        )


@pytest.mark.usefixtures("like_a_cluster", "small_batches")
def test_flags_edited_copies_and_ignores_incidental_overlap(spark):
    rng = random.Random(1)
    item = generate_text(rng, 40)
    short_item = generate_text(rng, 5)
    words = item.split()
    contaminated = [
        item,
        ",\n".join(word.replace("Ro", "rO") + "!" for word in words),
        " ".join("changed" if n % 4 == 3 else word for n, word in enumerate(words)),
        " ".join(word for n, word in enumerate(words) if n % 5),
        " ".join(
            f"{word} well" if n % 3 == 0 else word for n, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
        f"{short_item} {item}",
    ]
    clean = [
        " ".join(words[:6]),
        " ".join(reversed(words)),
        " ".join(short_item.split()[:4]),
        "",
    ]
    texts = [
        f"{generate_text(rng, 700)} {passage} {generate_text(rng, 30)}"
        for passage in contaminated + clean
    ]
    results = run_contamination_check(
        spark, texts, [None, "", "two words", item, item, short_item]
    )
    assert [row.item_id for row in results] == [3] * len(contaminated) + [None] * len(
        clean
    )
    assert results[0][1:] == results[1][1:] == (True, 1, 3, 1.0, 700, 740)
    assert results[6].n_items == 2


def test_detects_item_leaked_into_many_documents(spark):
    rng = random.Random(2)
    item_words = generate_text(rng, 40).split()
    texts = [
        f"{generate_text(rng, 20)} {' '.join(item_words[5:25])}" for _ in range(300)
    ]
    assert all(
        row.contaminated
        for row in run_contamination_check(spark, texts, [" ".join(item_words)])
    )


@pytest.mark.parametrize("verbatim", [0, 1])
def test_detects_edited_copies_regardless_of_frequency(spark, verbatim):
    rng = random.Random(6)
    items, texts = [generate_text(rng, 40), generate_text(rng, 40)], []
    for item, n_copies in zip(items, (11, 1_000), strict=True):
        # The edits are synthetic and leave no word 8-gram intact.
        edited = " ".join(
            "changed" if n % 6 == 5 else word for n, word in enumerate(item.split())
        )
        texts += [edited] * n_copies + [item] * verbatim
    assert Counter(
        row.item_id for row in run_contamination_check(spark, texts, items)
    ) == {0: 11 + verbatim, 1: 1_000 + verbatim}


def test_candidate_passages_exclude_text_between_distant_seeds(spark):
    seed_hits = [(1, 7, 10, position) for position in (5, 65, 65, 126, 900_000)] + [
        (1, 8, 4, 100),
        (2, 7, 10, 100),
    ]
    passages_df = find_candidate_passages(
        create_df(
            spark, seed_hits, "document long, item long, n_words long, position long"
        )
    )
    expected = [
        (1, 7, 0, 95),
        (1, 7, 96, 156),
        (1, 7, 899_970, 900_030),
        (1, 8, 88, 112),
        (2, 7, 70, 130),
    ]
    assert_same_rows(passages_df, expected)


def test_reports_first_highest_scoring_match_in_document(spark):
    rng = random.Random(5)
    item = generate_text(rng, 20)
    text = " ".join(
        [
            *item.split()[:15],
            generate_text(rng, 985),
            item,
            generate_text(rng, 1_000),
            item,
        ]
    )
    assert run_contamination_check(spark, [text], [item]) == [
        (0, True, 1, 0, 1.0, 1_000, 1_020)
    ]


def test_duplicate_rows_do_not_inflate_item_count(spark):
    item = generate_text(random.Random(4), 20)
    benchmark_df = create_df(spark, [("q1", item)], "item_id string, text string")
    result_df = check_contamination(documents(spark, [(1, item)] * 3), benchmark_df)
    assert result_df.collect() == [(1, True, 1, "q1", 1.0, 0, 20)] * 3


def test_ignores_template_shared_by_many_items(spark):
    rng = random.Random(3)
    template = generate_text(rng, 15)
    items = [f"{template} {generate_text(rng, 30)}" for _ in range(40)]
    results = run_contamination_check(
        spark, [f"{template} {generate_text(rng, 30)}", items[7]], items
    )
    assert [(row.n_items, row.item_id) for row in results] == [(0, None), (1, 7)]


def test_flags_text_shared_by_many_near_duplicate_items(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 60)
    question = f"{generate_text(rng, 15)} {{}} {generate_text(rng, 15)}"
    template = generate_text(rng, 15)
    items = [f"{passage} {generate_text(rng, 4)}" for _ in range(21)] + [
        question.format(n) for n in range(200)
    ]
    items += [f"{template} {generate_text(rng, 45)}" for _ in range(40)]
    unique_suffix = items[-1].split()[-13:]
    texts = [passage, " ".join(passage.split()[20:33]), question.format(999)]
    texts += [
        f"{template} {generate_text(rng, 20)} {' '.join(excerpt)}"
        for excerpt in (unique_suffix, unique_suffix[:3])
    ]
    results = run_contamination_check(spark, texts, items)
    assert [(row.n_items, row.item_id) for row in results] == [
        (21, 0),
        (21, 0),
        (200, 21),
        (1, 260),
        (0, None),
    ]
    assert [(row.start, row.end) for row in results[:4]] == [
        (0, 60),
        (0, 13),
        (0, 31),
        (35, 48),
    ]


def test_detects_contamination_in_sample_documents(spark, data_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = list(map(normalize_text, read_rows(data_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(data_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = benchmark_contamination(spark, data_dir).collect()
    assert (
        {row.doc_id for row in rows if row.similarity == 1} == exact_match_ids != set()
    )
    assert sum(row.contaminated for row in rows) <= 1.2 * len(exact_match_ids)
