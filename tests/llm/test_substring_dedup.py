import math
import random
from collections import defaultdict
from itertools import groupby

import pytest

from pistelake.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sliding_windows,
    words_of,
)
from tests.support import assert_same_rows


def reference_substring_dedup(rows, width, min_occurrences):
    ranks_by_window = defaultdict(list)
    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    for _, rank, words in ranked_docs:
        for window in sliding_windows(words, width):
            ranks_by_window[window].append(rank)
    for doc_id, rank, words in ranked_docs:
        removed_positions = set()
        for start, window in enumerate(sliding_windows(words, width)):
            if (
                min(ranks_by_window[window]) < rank
                and len(ranks_by_window[window]) >= min_occurrences
            ):
                removed_positions.update(range(start, start + width))
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), [
            (run[0], run[-1] + 1) for run in removed_runs
        ], deduped_text


@pytest.mark.usefixtures("like_a_cluster", "small_batches")
@pytest.mark.parametrize(
    ("width", "min_occurrences"), [(13, 2), (3, 2), (3, 4), (1, 2)]
)
def test_substring_dedup_matches_reference(spark, width, min_occurrences):
    rng = random.Random(1)
    shared_passage = generate_text(rng, 60)
    single_doc_passage = generate_text(rng, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ka " * 400,
        "ka " * 13,
        "ka " * 12,
        f"{single_doc_passage} {single_doc_passage}",
        shared_passage.upper(),
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(40), 1)}\n{shared_passage if n % 3 else ''}\t{generate_text(rng, n, 1)}"
        for n in range(45)
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    rows += [
        (None, shared_passage),
        *[(7, generate_text(rng, 15))] * 2,
        *[(None, generate_text(rng, 15))] * 2,
    ]
    result_df = remove_repeated_passages(documents(spark, rows), width, min_occurrences)
    assert_same_rows(result_df, reference_substring_dedup(rows, width, min_occurrences))


def test_windows_do_not_cross_document_boundaries(spark):
    result_df = remove_repeated_passages(
        documents(spark, enumerate(["a b", "c d", "a b c d", "d a b"]), 1), window=3
    )
    assert [row.n_removed for row in result_df.collect()] == [0] * 4
