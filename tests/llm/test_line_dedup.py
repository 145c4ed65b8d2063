import random
from collections import Counter, defaultdict

import pytest

from pistelake.llm import line_dedup
from pistelake.llm.documents import WHITE_SPACE
from pistelake.sources.scratch import ScratchSpace
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, documents, generate_text
from tests.support import assert_same_rows, get_executed_plan, create_df

pytestmark = pytest.mark.usefixtures("like_a_cluster", "small_batches")


def reference_line_dedup(rows, min_documents, keep_first):
    positions_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line_number, line in enumerate((text or "").split("\n")):
            positions_by_line[ascii_lower(line.strip(WHITE_SPACE))].add(
                (doc_id, line_number)
            )
    duplicate_groups = [
        sorted(positions)
        for key, positions in positions_by_line.items()
        if key and len(dict(positions)) >= min_documents
    ]
    dropped_positions = {
        position
        for positions in duplicate_groups
        for position in positions[keep_first:]
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if (doc_id, line_number) not in dropped_positions
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "broadcast_cells"),
    [(10, False, 10**6), (3, True, 0)],
)
def test_dedup_lines_matches_reference(
    spark, monkeypatch, min_documents, keep_first, broadcast_cells
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_CELLS", broadcast_cells)
    rng = random.Random(1)
    variants = ["Home", " home\r", "\x0bHOME\t", "home\xa0", "Été", "été", "", " "]
    texts = [
        "\n".join(
            [
                *rng.choices(variants, k=2),
                *generate_text(rng, rng.randrange(20), 2).split(),
            ]
        )
        for _ in range(70)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                "alone\n" * 50,
                *["nine"] * 9,
                *["ten"] * 10,
                *["Ü", "ü"] * 5,
            ]
        )
    )
    rows += [(1_000, "one document in many rows")] * 12
    result_df = line_dedup.dedup_lines(
        documents(spark, rows), min_documents, keep_first
    )
    assert_same_rows(result_df, reference_line_dedup(rows, min_documents, keep_first))


def test_candidate_filters_find_all_duplicates_with_few_false_positives(spark):
    lines = generate_text(random.Random(2), 6_000, 5).split()
    duplicate_lines = {line for line, count in Counter(lines).items() if count > 1}
    docs = documents(spark, ((n, "\n".join(lines[n::50])) for n in range(50)))
    with ScratchSpace(spark) as scratch:
        candidates_df = line_dedup.find_duplicate_candidates(
            scratch.write(docs), scratch
        )
        assert "Exchange hashpartitioning" not in get_executed_plan(candidates_df)
        candidate_lines = {row.line for row in candidates_df.collect()}
    assert duplicate_lines <= candidate_lines
    assert len(candidate_lines - duplicate_lines) < 0.02 * len(lines)


def test_saturated_broadcast_filter_finds_all_duplicates_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_CELLS", 8)
    lines = generate_text(random.Random(2), 6_000, 5).split()
    duplicate_lines = {line for line, count in Counter(lines).items() if count > 1}
    docs = documents(spark, ((n, "\n".join(lines[n::50])) for n in range(50)))
    with ScratchSpace(spark) as scratch:
        candidate_lines = {
            row.line
            for row in line_dedup.find_duplicate_candidates(docs, scratch).collect()
        }
    assert duplicate_lines <= candidate_lines
    assert len(candidate_lines - duplicate_lines) < 0.02 * len(lines)


def test_remove_common_lines_keeps_first_occurrence_and_drops_emptied_documents(spark):
    rows = [
        (None, "menu", "a"),
        (3, "menu\n \n", "b"),
        (2, "own\nmenu\nmenu", "c"),
        (4, "Menu\nown 2", None),
    ]
    docs = create_df(
        spark,
        [*rows, (5, None, "e"), (6, "", "f")],
        "doc_id long, text string, rest string",
    )
    deduped_df = line_dedup.remove_common_lines(docs, min_documents=2)
    assert_same_rows(
        deduped_df,
        [(2, "own\nmenu", "c"), (4, "own 2", None), (5, None, "e"), (6, "", "f")],
    )
