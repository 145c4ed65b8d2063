import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pistelake.llm.measures import MEASURES, MeasuredTexts
from pistelake.llm.quality import (
    RULES,
    Rule,
    rank_by_rejections_per_cost,
    check_quality,
    order_rules,
)
from pistelake.llm.queries import quality_verdicts
from tests.llm.support import documents, generate_text, sliding_windows, words_of
from tests.support import assert_same_rows, read_rows

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text):
    words = words_of(text)
    lines = list(filter(words_of, text.split("\n")))
    trigram_counts = Counter(trigrams := sliding_windows(words, 3))
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(st.text("aa😀#\xa0   \n\n\r", max_size=60), max_size=5))
@settings(deadline=None)
def test_metrics_match_reference(texts):
    metrics = MeasuredTexts(pa.array(texts, pa.string()))
    assert list(zip(*(metrics[name] for name in METRIC_COLUMNS), strict=True)) == list(
        map(measures, texts)
    )
    assert {len(metrics[name]) for name in MEASURES} == {len(texts)}


def test_each_rule_rejects_matching_low_quality_text(spark):
    rng = random.Random(1)
    texts_by_rule = {
        None: generate_text(rng, 50),
        "too_short": generate_text(rng, 49),
        "repeated_phrases": f"{generate_text(rng, 30)} " * 2,
        "repeated_lines": generate_text(rng, 200) + "\nmenu" * 9,
        "short_words": generate_text(rng, 60, 1),
        "long_words": generate_text(rng, 60, 9),
        "many_symbols": generate_text(rng, 60).replace(" ", "# "),
        "few_letters": " ".join(
            [generate_text(rng, 40), *map(str, range(1_000, 1_030))]
        ),
        "upper_case": generate_text(rng, 60).upper(),
        "bullet_list": "\n".join(f"• {generate_text(rng, 9)}" for _ in range(9)),
        "cut_off_lines": "\n".join(f"{generate_text(rng, 9)}…" for _ in range(9)),
    }
    assert list(texts_by_rule)[1:] == [rule.name for rule in RULES]
    result_df = check_quality(documents(spark, enumerate(texts_by_rule.values())))
    assert_same_rows(
        result_df, [(n, name is None, name) for n, name in enumerate(texts_by_rule)]
    )


def test_rules_are_ranked_by_marginal_rejections_per_cost():
    failure_counts = {
        frozenset({0, 1}): 50,
        frozenset({0}): 5,
        frozenset({2}): 20,
        frozenset(): 25,
    }
    assert rank_by_rejections_per_cost([4.0, 1.0, 2.0, 0.5, 0.1], failure_counts) == [
        1,
        2,
        0,
        4,
        3,
    ]


def test_expensive_rule_runs_last_and_skips_rejected_rows(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def run_expensive_check(texts):
        rows_evaluated.add(len(texts.values))
        deadline = time.thread_time() + 0.2
        while time.thread_time() < deadline:
            pass
        return np.array([text == "" for text in texts.values.to_pylist()], bool)

    rules = [Rule("costly", run_expensive_check), RULES[0]]
    docs = documents(spark, enumerate(["", "short"] * 20 + ["word " * 50] * 3))
    assert order_rules(docs, rules, 100) == rules[::-1]
    rows_evaluated.value = 0
    results = check_quality(docs, rules, sample_size=100).collect()
    assert Counter(row.rejected_by for row in results) == {"too_short": 40, None: 3}
    assert rows_evaluated.value == len(results) + 3


def test_sample_document_quality_matches_reference_and_labels(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, data_dir).collect()
    }
    expected = {
        row["doc_id"]: measures(row["text"]) for row in read_rows(data_dir, "documents")
    }
    assert {doc_id: row[1:6] for doc_id, row in rows_by_id.items()} == expected
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in read_rows(data_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept == is_good
                for row, is_good in labelled_rows
                if not row.base_failed
            ]
        )
        > 0.98
    )
