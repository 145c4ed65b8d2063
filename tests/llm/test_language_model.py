import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pistelake.llm.language_model import score_texts
from pistelake.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    words_of,
)
from tests.support import read_rows

START, END = " start", " end"


def events(text, order):
    """Return a (histories, token) pair for each token, with n-gram histories ordered from empty to longest."""
    tokens = [START, *words_of(ascii_lower(text)), END]
    return [
        ([tuple(tokens[i - n : i]) for n in range(min(order, i + 1))], tokens[i])
        for i in range(1, len(tokens))
    ]


def build_reference_model(train_texts, order):
    """Return a scoring function that evaluates the interpolated n-gram formula directly, without an automaton."""
    counts = Counter(
        (h, token)
        for text in train_texts
        for histories, token in events(text, order)
        for h in histories
    )
    history_totals = Counter()
    token_counts = Counter()
    singleton_counts = Counter()
    for (history, _), count in counts.items():
        history_totals[history] += count
    for (history, _), count in counts.items():
        token_counts[len(history), history_totals[history].bit_length()] += count
        singleton_counts[len(history), history_totals[history].bit_length()] += (
            count == 1
        )
    denominator = history_totals[()] + sum(not history for history, _ in counts) + 1

    def score(text):
        n_known, unigram_score, ngram_score = 0, 0.0, 0.0
        for histories, token in events(text, order):
            probability = (counts[(), token] + 1) / denominator
            n_known = n_known + (counts[(), token] > 0)
            unigram_score = unigram_score + math.log10(probability)
            for history in filter(history_totals.get, histories[1:]):
                count_class = len(history), history_totals[history].bit_length()
                backoff = (singleton_counts[count_class] + 1) / (
                    token_counts[count_class] + 2
                )
                probability = (1 - backoff) * counts[history, token] / history_totals[
                    history
                ] + backoff * probability
            ngram_score += math.log10(probability)
        return (
            len(words_of(text)) + 1,
            n_known,
            history_totals[()],
            unigram_score,
            ngram_score,
        )

    return score


@pytest.mark.usefixtures("like_a_cluster", "small_batches")
@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_reference(spark, order):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ka " * 700,
        *(generate_text(rng, rng.randrange(300), 1 + n % 2) for n in range(40)),
    ]
    reference_model = build_reference_model(
        [text for n, text in enumerate(texts) if n % 3], order
    )
    scored_df = score_texts(
        documents(spark, enumerate(texts)), F.col("doc_id") % 3 > 0, order
    )
    rows = sorted(
        scored_df.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
        ).collect()
    )
    assert [row[1:] for row in rows] == [
        pytest.approx(reference_model(text)) for text in texts
    ]


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "", "", "", "a", "a", "a", "", "", ""] * 10 + ["a a"]
    texts = [
        " ".join("a?"[n >> bit & 1] for bit in range(length))
        for length in range(11)
        for n in range(2**length)
    ]
    scored_df = score_texts(
        documents(spark, enumerate(texts + train_texts)), F.col("doc_id") >= len(texts)
    )
    assert sum(
        10**row.score for row in scored_df.filter("NOT trained_on").collect()
    ) == pytest.approx(1, abs=1e-6)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_texts(documents(spark, [(1, "a b"), (2, None)]), F.lit(None))
    assert sorted(scored_df.select("n_tokens", "n_known", "score").collect()) == [
        (1, 0, 0),
        (3, 0, 0),
    ]


def test_sample_document_scores_match_reference(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = build_reference_model(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 3
    )
    rows = language_model_scores(spark, data_dir).collect()
    assert {row.doc_id: row[2:] for row in rows} == {
        n: pytest.approx(reference_model(text)) for n, text in texts.items()
    }
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
