import random
import zlib

import numpy as np
import pytest

from pistelake.llm.positive_unlabelled import risk_gradient
from pistelake.llm.queries import toxicity_scores
from pistelake.llm.sampling import bounded_sample
from pistelake.llm.toxicity import score_toxicity, train_toxicity_model, remove_toxic
from pistelake.schemas import ID, INT, TEXT, record
from pistelake.sources.scratch import ScratchSpace
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, create_df, read_rows, write_rows

# Made-up insults.
INSULTS = ["grobnik", "snarfle", "vexmoth", "plurgid"]
LABELS_SCHEMA = "doc_id long, toxic int"


def test_detects_unlabelled_toxic_texts_from_few_positive_labels(spark):
    rng = random.Random(1)
    texts = [
        " ".join([generate_text(rng, 60, 3), *rng.choices(INSULTS, k=3 * (n % 5 == 0))])
        for n in range(1_000)
    ]
    docs = documents(spark, enumerate(texts))
    labels_df = create_df(spark, [(n, 1) for n in range(0, 300, 5)], LABELS_SCHEMA)
    model = train_toxicity_model(docs, labels_df, prior=0.2, max_unlabelled=800)
    retained_ids = {row.doc_id for row in remove_toxic(docs, model).collect()}
    assert len(retained_ids ^ {n for n in range(1_000) if n % 5}) <= 20

    unseen_docs = documents(
        spark, enumerate(["GROBNIKS, snarfled!! Vexmothy", None, ""])
    )
    inflected_score, null_score, empty_score = (
        row.score for row in sorted(score_toxicity(unseen_docs, model).collect())
    )
    assert 0 < null_score == empty_score < 0.5 < inflected_score <= 1


def test_gradient_reverses_when_risk_estimate_is_negative():
    is_positive = np.array([True, False, False])
    assert risk_gradient(np.zeros(3), is_positive, ~is_positive, 0.3)[0] < 0
    assert risk_gradient(np.array([9.0, -9, -9]), is_positive, ~is_positive, 0.3)[0] > 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None), (None, 1), (99, 1)]])
def test_scores_are_zero_without_positive_examples(spark, labels):
    docs = documents(spark, [(1, "grobnik"), (2, None), (None, "snarfle")])
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert_same_rows(scored_df, [(1, 0.0), (2, 0.0), (None, 0.0)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    with ScratchSpace(spark) as scratch:
        single_partition_sample, multi_partition_sample = (
            bounded_sample(
                spark.range(0, 5_000, 1, n_partitions), 200, scratch
            ).collect()
            for n_partitions in (1, 7)
        )
    assert sorted(single_partition_sample) == sorted(multi_partition_sample)
    assert 150 < len(single_partition_sample) <= 200


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, predicted in held_out_predictions.items()
            ]
        )
        > 0.95
    )

    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_predictions))
        for doc_id, toxic in labels.items()
    ]
    write_rows(
        tmp_path / "labels.parquet", flipped_labels, record(doc_id=ID, toxic=INT)
    )
    write_rows(
        tmp_path / "documents.parquet",
        read_rows(data_dir, "documents")[::-1],
        record(doc_id=ID, text=TEXT),
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), rows)
