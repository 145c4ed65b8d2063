"""A positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic documents and an unlabelled corpus."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.llm.documents import select_id_and_text, sanitised_text
from pistelake.llm.positive_unlabelled import SparseRows, fit_classifier, sigmoid
from pistelake.llm.sampling import bounded_sample
from pistelake.llm.words import Words, hash_strings
from pistelake.llm.workers import array_function, map_batches
from pistelake.sources.scratch import ScratchSpace

# Word prefixes approximate stems, so inflected forms are counted together in any language.
_STEM_LENGTHS = (5, 7)
# Features are term rates per this many words, capped at 1. Also added to each text's length for smoothing.
_RATE_WORDS = 100
# A term is selected if its count in positives is at least this many standard deviations above the expected count...
_MIN_Z_SCORE = 3
# ...and at least this fraction of the documents containing it are estimated to be positive.
_MIN_PRECISION = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over word and stem rates. ``terms`` holds the hashes that identify the features."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(
                _term_rate_matrix(texts, self.terms).times(self.weights) + self.bias
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 10_000,
    max_unlabelled: int = 40_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train on documents with ``toxic`` = 1 in ``labels`` as positives and all of ``docs`` as unlabelled examples.

    No document is treated as a negative example. Labels of 0 are only used to estimate ``prior``, the toxic fraction
    of the corpus, which must be provided if only toxic documents were labelled. The model is fitted on samples of at
    most ``max_positives`` and ``max_unlabelled`` documents, and has weights for at most ``max_terms`` terms.

    Null labels and labels without an id or a document are ignored, as are other columns. Duplicate rows count once,
    and an id with conflicting labels is treated as toxic. With no positive examples, the model scores every text 0.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    if prior is None:
        prior = doc_labels.agg((F.count_if("toxic") + 1) / (F.count("*") + 2)).first()[
            0
        ]
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")

    texts = select_id_and_text(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        toxic_ids = bounded_sample(
            doc_labels.where("toxic").select("doc_id"), max_positives, scratch
        )
        positives = bounded_sample(
            texts.join(F.broadcast(toxic_ids), "doc_id", "left_semi"),
            max_positives,
            scratch,
        )
        unlabelled = bounded_sample(texts, max_unlabelled, scratch)
        if not (n_positives := positives.count()):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
        examples = positives.withColumn("positive", F.lit(True)).union(
            unlabelled.withColumn("positive", F.lit(False))
        )
        terms = _select_discriminative_terms(
            examples, n_positives, unlabelled.count(), prior, max_terms
        )
        features, is_positive = _collect_feature_matrix(examples, terms)
    weights, bias = fit_classifier(features, is_positive, ~is_positive, prior)
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, computed solely from its full text.

    Null or empty text gets the model's minimum score. Ids may be null or duplicated, other columns are ignored, and
    empty input returns no rows.
    """
    return select_id_and_text(docs).select(
        "doc_id", _score_column(docs, model).alias("score")
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_toxicity`` score is below ``threshold``."""
    return docs.where(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return array_function(docs.sparkSession, model.scores, "double")(sanitised_text())


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source row index of every word and stem."""
    lengths = pc.utf8_length(words.values).to_numpy()
    hashes = [words.hashes]
    row_indices = [words.owners]
    for length in _STEM_LENGTHS:
        has_stem = lengths >= length
        hashes.append(
            ~hash_strings(
                pc.utf8_slice_codeunits(words.values.filter(has_stem), 0, length)
            )
        )
        row_indices.append(words.owners[has_stem])
    return np.concatenate(hashes).view(np.int64), np.concatenate(row_indices)


def _term_rate_matrix(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    words = Words.normalised(texts)
    hashes, row_indices = _extract_terms(words)
    columns = pd.Index(terms).get_indexer(hashes)
    flat_indices, counts = np.unique(
        (row_indices * len(terms) + columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(terms))
    rates = np.minimum(_RATE_WORDS * counts / (words.counts[rows] + _RATE_WORDS), 1)
    return SparseRows(rows, columns, rates, (len(texts), len(terms)))


def _document_frequencies(batch: pa.RecordBatch) -> dict:
    hashes, row_indices = _extract_terms(Words.normalised(batch["text"]))
    codes, terms = pd.factorize(hashes)
    rows, codes = np.divmod(pd.unique(row_indices * len(terms) + codes), len(terms))
    is_positive = batch["positive"].to_numpy(zero_copy_only=False)[rows]
    positives, unlabelled = (
        np.bincount(codes[mask], minlength=len(terms))
        for mask in (is_positive, ~is_positive)
    )
    return {"term": terms, "positives": positives, "unlabelled": unlabelled}


def _select_discriminative_terms(
    examples: DataFrame, n_positives: int, n_unlabelled: int, prior: float, limit: int
) -> np.ndarray:
    counts = map_batches(
        examples, _document_frequencies, "term long, positives long, unlabelled long"
    ).groupBy("term")
    expected = (F.sum("unlabelled") + 1) * (n_positives / (n_unlabelled + 2))
    observed = F.sum("positives")
    terms = counts.agg(
        ((observed - expected) / F.sqrt(expected)).alias("deviations"),
        ((observed > 1) & (prior * observed >= _MIN_PRECISION * expected)).alias(
            "is_precise"
        ),
    )
    terms = terms.where(F.col("is_precise") & (F.col("deviations") >= _MIN_Z_SCORE))
    return (
        terms.orderBy(F.desc("deviations"), "term")
        .limit(limit)
        .toArrow()["term"]
        .to_numpy()
    )


def _featurise_batch(batch: pa.RecordBatch, terms: np.ndarray) -> dict:
    rates = _term_rate_matrix(batch["text"], terms)
    offsets = pa.array(
        np.searchsorted(rates.rows, np.arange(batch.num_rows + 1)), pa.int32()
    )
    columns, values = (
        pa.ListArray.from_arrays(offsets, flat)
        for flat in (rates.columns, rates.values)
    )
    return {
        "doc_id": batch["doc_id"],
        "positive": batch["positive"],
        "columns": columns,
        "values": values,
    }


def _collect_feature_matrix(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the feature matrix and positive mask to the driver, in a row order independent of partitioning."""
    schema = "doc_id long, positive boolean, columns array<long>, values array<double>"
    table = map_batches(
        examples, partial(_featurise_batch, terms=terms), schema
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("positive", "ascending")])
    entries = (
        pc.list_parent_indices(table["columns"]),
        *map(pc.list_flatten, (table["columns"], table["values"])),
    )
    return (
        SparseRows(*(array.to_numpy() for array in entries), (len(table), len(terms))),
        table["positive"].to_numpy(),
    )
