"""Score texts with an n-gram language model represented as a weighted backoff automaton.

The model uses Jelinek-Mercer interpolation: ``P(w | h) = (1 - b) * c(h w) / c(h) + b * P(w | h')``, where ``h'`` is
the history ``h`` without its first word. The recursion ends at add-one smoothed unigrams. The backoff weight ``b`` is
the Good-Turing probability of an unseen word, pooled over histories with the same length and a similar count.

In the automaton (Allauzen, Mohri and Roark, 2003), each history is a state, each observed n-gram is an arc, and ``b``
is the weight of the failure arc from ``h`` to ``h'``. The model is not pruned, so it grows with the corpus and is never
fully materialized: each block of texts fetches only the counts for the states and arcs that its texts can reach.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.llm.blocks import Blocks, Statistic, CorpusTotals
from pistelake.llm.documents import select_id_and_text
from pistelake.llm.words import (
    Words,
    sizes_to_offsets,
    positions_in_runs,
    rolling_hashes,
)
from pistelake.llm.workers import short_lived_shuffles

# Sentinel hash for the end-of-text token, which also serves as the history of a text's first word.
_END_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)
_COUNT_CLASSES = 64
_LANE_TOKENS = 128
_ROOT_STATE = 0
_RESULT_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_texts(docs: DataFrame, train_on: Column, order: int = 3) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows matching ``train_on``, then score all rows.

    To train on one corpus and score another, pass their union. Texts are tokenised on ASCII whitespace, with A-Z
    lowercased and one end token appended. Tokens are identified by 64-bit hashes.

    Returns ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    text's log10 probability under the full model (``score``) and under add-one unigrams only (``unigram_score``).

    A null or empty text consists of just the end token. A null ``train_on`` is treated as false. IDs are passed
    through, so they may be null or duplicated, and every duplicate row counts in training. With no training rows,
    every score is 0. Other columns are ignored, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    blocks = Blocks(
        select_id_and_text(docs, F.coalesce(train_on, F.lit(False)).alias("trained_on"))
    )
    statistics = [
        Statistic(partial(_extract_ngrams, length=length), [np.add])
        for length in range(1, order + 1)
    ]
    counts = [(statistic, blocks.aggregate(statistic)) for statistic in statistics]
    vocab_size = counts[0][1].agg(F.sum("distinct_keys")).first()[0] or 0

    cell_stats = blocks.apply(
        _count_smoothing_stats, counts, "cell long, tokens long, singletons long"
    ).groupBy("cell")
    token_counts, singleton_counts = np.zeros((2, order, _COUNT_CLASSES), np.int64)
    with short_lived_shuffles(docs.sparkSession):
        for cell, *sums in cell_stats.sum("tokens", "singletons").collect():
            token_counts.flat[cell], singleton_counts.flat[cell] = sums
    train_tokens = int(token_counts[0].sum())
    smoothing = Smoothing(
        train_tokens + vocab_size + 1, (singleton_counts + 1) / (token_counts + 2)
    )

    scores = blocks.apply(
        partial(_score_batch, smoothing=smoothing), counts, _RESULT_SCHEMA
    )
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


class Smoothing(NamedTuple):
    """Smoothing parameters: the add-one unigram denominator, and backoff weights by history length and count class."""

    unigram_total: int
    backoff: np.ndarray


class Ngrams(NamedTuple):
    """A block's distinct n-grams of one length. ``history`` and ``suffix`` are indices into the (n-1)-grams."""

    count: np.ndarray
    count_in_block: np.ndarray
    last_token: np.ndarray
    history: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """Weighted automaton over the given n-grams. States are ordered by history length; state 0 is the empty history."""

    def __init__(self, levels: Sequence[Ngrams], smoothing: Smoothing, end_token: int):
        self._order = len(levels)
        self._alphabet = len(levels[0].count)
        self._end_token = end_token
        state_offsets = sizes_to_offsets([1, *(len(level.count) for level in levels)])
        start_state = state_offsets[1] + end_token if self._order > 1 else _ROOT_STATE
        arc_keys, weights, targets = [], [], []
        failure_targets = [[_ROOT_STATE]]
        failure_weights = [[1 / smoothing.unigram_total]]

        for depth, level in enumerate(levels):
            if depth == 0:
                probability = (level.count + 1) / smoothing.unigram_total
            else:
                history_count = np.maximum(levels[depth - 1].count[level.history], 1)
                backoff = failure_weights[depth][level.history]
                probability = (
                    1 - backoff
                ) * level.count / history_count + backoff * probability[level.suffix]
            suffix_states = state_offsets[depth] + level.suffix
            seen = np.flatnonzero(level.count)
            if depth + 1 < self._order:
                failure_targets.append(suffix_states)
                failure_weights.append(
                    smoothing.backoff[depth + 1, _count_class(level.count)]
                )
            next_states = (
                state_offsets[depth + 1] + seen
                if depth + 1 < self._order
                else suffix_states[seen]
            )
            arc_keys.append(
                (state_offsets[depth] + level.history[seen]) * self._alphabet
                + level.last_token[seen]
            )
            weights.append(np.log10(probability[seen]))
            targets.append(
                np.where(level.last_token[seen] == end_token, start_state, next_states)
            )

        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failure_weights = np.log10(np.concatenate(failure_weights))
        self._failure_targets = np.concatenate(failure_targets)

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one token each, backing off as needed, and return the log10 probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._alphabet + tokens[pending]
            )
            matched = pending[arcs >= 0]
            unmatched = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            log_probs[unmatched] += self._failure_weights[states[unmatched]]
            # The root's failure arc consumes any out-of-vocabulary token.
            pending = unmatched[states[unmatched] != _ROOT_STATE]
            states[unmatched] = self._failure_targets[states[unmatched]]
        return log_probs

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token of the concatenated texts in a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so the stream is split into lanes that advance in
        lockstep. Each lane reads that many preceding tokens as a warm-up to reach its initial state.
        """
        warmup = self._order - 1
        stream = np.pad(
            tokens,
            (warmup, -len(tokens) % _LANE_TOKENS),
            constant_values=self._end_token,
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        log_probs = [
            self.step(states, stream[lane_starts + offset])
            for offset in range(warmup + _LANE_TOKENS)
        ]
        return np.stack(log_probs[warmup:], axis=1).ravel()[: len(tokens)]


class _Tokens:
    """The concatenated tokens of all texts in a block."""

    def __init__(self, batch: pa.RecordBatch):
        words = Words.split(pc.ascii_lower(batch["text"]))
        self.counts = words.counts + 1
        self._hashes = np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH)
        self._positions = positions_in_runs(self.counts)
        self._trained_on = np.repeat(
            batch["trained_on"].to_numpy(zero_copy_only=False), self.counts
        )

    def ngrams(self, length: int) -> tuple:
        """Return each n-gram's end index, hash and training flag. It may start with the previous text's end token."""
        ends = np.flatnonzero(self._positions >= length - 2)
        hashes = rolling_hashes(
            np.concatenate([np.full(length - 1, _END_TOKEN_HASH), self._hashes]), length
        )
        return ends, hashes[ends], [self._trained_on[ends]]

    def numbered(
        self, totals: Sequence[CorpusTotals]
    ) -> tuple[np.ndarray, list[Ngrams]]:
        """Return the tokens encoded as unigram IDs, and the n-grams of each length with their training counts."""
        levels = []
        id_by_end = np.zeros(len(self._hashes), np.int32)
        for length, corpus_totals in enumerate(totals, 1):
            ends, hashes, (trained_on,) = self.ngrams(length)
            ngram_ids, (count,) = corpus_totals.of(hashes, [trained_on])
            if length == 1:
                token_ids = ngram_ids
            end_idx = np.empty(len(count), np.int64)
            end_idx[ngram_ids] = ends
            block_count = np.bincount(ngram_ids[trained_on], minlength=len(count))
            # For the first token, index -1 wraps to the block's last token, which is always an end token.
            levels.append(
                Ngrams(
                    count,
                    block_count,
                    token_ids[end_idx],
                    id_by_end[end_idx - 1],
                    id_by_end[end_idx],
                )
            )
            id_by_end[ends] = ngram_ids
        return token_ids, levels


def _count_class(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts)[1]


def _extract_ngrams(batch: pa.RecordBatch, length: int) -> tuple:
    return _Tokens(batch).ngrams(length)[1:]


def _count_smoothing_stats(batch: pa.RecordBatch, *totals: CorpusTotals) -> dict:
    """Count training tokens and singleton n-grams, grouped by the length and count class of their history."""
    _, levels = _Tokens(batch).numbered(totals)
    token_counts, singleton_counts, history_counts = [], [], np.zeros(1)
    for level in levels:
        classes = _count_class(history_counts)[level.history]
        token_counts.append(np.bincount(classes, level.count_in_block, _COUNT_CLASSES))
        singleton_counts.append(
            np.bincount(
                classes, level.count_in_block * (level.count == 1), _COUNT_CLASSES
            )
        )
        history_counts = level.count
    token_counts, singleton_counts = (
        np.concatenate(c).astype(np.int64) for c in (token_counts, singleton_counts)
    )
    cells = np.flatnonzero(token_counts)
    return {
        "cell": cells,
        "tokens": token_counts[cells],
        "singletons": singleton_counts[cells],
    }


def _score_batch(
    batch: pa.RecordBatch, *totals: CorpusTotals, smoothing: Smoothing
) -> dict:
    stream = _Tokens(batch)
    token_ids, levels = stream.numbered(totals)
    starts = sizes_to_offsets(stream.counts)[:-1]
    unigram_counts = levels[0].count[token_ids]
    return {
        "doc_id": batch["doc_id"],
        "trained_on": batch["trained_on"],
        "n_tokens": stream.counts,
        "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(
            np.log10((unigram_counts + 1) / smoothing.unigram_total), starts
        ),
        "score": np.add.reduceat(
            BackoffAutomaton(levels, smoothing, token_ids[-1]).traverse(token_ids),
            starts,
        ),
    }
