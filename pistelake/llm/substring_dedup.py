"""Substring deduplication: remove passages that already appear in an earlier document."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pistelake.llm.blocks import Blocks, Statistic, CorpusTotals
from pistelake.llm.documents import select_id_and_text
from pistelake.llm.words import Words, to_list_array

_MAX_DOC_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, min_occurrences: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Each sliding window gets a Rabin-Karp hash, and the count and minimum id per hash are aggregated over the corpus.
    A window is removed if it occurs at least ``min_occurrences`` times and its document id is not that minimum.
    Overlapping or adjacent windows merge into maximal intervals. All windows are evaluated against the original input.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` intervals of word positions (zero-based, end
    exclusive), and the ``text`` of the remaining words joined by single spaces.

    Words are split on ASCII whitespace and compared without normalisation using 64-bit hashes: among n distinct
    windows, each has a collision probability of n / 2**64. Null, empty and short texts have no windows, so nothing is
    removed from them. Rows with the same id are not deduplicated against each other, and null ids sort last. Other
    columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def extract_window_stats(batch: pa.RecordBatch):
        return _hash_windows(batch, Words.split(batch["text"]), window)[1:]

    blocks = Blocks(select_id_and_text(docs))
    count_and_min_id = Statistic(extract_window_stats, [np.add, np.minimum])
    dedup_batch = partial(
        _remove_duplicate_windows, window=window, min_occurrences=min_occurrences
    )
    return blocks.apply(
        dedup_batch,
        [(count_and_min_id, blocks.aggregate(count_and_min_id))],
        _RESULT_SCHEMA,
    )


def _hash_windows(batch: pa.RecordBatch, words: Words, window: int) -> tuple:
    """Return each window's start, hash, and inputs to the per-hash count and minimum id aggregates."""
    starts, hashes = words.windows(window)
    ids = batch["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[words.owners[starts]]
    return starts, hashes, (np.ones(len(ids), np.int8), ids)


def _remove_duplicate_windows(
    batch: pa.RecordBatch, totals: CorpusTotals, window: int, min_occurrences: int
) -> dict:
    words = Words.split(batch["text"])
    starts, hashes, (ones, ids) = _hash_windows(batch, words, window)
    indices, (occurrences, min_ids) = totals.of(hashes, (ones, ids))
    is_removed = words.covered(
        starts[(occurrences[indices] >= min_occurrences) & (min_ids[indices] < ids)],
        window,
    )
    n_removed = words.totals(is_removed)
    remaining_words = to_list_array(
        words.values.filter(~is_removed).cast(pa.string()), words.counts - n_removed
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": _removed_intervals(words, is_removed),
        "text": pc.binary_join(remaining_words, " "),
    }


def _removed_intervals(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the maximal intervals of consecutive removed words in each text."""
    continues_run = np.zeros(len(is_removed) + 1, bool)
    continues_run[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_run[words.offsets] = False
    is_start = is_removed & ~continues_run[:-1]
    is_end = is_removed & ~continues_run[1:]
    text_offsets = words.offsets[words.owners[is_start]]
    bounds = [
        np.flatnonzero(is_start) - text_offsets,
        np.flatnonzero(is_end) + 1 - text_offsets,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), words.totals(is_start)
    )
