"""Detect training documents that contain verbatim or edited copies of benchmark items."""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.llm import bloom
from pistelake.llm.documents import (
    DOCUMENT_TYPE,
    document_key,
    with_document_key,
    sanitised_text,
)
from pistelake.llm.words import Words, to_list_array, sizes_to_offsets
from pistelake.llm.workers import array_function, map_batches, short_lived_shuffles
from pistelake.operators.joins import lookup_join
from pistelake.sources.scratch import ScratchSpace, materialize

# Alignment scoring: the reward for a matching word, and the penalties for a substitution and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1
# The minimum overlap, in words, that counts as evidence of contamination.
MIN_OVERLAP_WORDS = 8
# An overlap of this many words is a leak regardless of item length (Brown et al., 2020).
CONCLUSIVE_OVERLAP_WORDS = 13

# An n-gram is template text if its item frequency exceeds this multiple of the median for the item's words.
_TEMPLATE_SPREAD = 20
# The Bloom filter that drops most n-grams before the join is capped at 32 MB. Saturating it only adds false positives.
_CELLS_PER_NGRAM, _MAX_CELLS = 16, 1 << 22


def check_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seed_words: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Check whether each row of ``docs_df`` contains an item (``item_id``, ``text``) from ``benchmark_df``.

    Words are compared ignoring case and punctuation. Passages are joined to items on n-grams of ``seed_words`` words,
    regardless of document frequency, and each candidate pair is scored with Smith-Waterman. Its ``similarity`` is its
    score divided by that of a verbatim copy. A pair is a leak if its similarity reaches ``min_similarity`` and its
    score reaches that of ``MIN_OVERLAP_WORDS`` matching words or of the whole item. It is also a leak, regardless of
    similarity, if its score reaches that of ``CONCLUSIVE_OVERLAP_WORDS`` matching words.

    The last rule does not apply to matches on template text alone: a minor part of an item, such as an instruction,
    shared by many otherwise different items. Text shared by near-duplicate items, such as one passage with many
    questions, is not a template.

    Returns ``doc_id``, ``contaminated`` and the leaked item count ``n_items``. For the most similar item, also returns
    its ``item_id``, ``similarity`` and the ``start`` and ``end`` word offsets of the match (zero-based, end exclusive).

    Texts that are null, empty or shorter than a seed match nothing. Items are deduplicated by text, keeping the
    smallest id, and similarity ties are also broken by smallest id. Ids may be null or duplicated. Other columns are
    ignored. An empty ``docs_df`` produces no rows, and an empty benchmark leaves all documents clean.
    """
    leaks_df = _find_leaks(docs_df, benchmark_df, seed_words, min_similarity)
    best = F.min(
        F.struct(-F.col("similarity"), "item_id", "similarity", "start", "end")
    ).alias("best")
    summary_df = leaks_df.groupBy("document").agg(F.count("*").alias("n_items"), best)
    return lookup_join(
        docs_df.select(document_key()), summary_df, ["document"], "left"
    ).select(
        "document.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        *(f"best.{name}" for name in ("item_id", "similarity", "start", "end")),
    )


def remove_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seed_words: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs_df`` that ``check_contamination`` reports as clean, unchanged."""
    leaks_df = _find_leaks(docs_df, benchmark_df, seed_words, min_similarity)
    return (
        with_document_key(docs_df)
        .join(leaks_df, "document", "left_anti")
        .select("row.*")
    )


def smith_waterman(
    item: np.ndarray, passage: np.ndarray, through: np.ndarray | None = None
) -> tuple[int, int, int]:
    """Return the score of the best local alignment of two sequences, and its start and end in ``passage``.

    ``through`` is an optional mask over the n-grams of ``item``. If given, only alignments that fully match a flagged
    n-gram are considered.

    Each row of the scoring matrix is vectorised, with a running maximum for horizontal gaps. Each cell stores its score
    times ``scale`` plus the start column of its alignment, which avoids a traceback.
    """
    scale = len(passage) + 1
    initial_row = row = best = np.arange(scale)
    gap_costs = initial_row * (GAP * scale)
    # A second matrix tracks alignments that have matched a flagged n-gram. New alignments cannot start in it.
    anchored_row = unreachable = np.full(scale, -(MATCH * len(item) + 1) * scale)
    run_lengths = np.zeros(scale, np.int64)

    def compute_next_row(
        prev_row: np.ndarray, scores: np.ndarray, floor: np.ndarray
    ) -> np.ndarray:
        cells = np.maximum(prev_row - GAP * scale, floor)
        np.maximum(cells[1:], prev_row[:-1] + scores, out=cells[1:])
        return np.maximum.accumulate(cells + gap_costs) - gap_costs

    for index, word in enumerate(item):
        scores = np.where(passage == word, MATCH * scale, -MISMATCH * scale)
        eligible_row = row = compute_next_row(row, scores, initial_row)
        if through is not None:
            width = len(item) - len(through) + 1
            run_lengths[1:] = np.where(scores > 0, run_lengths[:-1] + 1, 0)
            is_anchor = (run_lengths >= width) & through[max(index - width + 1, 0)]
            eligible_row = anchored_row = compute_next_row(
                anchored_row, scores, np.where(is_anchor, row, unreachable)
            )
        best = np.maximum(best, eligible_row)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end


def score_upper_bounds(items: pa.Array, passages: pa.Array) -> np.ndarray:
    """Return an upper bound on the alignment score for each pair of word code lists.

    The bound is the passage's maximum subarray score when any word present in the item counts as a match. It takes one
    pass over all pairs and prunes those that only share a common phrase before alignment.
    """

    def flatten_with_pair_ids(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pair_ids = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        return pair_ids, pair_ids << 32 | lists.flatten().to_numpy().view(np.uint32)

    pair_ids, passage_keys = flatten_with_pair_ids(passages)
    item_keys = np.append(
        np.sort(flatten_with_pair_ids(items)[1]), np.iinfo(np.int64).max
    )
    scores = np.where(
        item_keys[np.searchsorted(item_keys, passage_keys)] == passage_keys,
        MATCH,
        -min(MISMATCH, GAP),
    )
    # Start each passage's prefix sums below all earlier ones so that no subarray crosses a passage boundary.
    prefix_sums = sizes_to_offsets(scores)[:-1] - pair_ids * (MATCH * len(scores))
    upper_bounds = np.zeros(len(passages), np.int64)
    np.maximum.at(
        upper_bounds,
        pair_ids,
        prefix_sums + scores - np.minimum.accumulate(prefix_sums),
    )
    return upper_bounds


def find_candidate_passages(hits_df: DataFrame) -> DataFrame:
    """Return the word ranges, from ``first`` up to ``last``, where a ``document`` may contain a copy of an ``item``.

    ``hits_df`` holds the ``position`` of each seed and the ``n_words`` of its item. Seeds are merged into one passage
    only if their context windows overlap, so alignment cost depends on the seeds and not on the distance between them.
    """
    # A gap this long would cancel out the maximum possible alignment score.
    radius = F.col("n_words") * (1 + MATCH // GAP)

    def find_boundaries(direction: int) -> Column:
        def has_no_neighbour(position: Column, index: Column) -> Column:
            return F.coalesce(
                F.abs(F.get("positions", index + direction) - position) > 2 * radius,
                F.lit(True),
            )

        return F.filter("positions", has_no_neighbour)

    positions = F.sort_array(F.collect_set("position")).alias("positions")
    spans = F.inline(F.arrays_zip(find_boundaries(-1), find_boundaries(1))).alias(
        "first_seed", "last_seed"
    )
    df = (
        hits_df.groupBy("document", "item", "n_words")
        .agg(positions)
        .select("document", "item", "n_words", spans)
    )
    first = F.greatest(F.col("first_seed") - radius, F.lit(0))
    last = F.col("last_seed") + radius
    return df.select("document", "item", first.alias("first"), last.alias("last"))


def _find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, seed_words: int, min_similarity: float
) -> DataFrame:
    """Return ``document``, ``item_id``, ``similarity``, ``start`` and ``end`` for each leak's earliest best match."""
    if not 1 <= seed_words <= MIN_OVERLAP_WORDS:
        raise ValueError(f"a seed must have 1 to {MIN_OVERLAP_WORDS} words")
    spark = docs_df.sparkSession
    texts_df = docs_df.select(document_key(), sanitised_text())
    with ScratchSpace(spark) as scratch, short_lived_shuffles(spark):
        items_df = scratch.write(_tokenise_benchmark(benchmark_df, seed_words))
        seeds_df = scratch.write(_build_seed_index(items_df))
        item_counts = F.sort_array(F.collect_list(F.struct("position", "sharers")))[
            "sharers"
        ].alias("sharers")
        items_df = scratch.write(
            items_df.drop("ngrams").join(
                seeds_df.groupBy("item").agg(item_counts), "item"
            )
        )
        probe = partial(
            _find_seed_hits, wanted=_broadcast_bloom_filter(seeds_df), width=seed_words
        )
        schema = f"document {DOCUMENT_TYPE}, words array<int>, hits array<struct<position: long, ngram: long>>"
        hit_docs_df = scratch.write(map_batches(texts_df, probe, schema))

        pairs = find_candidate_passages(
            _join_hits_to_items(
                hit_docs_df.select("document", F.inline("hits")), seeds_df
            )
        )
        passage = F.slice(
            "words",
            (F.col("first") + 1).cast("int"),
            (F.col("last") - F.col("first")).cast("int"),
        )
        passages_df = pairs.join(hit_docs_df, "document").select(
            "document", "item", "first", passage.alias("passage")
        )
        align = array_function(
            spark, _align_pairs, "struct<score: long, start: long, end: long>"
        )
        similar_overlap = F.least(
            F.greatest(F.col("n_words") * min_similarity, F.lit(MIN_OVERLAP_WORDS)),
            "n_words",
        )
        min_overlap = F.least(similar_overlap, F.lit(CONCLUSIVE_OVERLAP_WORDS))
        alignment = align("words", "passage", "sharers", min_overlap, similar_overlap)
        aligned_df = passages_df.join(items_df, "item").withColumn(
            "alignment", alignment
        )

        overlap = F.col("alignment.score") / MATCH
        start, end = (
            (F.col("first") + F.col("alignment")[bound]).alias(bound)
            for bound in ("start", "end")
        )
        best = F.min(
            F.struct(
                -overlap, end, start, (overlap / F.col("n_words")).alias("similarity")
            )
        ).alias("best")
        matches_df = aligned_df.filter(overlap >= min_overlap)
        leaks_df = matches_df.groupBy("document", "item", "item_id").agg(best)
        return materialize(
            leaks_df.select(
                "document", "item_id", "best.similarity", "best.start", "best.end"
            )
        )


def _tokenise_benchmark(benchmark_df: DataFrame, width: int) -> DataFrame:
    def tokenise_batch(batch: pa.RecordBatch) -> dict:
        words = Words.normalised(batch["text"])
        return {
            "item": batch["item"],
            "item_id": batch["item_id"],
            "n_words": words.counts,
            "words": _word_codes(words),
            "ngrams": to_list_array(
                words.windows(width)[1].view(np.int64),
                np.maximum(words.counts - width + 1, 0),
            ),
        }

    deduped_df = benchmark_df.groupBy(sanitised_text()).agg(
        F.min("item_id").alias("item_id")
    )
    schema = f"item long, item_id {deduped_df.dtypes[1][1]}, n_words long, words array<int>, ngrams array<long>"
    return map_batches(
        deduped_df.withColumn("item", F.xxhash64("text")), tokenise_batch, schema
    )


def _build_seed_index(items_df: DataFrame) -> DataFrame:
    """Build an index with one row per ``ngram`` of each ``item``, including its ``position`` and item's ``n_words``.

    ``family`` identifies the set of items that contain the n-gram, ``sharers`` is their count and ``shortest`` is their
    minimum length. Frequent n-grams are not dropped, because leaks make them common in documents and near-duplicate
    items make them common in the benchmark.
    """
    ngrams_df = items_df.select(
        "item", "n_words", F.posexplode("ngrams").alias("position", "ngram")
    )
    items_by_ngram = ngrams_df.drop("position").distinct().groupBy("ngram")
    families_df = items_by_ngram.agg(
        F.bit_xor("item").alias("family"),
        F.count("*").alias("sharers"),
        F.min("n_words").alias("shortest"),
    )
    return lookup_join(ngrams_df, families_df, ["ngram"])


def _join_hits_to_items(hits_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Join the hits that delimit passages to every ``item`` that contains their n-gram.

    Text shared by several items is seeded once per ``family``. Hits within one item length of each other belong to the
    same passage, so only the first and last are kept before the family is expanded to its items.
    """
    hits_df = lookup_join(
        hits_df, seeds_df.select("ngram", "family", "shortest").distinct(), ["ngram"]
    )
    buckets = hits_df.groupBy(
        "document", "family", F.floor(F.col("position") / F.col("shortest"))
    )
    bounds_df = buckets.agg(
        F.array_distinct(F.array(F.min("position"), F.max("position"))).alias(
            "positions"
        )
    )
    item_hits_df = lookup_join(
        bounds_df, seeds_df.select("family", "item", "n_words").distinct(), ["family"]
    )
    return item_hits_df.select(
        "document", "item", "n_words", F.explode("positions").alias("position")
    )


def _broadcast_bloom_filter(ngrams_df: DataFrame) -> Broadcast:
    n_cells = min(_CELLS_PER_NGRAM * ngrams_df.count() + 1, _MAX_CELLS)
    return ngrams_df.sparkSession.sparkContext.broadcast(
        bloom.collect_filter(ngrams_df, F.col("ngram"), n_cells)
    )


def _find_seed_hits(batch: pa.RecordBatch, wanted: Broadcast, width: int) -> dict:
    """Return the documents with n-grams that pass the Bloom filter ``wanted``, with their words and hit positions."""
    words = Words.normalised(batch["text"])
    starts, hashes = words.windows(width)
    matches = bloom.probable_members(wanted.value, hashes)
    starts = starts[matches]
    hashes = hashes[matches].view(np.int64)
    row_indices, counts = np.unique(words.owners[starts], return_counts=True)
    hits = pa.StructArray.from_arrays(
        [starts - words.offsets[words.owners[starts]], hashes], ["position", "ngram"]
    )
    return {
        "document": batch["document"].take(row_indices),
        "words": _word_codes(words).take(row_indices),
        "hits": to_list_array(hits, counts),
    }


def _word_codes(words: Words) -> pa.Array:
    """Truncate each word's hash to 32 bits, which is enough to compare the few words in one pair."""
    return to_list_array(words.hashes.astype(np.int32), words.counts)


def _align_pairs(
    items: pa.Array,
    passages: pa.Array,
    sharers: pa.Array,
    needed: pa.Array,
    similar: pa.Array,
) -> pa.Array:
    """Return the best alignment of each pair, or zeros if it cannot reach the score of ``needed`` matching words.

    An alignment that scores less than ``similar`` matching words must match more than just the item's template.
    """
    alignments = np.zeros((3, len(items)), np.int64)
    needed = MATCH * needed.to_numpy()
    similar = MATCH * similar.to_numpy()
    for pair in np.flatnonzero(score_upper_bounds(items, passages) >= needed):
        item = items[pair].values.to_numpy()
        passage = passages[pair].values.to_numpy()
        alignments[:, pair] = smith_waterman(item, passage)
        if needed[pair] <= alignments[0, pair] < similar[pair]:
            is_template = _find_template_ngrams(
                sharers[pair].values.to_numpy(), len(item)
            )
            if is_template.any():
                alignments[:, pair] = smith_waterman(
                    item, passage, through=~is_template
                )
    return pa.StructArray.from_arrays(list(alignments), ["score", "start", "end"])


def _find_template_ngrams(sharers: np.ndarray, n_words: int) -> np.ndarray:
    """Return a mask of an item's template n-grams, which cover less than half of its words.

    ``sharers`` holds the number of items that contain each n-gram.
    """
    width = n_words - len(sharers) + 1
    word_frequencies = sliding_window_view(np.pad(sharers, width - 1), width).max(
        axis=1
    )
    return sharers > _TEMPLATE_SPREAD * np.sort(word_frequencies)[n_words // 2]
