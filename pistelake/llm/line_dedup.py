"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and licence notices."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.llm import bloom
from pistelake.llm.documents import (
    WHITE_SPACE,
    document_key,
    select_id_and_text,
    with_document_key,
    sanitised_text,
)
from pistelake.llm.words import run_starts
from pistelake.llm.workers import (
    array_function,
    map_batches,
    prepare_workers,
    short_lived_shuffles,
)
from pistelake.operators.joins import lookup_join
from pistelake.sources.scratch import ScratchSpace, materialize

# 64 MB, enough for about 25 million distinct duplicated lines.
MAX_BROADCAST_CELLS = 1 << 23

_LINES_PER_CELL = 4
# At this density, the folded seen-twice filter has a false positive rate of up to 1%.
_REPEATS_PER_FOLDED_CELL = 3
_FILTERS = "cell long, once long, twice long"


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Drop lines whose deduplication key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. The key is the line with ASCII whitespace trimmed and A-Z lowercased. Blank lines
    are always kept. ``keep_first`` keeps each key's first occurrence in the document with the smallest ID.

    Returns ``doc_id``, ``n_lines`` (before deduplication), ``n_dropped`` and the remaining ``text``.

    A null or empty text counts as one blank line. Rows with the same ID and text count as one document, but each gets
    an output row. Null IDs sort last, and ties between IDs are broken by a hash of the text. Other columns are ignored,
    and empty input returns no rows.
    """
    df = _with_dropped_lines(select_id_and_text(docs), min_documents, keep_first)
    return df.select(
        "row.doc_id",
        F.size(_split_lines(F.col("row.text"))).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
        _remaining_text().alias("text"),
    )


def remove_common_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = True
) -> DataFrame:
    """Deduplicate the lines of ``text`` as in ``dedup_lines``, preserving all other columns of ``docs``.

    A text with no dropped lines is unchanged, even if it is null. Documents that become blank are filtered out.
    """
    df = _with_dropped_lines(docs, min_documents, keep_first).withColumn(
        "rest", _remaining_text()
    )
    df = df.filter(F.col("dropped").isNull() | (_strip_whitespace(F.col("rest")) != ""))
    return df.select(F.col("row").withField("text", F.col("rest")).alias("row")).select(
        "row.*"
    )


def find_common_lines(
    docs: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return each affected ``document`` with the zero-based indices of its ``dropped`` lines.

    Only candidates that pass the seen-twice Bloom filter are aggregated. They are grouped by key rather than by hash,
    so a false positive costs one extra shuffled row but never causes a line to be dropped.
    """
    if min_documents < 2:
        raise ValueError("a line must be in at least two documents to be a repeat")
    spark = prepare_workers(docs.sparkSession)
    with ScratchSpace(spark) as scratch, short_lived_shuffles(spark):
        key = F.translate("line", string.ascii_uppercase, string.ascii_lowercase).alias(
            "key"
        )
        candidates = scratch.write(
            find_duplicate_candidates(docs, scratch).select("document", "number", key)
        )
        position = F.struct("document", "number")
        first_per_doc = candidates.groupBy("key", "document").agg(
            F.min("number").alias("number")
        )
        key_stats = first_per_doc.groupBy("key").agg(
            F.count("*").alias("documents"), F.min(position).alias("first")
        )
        dropped = lookup_join(
            candidates, key_stats.filter(F.col("documents") >= min_documents), ["key"]
        )
        if keep_first:
            dropped = dropped.filter(position != F.col("first"))
        return materialize(
            dropped.groupBy("document").agg(F.collect_set("number").alias("dropped"))
        )


def find_duplicate_candidates(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``document``, ``number`` and the trimmed ``line`` for all duplicated lines, plus a few false positives.

    Each task inserts its lines into a seen-once and a seen-twice Bloom filter, and the pairs are merged cell by cell.
    The filters are sized from the line count, which keeps the false positive rate low for any corpus.

    The seen-twice filter is sparse, so it is folded to a bounded size and broadcast. Lines that it rules out are never
    shuffled. If there are too many duplicates for that size, the remaining lines are also joined to the full filter.
    """
    lines = docs.select(document_key(), sanitised_text())
    lines = lines.select(
        "document", F.posexplode(_split_lines(F.col("text"))).alias("number", "line")
    )
    lines = lines.withColumn("line", _strip_whitespace(F.col("line"))).filter(
        F.col("line") != ""
    )
    # Unicode lowercasing is much faster than lowercasing only A-Z, and equal keys still get equal hashes.
    lines = lines.withColumn("hash", F.xxhash64(F.lower("line")))

    hashes = scratch.write(lines.select("hash"))
    n_cells = bloom.round_up_to_power_of_two(hashes.count() // _LINES_PER_CELL)
    cell = bloom.cell_index(F.col("hash"), n_cells)
    mask = bloom.bit_mask(F.col("hash"))
    entries = hashes.select(
        cell.alias("cell"), mask.alias("once"), F.lit(0).cast("long").alias("twice")
    )
    partial_filters = (
        map_batches(entries, _merge_cells, _FILTERS)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    filters = partial_filters.mapInArrow(_merge_sorted_batches, _FILTERS)
    seen_twice = scratch.write(
        filters.filter(bloom.can_match(F.col("twice"))).drop("once")
    )

    min_cells = seen_twice.count() // _REPEATS_PER_FOLDED_CELL
    lines = lines.filter(
        _might_contain(
            seen_twice,
            bloom.round_up_to_power_of_two(min(min_cells, MAX_BROADCAST_CELLS)),
        )
    )
    if min_cells > MAX_BROADCAST_CELLS:
        # Use an outer join so that Spark does not infer a filter that would hash each line a second time.
        joined = lines.join(seen_twice, cell == F.col("cell"), "left")
        lines = joined.filter(F.zeroifnull("twice").bitwiseAND(mask) == mask)
    return lines.select("document", "number", "line")


def _might_contain(seen_twice: DataFrame, n_cells: int) -> Column:
    """Test each line's ``hash`` against a broadcast copy of the Bloom filter, folded to ``n_cells`` cells."""
    spark = seen_twice.sparkSession
    bc = spark.sparkContext.broadcast(
        bloom.collect_folded_filter(seen_twice, F.col("cell"), F.col("twice"), n_cells)
    )

    def probe_filter(hashes: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(hashes), bool)
        is_candidate[
            bloom.probable_members(bc.value, hashes.to_numpy().view(np.uint64))
        ] = True
        return pa.array(is_candidate)

    return array_function(spark, probe_filter, "boolean")("hash")


def _merge_cells(parts: pa.RecordBatch) -> dict:
    """Merge partial filter cells by cell index. A bit set in two ``once`` masks is also set in ``twice``."""
    cells, once, twice = (np.array(column) for column in parts.sort_by("cell").columns)
    starts = run_starts(cells)
    pos_in_run = np.arange(len(cells)) - np.repeat(
        starts, np.diff(starts, append=len(cells))
    )
    for level in range(int(pos_in_run.max()).bit_length()):
        right = np.flatnonzero(pos_in_run % (2 << level) == 1 << level)
        left = right - (1 << level)
        twice[left] |= twice[right] | (once[left] & once[right])
        once[left] |= once[right]
    return {"cell": cells[starts], "once": once[starts], "twice": twice[starts]}


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge batches sorted by cell. Each batch's last cell is carried over because it may span a batch boundary."""
    carry = []
    for batch in batches:
        merged = pa.record_batch(
            _merge_cells(pa.concat_batches([*carry, batch])), batch.schema
        )
        carry = [merged[-1:]]
        yield merged[:-1]
    yield from carry


def _with_dropped_lines(
    docs: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    return with_document_key(docs).join(
        find_common_lines(docs, min_documents, keep_first), "document", "left"
    )


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(indices, lambda idx: lines[idx]), "\n")

    # Wrap the lines in a single-element array so that the text is split once rather than once per line.
    rewritten = F.transform(
        F.array(_split_lines(F.col("row.text"))), join_remaining_lines
    )[0]
    return F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(rewritten)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))
