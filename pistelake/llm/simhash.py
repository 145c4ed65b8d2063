"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) bucketed by Golay-code keys."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pistelake.llm import golay
from pistelake.llm.documents import (
    DOCUMENT_TYPE,
    document_key,
    with_document_key,
    sanitised_text,
)
from pistelake.llm.words import Words, strings_to_buffers, positions_in_runs
from pistelake.llm.workers import map_batches, short_lived_shuffles
from pistelake.operators.graphs import connected_components
from pistelake.operators.groups import first_per_group
from pistelake.operators.joins import lookup_join
from pistelake.session import get_shuffle_partitions
from pistelake.sources.scratch import ScratchSpace, materialize

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_KEYS_PER_SHARD = 500_000
# A bucket is split when it holds more than this many sampled fingerprints.
_SAMPLED_PER_PART = 16


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are n-grams of ``shingle_words`` words; a shorter
    text is one shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the group. No matching pair is missed.

    Null or blank text has fingerprint 0 and is matched like any other. Duplicate rows each produce an output row. A
    null id belongs to its group but is not used as its label; a group of only null ids has a null ``component_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    members, representatives = _members_and_representatives(
        docs, shingle_words, max_distance
    )
    labelled = lookup_join(members, representatives, ["component"])
    return labelled.select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``near_duplicate_groups``, preserving all columns.

    Keeps the row with the smallest id, nulls last. Ties are broken by a hash of the text, then by the other columns.
    """
    _, canonical = _members_and_representatives(docs, shingle_words, max_distance)
    matched = with_document_key(docs).join(
        canonical.select(F.col("first").alias("document")), "document", "left_semi"
    )
    return first_per_group(
        matched, ["document"], [F.col("row").dropFields("text").cast("string")]
    ).select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = Words.split(pc.ascii_lower(texts))
    buffer, offsets = strings_to_buffers(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    rows = np.repeat(np.arange(len(texts)), n_shingles)
    starts = words.offsets[rows] + positions_in_runs(n_shingles)
    ends = np.minimum(starts + shingle_words, words.offsets[rows + 1])
    content = buffer.tobytes()
    bounds = zip(
        memoryview(offsets[starts]), memoryview(offsets[ends] - 1), strict=True
    )
    hashes = np.fromiter(
        (xxh64_intdigest(content[start:end], _SEED) for start, end in bounds),
        "<u8",
        len(rows),
    )

    # Building a histogram per byte takes 8 passes over the hashes instead of 64.
    histograms = (
        np.bincount(rows * 256 + byte, minlength=256 * len(texts))
        for byte in hashes[:, None].view("u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, part_size: int = 1_024
) -> DataFrame:
    """Return the connected ``component`` of each distinct ``fingerprint``. Omitted fingerprints are singletons.

    Fingerprints are bucketed by Golay key, and Hamming distances are verified within each bucket. Tasks emit only
    spanning edges, so a dense cluster of near duplicates produces about as many edges as it has members.

    Buckets with the same key prefix (``stem``) share a task, so a fingerprint is shuffled once per prefix, not per key.

    A skewed bucket, with more than about ``part_size`` fingerprints, is salted into parts, and keys with its prefix
    are shuffled individually. Edges within the parts connect most of a dense cluster, so only members outside the
    largest component are compared across parts. Skew is estimated from a sample, which affects how the work is
    partitioned but never which fingerprints end up connected.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the keys guarantee distances from 0 to {golay.MAX_DISTANCE}")
    spark = fingerprints.sparkSession
    with ScratchSpace(spark) as scratch, short_lived_shuffles(spark):
        distinct = scratch.write(fingerprints.select("fingerprint").distinct())
        sample = distinct.filter(
            F.pmod(F.xxhash64("fingerprint"), F.lit(part_size)) < _SAMPLED_PER_PART
        )
        n_parts = F.ceil(F.count("*") / min(_SAMPLED_PER_PART, part_size)).alias(
            "parts"
        )
        skewed_keys = scratch.write(
            _explode_bucket_keys(sample, max_distance)
            .groupBy("key")
            .agg(n_parts)
            .filter(F.col("parts") > 1)
        )

        # Each fingerprint expands to about 200 keys, so input size is a poor estimate of the workload.
        stems = _explode_key_prefixes(
            distinct.repartition(get_shuffle_partitions(spark), "fingerprint"),
            max_distance,
        )
        n_shards = max(
            distinct.count() * golay.MAX_KEYS // _KEYS_PER_SHARD,
            4 * get_shuffle_partitions(spark),
        )
        if skewed_keys.isEmpty():
            return _find_components(
                _edges_within_prefixes(stems, n_shards, max_distance)
            )

        skewed_stems = skewed_keys.select(
            F.shiftright("key", golay.SUFFIX_BITS).alias("stem")
        )
        keyed = _expand_to_bucket_keys(
            scratch.write(stems.join(skewed_stems, "stem", "left_semi")), max_distance
        )
        salt = F.zeroifnull(F.pmod(F.xxhash64("key", "fingerprint"), "parts"))
        keyed = keyed.join(skewed_keys, "key", "left").withColumn("part", salt)
        edges = _edges_within_prefixes(
            stems.join(skewed_stems, "stem", "left_anti"), n_shards, max_distance
        )
        components = _find_components(
            edges.union(_edges_within_parts(keyed, n_shards, max_distance))
        )

        members = scratch.write(
            _with_component(keyed.dropna(subset="parts"), components)
        )
        merged_components = connected_components(
            _edges_across_parts(members, max_distance)
        ).toDF("component", "united")
        relabelled = _with_component(distinct, components).join(
            merged_components, "component", "left"
        )
        return materialize(
            relabelled.select(
                "fingerprint", F.coalesce("united", "component").alias("component")
            )
        )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.distinct()).withColumnRenamed(
        "vertex", "fingerprint"
    )


def _edges_within_prefixes(
    stems: DataFrame, n_shards: int, max_distance: int
) -> DataFrame:
    def find_edges(shard: pa.Table) -> pa.Table:
        buckets = pa.table(_expand_prefixes_kernel(shard, max_distance)).rename_columns(
            ["bucket", "fingerprint"]
        )
        return _spanning_edges(buckets, max_distance)

    return stems.groupBy(F.pmod(F.xxhash64("stem"), F.lit(n_shards))).applyInArrow(
        find_edges, "a long, b long"
    )


def _edges_within_parts(
    keyed: DataFrame, n_shards: int, max_distance: int
) -> DataFrame:
    buckets = keyed.select(
        (F.col("key") + F.shiftleft("part", golay.KEY_BITS)).alias("bucket"),
        "fingerprint",
    )
    by_shard = buckets.groupBy(F.pmod(F.xxhash64("bucket"), F.lit(n_shards)))
    return by_shard.applyInArrow(
        lambda shard: _spanning_edges(shard, max_distance), "a long, b long"
    )


def _edges_across_parts(members: DataFrame, max_distance: int) -> DataFrame:
    """Find edges between components in skewed buckets. Each has an endpoint outside the bucket's largest component."""
    sizes = members.groupBy("key", "component").count().groupBy("key")
    largest = sizes.agg(
        F.max(F.struct("count", "component"))["component"].alias("main")
    )
    outside_largest = lookup_join(members, largest, ["key"]).filter(
        F.col("component") != F.col("main")
    )
    replicated = outside_largest.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    distance = F.bit_count(
        F.col("visitor.fingerprint").bitwiseXOR(F.col("host.fingerprint"))
    )
    pairs = (
        replicated.alias("visitor")
        .join(members.alias("host"), ["key", "part"])
        .filter(distance <= max_distance)
    )
    return pairs.select(
        F.col("visitor.component").alias("a"), F.col("host.component").alias("b")
    ).distinct()


def _with_component(fingerprints: DataFrame, components: DataFrame) -> DataFrame:
    labelled = fingerprints.join(components, "fingerprint", "left")
    return labelled.withColumn("component", F.coalesce("component", "fingerprint"))


def _members_and_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document``, ``fingerprint`` and ``component``, and each component's ``first`` document."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(batch: pa.RecordBatch) -> dict:
        return {
            "document": batch["document"],
            "fingerprint": compute_fingerprints(batch["text"], shingle_words),
        }

    texts = docs.select(document_key(), sanitised_text())
    fingerprints = materialize(
        map_batches(texts, hash_batch, f"document {DOCUMENT_TYPE}, fingerprint long")
    )
    members = _with_component(
        fingerprints, fingerprint_components(fingerprints, max_distance)
    )
    return members, members.groupBy("component").agg(F.min("document").alias("first"))


def _explode_bucket_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    return map_batches(
        fingerprints,
        partial(_bucket_keys_kernel, max_distance=max_distance),
        "key long, fingerprint long",
    )


def _bucket_keys_kernel(batch: pa.RecordBatch, max_distance: int) -> dict:
    fingerprints = batch["fingerprint"].to_numpy()
    keys, row_indices = golay.bucket_keys(fingerprints, max_distance)
    return {"key": keys, "fingerprint": fingerprints[row_indices]}


def _explode_key_prefixes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    return map_batches(
        fingerprints,
        partial(_key_prefixes_kernel, max_distance=max_distance),
        "stem long, fingerprint long",
    )


def _key_prefixes_kernel(batch: pa.RecordBatch, max_distance: int) -> dict:
    fingerprints = batch["fingerprint"].to_numpy()
    stems, row_indices = golay.key_prefixes(fingerprints, max_distance)
    return {"stem": stems, "fingerprint": fingerprints[row_indices]}


def _expand_to_bucket_keys(stems: DataFrame, max_distance: int) -> DataFrame:
    return map_batches(
        stems,
        partial(_expand_prefixes_kernel, max_distance=max_distance),
        "key long, fingerprint long",
    )


def _expand_prefixes_kernel(
    stems: pa.RecordBatch | pa.Table, max_distance: int
) -> dict:
    fingerprints = stems["fingerprint"].to_numpy()
    keys, row_indices = golay.expand_prefixes(
        stems["stem"].to_numpy(), fingerprints, max_distance
    )
    return {"key": keys, "fingerprint": fingerprints[row_indices]}


def _spanning_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    """Compare fingerprints within each bucket and link each to the smallest one in its shard-local component."""
    order = np.argsort(shard["bucket"].to_numpy())
    buckets = shard["bucket"].to_numpy()[order]
    fingerprints = shard["fingerprint"].to_numpy()[order]
    distinct, vertices = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    parents = np.arange(len(distinct))
    remaining_in_bucket = (
        np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
    )
    left = np.flatnonzero(remaining_in_bucket)
    for offset in range(1, remaining_in_bucket.max() + 1):
        left = left[remaining_in_bucket[left] >= offset]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        _union_trees(parents, vertices[matches], vertices[matches + offset])
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.table(
        {"a": distinct[non_roots], "b": distinct[_find_roots(parents, non_roots)]}
    )


def _union_trees(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each vertex pair in a union-find forest, retrying merges lost to conflicting writes to the same root."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _find_roots(parents: np.ndarray, vertices: np.ndarray) -> np.ndarray:
    roots = parents[vertices]
    while ((ancestors := parents[roots]) != roots).any():
        parents[vertices] = roots = ancestors
    return roots
