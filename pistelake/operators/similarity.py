"""Similarity joins whose cost scales with the number of matches rather than the number of possible pairs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.operators.joins import lookup_join
from pistelake.session import get_shuffle_partitions
from pistelake.sources.scratch import materialize

_COPIES_PER_BLOCK = 1_000
# Use the widest LSH band in which two sets at the similarity threshold still collide with this probability.
_BAND_AGREEMENT = 0.07


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of words that are one insertion, substitution or adjacent transposition apart.

    ``words`` is a single column of distinct words. Each position in a word yields up to three join keys: the
    unchanged word, the word with that character deleted, and the word with that character and the next sorted.
    Two words share a key if and only if they are one edit apart, so only hash collisions cause false positives.
    """
    word, pos = F.col("word"), F.col("at")
    prefix = F.left(word, pos)
    char = F.substr(word, pos + 1, F.lit(1))
    next_char = F.substr(word, pos + 2, F.lit(1))
    deletion_variant = F.concat(prefix, F.substr(word, pos + 2))
    transposition_parts = [
        prefix,
        F.least(char, next_char),
        F.greatest(char, next_char),
        F.substr(word, pos + 3),
    ]
    join_keys = F.array(
        F.xxhash64(pos, word),
        F.when(char != "", F.xxhash64(pos, deletion_variant)),
        F.when(next_char != "", F.xxhash64(pos, *transposition_parts)),
    )
    keyed = (
        words.toDF("word")
        .repartition(get_shuffle_partitions(words.sparkSession))
        .select(word, F.explode(F.sequence(F.lit(0), F.length(word))).alias("at"))
        .select(word, F.explode(join_keys).alias("key"))
    )
    pairs = (
        keyed.toDF("a", "key")
        .join(keyed.toDF("b", "key").hint("merge"), "key")
        .filter(F.col("a") < F.col("b"))
    )
    # Filter out hash collisions, which occur with billions of keys. Levenshtein counts a transposition as two edits.
    return (
        pairs.filter(F.levenshtein("a", "b", threshold=2) > 0)
        .select("a", "b")
        .distinct()
    )


def similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, miss_rate: float = 0.01
) -> DataFrame:
    """Return the pairs of owners ``a`` < ``b`` whose sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``members`` has the columns ``owner`` and ``item``. The output column ``shared`` is the intersection size.
    Identical sets are deduplicated by a 128-bit fingerprint before comparison, and no set is collected into an array.

    The reported metrics are exact and identical sets are always found. The false negative rate is ``miss_rate``
    for pairs exactly at the threshold, and much lower for more similar pairs.
    """
    members = materialize(members.select("owner", "item").distinct())
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"hash{seed}")
        for seed in (1, 2)
    ]
    fingerprints = members.groupBy("owner").agg(
        F.struct(F.count("*").alias("size"), *hashes).alias("set")
    )
    owners = materialize(fingerprints.filter(F.col("set.size") >= min_size))
    unique_sets = owners.groupBy("set").agg(
        F.min("owner").alias("id"), F.count("*").alias("copies")
    )

    items = lookup_join(
        members, unique_sets.select("id", "set.size"), {"owner": "id"}
    ).withColumnRenamed("owner", "id")
    matches = _verify_candidates(
        candidate_pairs(items, threshold, miss_rate),
        members.toDF("id", "item"),
        threshold,
    )
    exact_matches = unique_sets.filter(F.col("copies") > 1).select(
        "id", "id", "set.size", F.lit(1.0)
    )
    return _expand_to_owner_pairs(
        matches.union(exact_matches), lookup_join(owners, unique_sets, ["set"])
    )


def candidate_pairs(items: DataFrame, threshold: float, miss_rate: float) -> DataFrame:
    """Find candidate pairs ``set_a``, ``set_b`` in ``items`` (``id``, ``size``, ``item``) using MinHash LSH.

    Each band combines several MinHashes, so sets that only share a few frequent items rarely collide. The number
    of bands is chosen so that a pair at the threshold is missed with probability at most ``miss_rate``.
    """
    band_size = int(math.log(_BAND_AGREEMENT, min(threshold, 0.9))) or 1
    num_bands = (
        math.ceil(math.log(miss_rate, 1 - threshold**band_size)) if threshold < 1 else 1
    )
    minhashes = (
        F.expr(f"min(xxhash64({seed}, hash)) AS lowest{seed}")
        for seed in range(num_bands * band_size)
    )
    signatures = (
        items.select("id", "size", F.xxhash64("item").alias("hash"))
        .groupBy("id", "size")
        .agg(*minhashes)
    )
    band_keys = (
        F.xxhash64(*signatures.columns[2 + band :: num_bands])
        for band in range(num_bands)
    )
    banded = materialize(
        signatures.select("id", "size", F.explode(F.array(*band_keys)).alias("band"))
    )
    return (
        banded.toDF("set_a", "size_a", "band")
        .join(banded.toDF("set_b", "size_b", "band"), "band")
        .filter(F.col("set_a") < F.col("set_b"))
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
        )
        .select("set_a", "set_b", (F.col("size_a") + F.col("size_b")).alias("size_sum"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair and keep those that meet ``threshold``."""
    left_items = lookup_join(candidates, items, {"set_a": "id"})
    intersection = lookup_join(
        left_items, items, {"set_b": "id", "item": "item"}, "left_semi"
    )
    similarity = F.col("shared") / (F.col("size_sum") - F.col("shared"))
    return (
        intersection.groupBy("set_a", "set_b", "size_sum")
        .agg(F.count("*").alias("shared"))
        .select("set_a", "set_b", "shared", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs. Sets with many owners are salted into blocks to avoid join skew."""
    owners = owners.select(
        "id", "owner", F.ceil(F.col("copies") / _COPIES_PER_BLOCK).alias("blocks")
    )
    owners = materialize(
        owners.select(
            "id", "owner", F.pmod(F.xxhash64("owner"), "blocks").alias("block")
        )
    )
    blocks = owners.select("id", "block").distinct()
    salted_pairs = lookup_join(set_pairs, blocks, {"set_b": "id"})
    left_owners = lookup_join(
        salted_pairs, owners.select("id", F.col("owner").alias("a")), {"set_a": "id"}
    )
    repartitioned = left_owners.repartition(
        get_shuffle_partitions(owners.sparkSession), "set_b", "block"
    )
    pairs = repartitioned.join(owners.toDF("set_b", "b", "block"), ["set_b", "block"])
    return pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.col("shared").cast("int"),
        "similarity",
    )
