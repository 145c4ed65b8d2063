import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pistelake.llm import golay, simhash
from pistelake.llm.queries import simhash_groups
from pistelake.operators.graphs import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    sliding_windows,
    words_of,
)
from tests.support import assert_same_rows, create_df, read_rows, count_shuffled_rows


def fingerprint(text) -> int:
    words = words_of(ascii_lower(text))
    shingles = sliding_windows(words, min(4, len(words))) if words else []
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def flip_bits(bits: int, positions) -> int:
    return bits ^ sum(1 << position for position in positions)


def reference_components(fingerprints: dict, max_distance: int = 4) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Hamming distance."""
    components = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {key: min(component) for key, component in components.items()}


def get_blocking_keys(fingerprints, max_distance):
    keys_by_index = defaultdict(set)
    for key, index in zip(
        *golay.bucket_keys(np.array(list(map(signed, fingerprints))), max_distance),
        strict=True,
    ):
        keys_by_index[index].add(key)
    return keys_by_index


def test_golay_decodes_vectors_to_codeword_within_three_bits():
    assert set(np.bincount(golay.decode(np.arange(2**23, dtype=np.int32)))) == {2**11}
    near_zero = [
        flip_bits(0, positions)
        for weight in range(4)
        for positions in combinations(range(23), weight)
    ]
    assert set(golay.decode(np.array(near_zero))) == {0}


def test_nearby_indices_match_decoded_vector_and_one_bit_neighbours():
    vectors = np.random.default_rng(1).integers(0, 2**23, 20_000)
    decoded = golay.decode(
        vectors[:, None] ^ np.array([0, *(1 << bit for bit in range(23))])
    )
    assert [set(row) - {-1} for row in golay.nearby_indices(vectors).tolist()] == list(
        map(set, decoded.tolist())
    )


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_near_duplicate_fingerprints_always_share_blocking_key(distance):
    rng = random.Random(distance)
    originals = [rng.getrandbits(64) for _ in range(2_000)]
    perturbed_keys = get_blocking_keys(
        [flip_bits(bits, rng.sample(range(64), distance)) for bits in originals],
        distance,
    )
    assert all(
        keys & perturbed_keys[index]
        for index, keys in get_blocking_keys(originals, distance).items()
    )


def test_unrelated_fingerprints_rarely_share_blocking_key():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    _, bucket_sizes = np.unique(
        golay.bucket_keys(fingerprints, 4)[0], return_counts=True
    )
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / len(fingerprints) ** 2 < 3e-6


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("part_size", [1, 16])
def test_splitting_skewed_buckets_preserves_components(spark, part_size):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = [
        flip_bits(centre, rng.sample(range(0, 64, 2), rng.randrange(3, 8)))
        for _ in range(400)
    ]
    chain = [flip_bits(0, range(4 * step)) for step in range(17)]
    fingerprints = {signed(bits): bits for bits in cluster + chain}
    components_df = simhash.fingerprint_components(
        create_df(spark, zip(fingerprints), "fingerprint long"), 4, part_size
    )
    actual = dict(components_df.collect())
    expected = reference_components(fingerprints)
    label_pairs = {(actual.get(key, key), expected[key]) for key in fingerprints}
    assert (
        10 < len(label_pairs) == len(dict(label_pairs)) == len(set(expected.values()))
    )


@pytest.mark.parametrize("cloud_size", [1, 60])
def test_fingerprints_are_not_shuffled_once_per_blocking_key(spark, cloud_size):
    rng, shuffled_row_counts = random.Random(3), []
    fingerprints = [rng.getrandbits(64) for _ in range(2_000)]
    fingerprints += [
        flip_bits(fingerprints[0], [position]) for position in range(cloud_size)
    ]

    def connected_components_spy(edges_df):
        shuffled_row_counts.append(count_shuffled_rows(edges_df))
        return connected_components(edges_df)

    with patch.object(simhash, "connected_components", connected_components_spy):
        simhash.fingerprint_components(
            create_df(spark, zip(map(signed, fingerprints)), "fingerprint long"), 4, 16
        )
    assert len(fingerprints) < shuffled_row_counts[0] < 40 * len(fingerprints)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_links_exactly_the_pairs_within_max_hamming_distance(spark, distance):
    rng = random.Random(distance)
    originals = [rng.getrandbits(64) for _ in range(700)]
    perturbed = [
        flip_bits(bits, rng.sample(range(64), index % 7))
        for index, bits in enumerate(originals)
    ]
    fingerprints = {signed(bits): bits for bits in originals + perturbed}
    components_df = simhash.fingerprint_components(
        create_df(spark, zip(fingerprints), "fingerprint long"), distance
    )
    actual = dict(components_df.collect())
    expected = reference_components(fingerprints, distance)
    label_pairs = {(actual.get(key, key), expected[key]) for key in fingerprints}
    assert len(label_pairs) == len(dict(label_pairs)) == len(set(expected.values()))


def test_grouping_handles_null_ids_duplicate_ids_and_null_texts(spark):
    rows = [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (7, "c d"),
        (None, "e f"),
        (3, None),
        (2, ""),
    ]
    groups_df = simhash.near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df, [(None, 7), (7, 7), (7, 7), (7, 7), (None, None), (3, 2), (2, 2)]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_groups_and_deduplicates_edge_case_and_edited_texts(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 900)
    texts = [*EDGE_CASE_TEXTS, "A b", "a  B", "a b c d e", *[long_text] * 30]
    texts += [f"{long_text} {generate_text(rng, n)}" for n in range(50)]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    component_ids = reference_components(fingerprints)
    docs = documents(spark, enumerate(texts))
    assert_same_rows(
        simhash.near_duplicate_groups(docs),
        [(n, signed(fingerprints[n]), component_ids[n]) for n in component_ids],
    )
    assert_same_rows(
        simhash.remove_near_duplicates(docs),
        [(n, texts[n]) for n in set(component_ids.values())],
    )


def test_sample_document_groups_match_reference(spark, data_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert_same_rows(simhash_groups(spark, data_dir), expected)
