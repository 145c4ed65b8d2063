"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

It is a perfect code: every 23-bit vector is within Hamming distance 3 of exactly one of its 4,096 codewords. Decoding a
vector and its 23 neighbours gives one or six codeword indices. Two vectors that differ in at most two bits share a
neighbour, and therefore an index.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np

MAX_DISTANCE = 5
MAX_KEYS = 6**3 + 6 * 6
KEY_BITS = 39
# A key consists of a prefix followed by a suffix of this many bits.
SUFFIX_BITS = 13

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the (23, 12) code.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The bit offset and width of each of the three fingerprint segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# For each key layout, the segments whose codeword indices are used as suffixes.
_SUFFIXES = ((2,), (1, 2), (0, 2), (0, 1))


def decode(vectors: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each 23-bit vector."""
    return (vectors ^ _errors_by_syndrome()[_syndromes(vectors)]) >> _CHECK_BITS


def nearby_indices(vectors: np.ndarray) -> np.ndarray:
    """Return the distinct indices that each vector and its neighbours decode to, padded to six columns with -1."""
    xor_masks = _nearby_by_syndrome()[_syndromes(vectors.astype(np.int32))]
    return np.where(xor_masks < 0, -1, xor_masks ^ vectors[:, None] >> _CHECK_BITS)


def bucket_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket keys of 64-bit fingerprints and the fingerprint index for each key.

    Fingerprints within Hamming distance ``max_distance`` share a key. The differing bits fall into three segments. Up
    to distance 4, either no segment has more than two, so the fingerprints share an index in all three; or one has
    more, so another is identical and the third shares an index. These keys have at least 33 bits, so only about two in
    a million unrelated pairs collide. Distance 5 only guarantees shared indices in two segments, which is far less
    selective.
    """
    prefixes, source_rows = key_prefixes(fingerprints, max_distance)
    keys, prefix_rows = expand_prefixes(
        prefixes, fingerprints[source_rows], max_distance
    )
    return keys, source_rows[prefix_rows]


def key_prefixes(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct key prefixes of each fingerprint and the fingerprint index for each prefix.

    A prefix is two codeword indices or one whole segment, so there are millions of possible values. Up to distance 4,
    a fingerprint has about six keys per prefix.
    """
    prefixes, source_rows = [], []
    for layout_id, parts in enumerate(
        _key_layouts(_split_segments(fingerprints), max_distance)
    ):
        for first, *indices in product(*(part.T for part in parts)):
            valid_rows = np.flatnonzero(np.minimum.reduce([first, *indices]) >= 0)
            prefix = first[valid_rows]
            for index in indices:
                prefix = prefix << _INDEX_BITS | index[valid_rows]
            prefixes.append(prefix * len(_SUFFIXES) + layout_id)
            source_rows.append(valid_rows)
    return np.concatenate(prefixes), np.concatenate(source_rows)


def expand_prefixes(
    prefixes: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each (prefix, fingerprint) row into its full keys, and return them with the row index for each key."""
    if max_distance == MAX_DISTANCE:
        return prefixes << SUFFIX_BITS, np.arange(len(prefixes))
    segments = _split_segments(fingerprints)
    keys = []
    source_rows = []
    for layout_id, suffix_segments in enumerate(_SUFFIXES):
        layout_rows = np.flatnonzero(prefixes % len(_SUFFIXES) == layout_id)
        for suffix_id, segment in enumerate(suffix_segments):
            indices = nearby_indices(segments[segment][layout_rows])
            is_valid = indices >= 0
            rows = np.repeat(layout_rows, is_valid.sum(axis=1))
            keys.append(
                prefixes[rows] << SUFFIX_BITS
                | suffix_id << _INDEX_BITS
                | indices[is_valid]
            )
            source_rows.append(rows)
    return np.concatenate(keys), np.concatenate(source_rows)


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]


def _key_layouts(
    segments: list[np.ndarray], max_distance: int
) -> Iterator[list[np.ndarray]]:
    """Yield the prefix components of each key layout. A component has one column for each value it can take."""
    if max_distance == MAX_DISTANCE:
        yield from combinations(map(nearby_indices, segments), 2)
        return
    yield [nearby_indices(segment) for segment in segments[:2]]
    if max_distance > 2:
        yield from ([segment[:, None]] for segment in segments)


def _syndromes(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        vectors = vectors ^ (vectors >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return vectors


@cache
def _errors_by_syndrome() -> np.ndarray:
    patterns = (
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns], np.int32)
    return errors[np.argsort(_syndromes(errors))]


@cache
def _nearby_by_syndrome() -> np.ndarray:
    """Build a lookup table of the nearby codeword indices for each syndrome.

    This covers all vectors, because the code is linear and every vector is a codeword plus its syndrome.
    """
    bit_flips = np.array([0, *(1 << bit for bit in range(_LENGTH))], np.int32)
    indices = np.sort(
        decode(np.arange(1 << _CHECK_BITS, dtype=np.int32)[:, None] ^ bit_flips)
    )
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -6:].astype(np.int64)
