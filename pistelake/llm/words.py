"""Vectorised tokenisation and hashing of text batches, operating directly on Arrow buffers."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The base of the rolling hash. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_ALPHANUMERIC_OR_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as a flat array of words. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenise on ASCII whitespace, without normalisation."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Tokenise into lowercase runs of Unicode letters and digits, treating punctuation as a delimiter."""
        lowercased = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        data, offsets = strings_to_buffers(lowercased)
        return cls.split(buffers_to_strings(_ALPHANUMERIC_OR_SPACE[data], offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.values)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window (n-gram) of ``width`` words within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window."""
        starts = self.window_starts(width)
        return starts, rolling_hashes(self.hashes, width)[starts]

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by the windows at ``starts``, which must not contain duplicates."""
        coverage_deltas = np.zeros(len(self.values) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + width] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and their offsets into that buffer."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from data and offset buffers. This is the inverse of ``strings_to_buffers``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing the hashes of its 8-byte chunks, each keyed by the remaining byte count."""
    data, offsets = strings_to_buffers(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (np.diff(offsets) + 7) // 8
    chunk_starts = np.repeat(offsets[:-1], chunk_counts) + 8 * positions_in_runs(
        chunk_counts
    )
    remaining_bytes = (np.repeat(offsets[1:], chunk_counts) - chunk_starts).view(
        np.uint64
    )
    chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    chunk_hashes = mix64(mix64(chunks) + remaining_bytes)
    return np.diff(
        sizes_to_offsets(chunk_hashes.view(np.int64))[sizes_to_offsets(chunk_counts)]
    ).view(np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash, modulo 2**64, of every window of ``width`` values.

    Each hash is the difference of two prefix sums, rescaled to the window's start, so the cost is independent of ``width``.
    """
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    prefix_sums = sizes_to_offsets((values * powers).view(np.int64)).view(np.uint64)
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * np.cumprod(
        np.full(len(window_sums), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
