"""Vectorised encoding and decoding of integer sequences as Arrow binary values."""

import numpy as np
import pyarrow as pa

from pistelake.llm.words import strings_to_buffers, sizes_to_offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binaries(binaries: pa.ChunkedArray) -> np.ndarray:
    """Concatenate all binary values into a single byte array."""
    return strings_to_buffers(binaries.combine_chunks())[0]


def pack_integers(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode each slice of 64-bit ``values`` between consecutive ``row_offsets`` as one binary value.

    Uses zigzag varint encoding: the sign is stored in the lowest bit, and each byte holds seven data bits and a
    continuation bit. Values from -64 to 63 therefore take one byte.
    """
    remaining = (values << 1 ^ values >> 63).view(np.uint64)
    sizes = np.ones(len(remaining), np.int8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[row_offsets])


def unpack_integers(binaries: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``pack_integers`` into a flat integer array."""
    data = concat_binaries(binaries)
    ends = np.flatnonzero(data <= 0x7F)
    values = data[ends].astype(np.uint64)
    sizes = np.diff(ends, prepend=-1)
    for offset in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset)
        values[pending] = values[pending] << 7 | data[ends[pending] - offset] & 0x7F
    return (values >> 1).view(np.int64) ^ -(values & 1).view(np.int64)
