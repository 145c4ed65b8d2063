"""Blocked Bloom filters (Putze, Sanders and Singler, 2007): each hash sets four bits in a single 64-bit cell.

A filter is therefore a table of cells, which can be built by aggregation, probed by a join, or broadcast as an array.
"""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One bit is set in each quarter of a cell, selected by four of the hash's low 16 bits. The high bits select the cell.
_QUARTERS = range(4)


def round_up_to_power_of_two(n_cells: int) -> int:
    """Round a cell count up to a power of two, so the filter can be folded to any smaller power-of-two size."""
    return 1 << max(n_cells - 1, 0).bit_length()


def cell_index(hash_col: Column, n_cells: int) -> Column:
    """Return the index of the cell that a hash maps to."""
    return F.shiftrightunsigned(hash_col, 16) % n_cells


def bit_mask(hash_col: Column) -> Column:
    """Return the mask of bits that a hash sets in its cell."""
    shifts = (
        (F.shiftright(hash_col, 4 * quarter).bitwiseAND(15) + 16 * quarter).cast("int")
        for quarter in _QUARTERS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def can_match(cell: Column) -> Column:
    """Return whether a cell has a bit set in every quarter, which is required for any hash to match."""
    return reduce(
        operator.and_,
        (
            F.shiftright(cell, 16 * quarter).bitwiseAND(0xFFFF) != 0
            for quarter in _QUARTERS
        ),
    )


def collect_filter(df: DataFrame, hash_col: Column, n_cells: int) -> np.ndarray:
    """Build a Bloom filter array from a hash column, collecting at most ``n_cells`` rows regardless of input size."""
    return collect_folded_filter(
        df, cell_index(hash_col, n_cells), bit_mask(hash_col), n_cells
    )


def collect_folded_filter(
    df: DataFrame, cell_col: Column, bits_col: Column, n_cells: int
) -> np.ndarray:
    """Fold a filter table into an array of ``n_cells`` cells that matches every hash the table matches.

    ``n_cells`` must divide the size of the original filter.
    """
    populated = (
        df.groupBy((cell_col % n_cells).alias("cell"))
        .agg(F.bit_or(bits_col).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[populated["cell"].to_numpy()] = populated["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def probable_members(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned ``hashes`` that a collected filter may contain."""
    cells = bloom_filter[(hashes >> 16) % len(bloom_filter)]
    matches = np.flatnonzero(cells)
    for quarter in _QUARTERS:
        matches = matches[
            cells[matches] >> ((hashes[matches] >> 4 * quarter & 15) + 16 * quarter) & 1
            == 1
        ]
    return matches
