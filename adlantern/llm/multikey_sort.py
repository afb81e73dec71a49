"""Row sorting and longest common prefix (LCP) computation for byte matrices."""

from __future__ import annotations

import numpy as np


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows. The row width must be a multiple of eight bytes.

    Implements the three-way radix quicksort of Bentley and Sedgewick (1997) on eight-byte tokens.
    Each range of rows is partitioned into tokens less than, equal to and greater than the pivot.
    Only the equal partition advances to the next token, so no common prefix is compared twice.
    All ranges at the same recursion depth are partitioned in one vectorized pass.
    """
    tokens = rows.view(">u8")
    order = np.arange(len(rows))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(rows)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_offsets = np.cumsum(sizes) - sizes
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = (starts - range_offsets)[range_ids] + np.arange(len(range_ids))
        keys = tokens[order[positions], depths[range_ids]].astype(np.uint64)
        pivots = keys[range_offsets + rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + (0, 1, 0)).ravel()
    return order


def common_prefix_lengths(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each row and the corresponding row of `other_rows`."""
    mismatches = rows != other_rows
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])


def adjacent_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each row and the previous row, or -1 for the first row."""
    return np.append(-1, common_prefix_lengths(rows[1:], rows[:-1]))[: len(rows)]
