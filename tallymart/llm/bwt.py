"""Find identical fixed-length substrings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by breadth-first backward extension of intervals,
following Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013). LCP values are produced in increasing order, so the
algorithm can stop early at the requested length.
"""

from __future__ import annotations

import numpy as np

from tallymart.llm.arrays import sliding_uint64, concat_ranges, run_start_mask


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, with the empty suffix first."""
    size = len(data)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = sliding_uint64(data, ">").astype(np.uint64)
    depth = 8
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied] = suffixes[tied][order]
        is_run_start = run_start_mask(keys[order])
        ranks = rank[starts] = np.maximum.accumulate(tied * is_run_start)
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[unresolved]
        starts = starts[unresolved]
        next_pos = starts + depth
        # Among suffixes that end within the compared prefix, the shorter one sorts first.
        next_rank = np.where(
            next_pos < size,
            rank[np.minimum(next_pos, size - 1)] + depth,
            size - 1 - starts,
        )
        keys = ranks[unresolved] << 32 | next_rank
        depth = 2 * depth
    return np.append(size, suffixes)


def burrows_wheeler(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the BWT: the byte preceding each suffix, or the sentinel -1 for the full string."""
    return np.append(data.astype(np.int16), np.int16(-1))[suffixes - 1]


def bounded_common_prefixes(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the LCP of each suffix with its predecessor, capped at `max_length` bytes.

    Suffixes with a common prefix form an interval of rows. Iteration n extends n-byte prefixes one
    byte to the left. When an interval end is seen for the first time, the LCP at that boundary is
    n. Only those intervals are carried into the next iteration.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_run_start = run_start_mask(bwt[order])
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(size, np.int32) for _ in range(3)
    )
    lf_mapping[order] = np.arange(size)
    prev_occurrence[order] = np.where(is_run_start, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(
        np.roll(is_run_start, -1), size, np.roll(order, -1)
    )

    lcp = np.full(size + 1, max_length, np.int32)
    lcp[0] = 0
    low, high = np.array([0]), np.array([size])
    for length in range(max_length):
        widths = high - low
        rows = concat_ranges(low, widths)
        # LF-mapping a byte's first and last occurrences in an interval gives the extended bounds.
        low = np.sort(lf_mapping[rows[prev_occurrence[rows] < np.repeat(low, widths)]])
        high = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(high, widths)]])
            + 1
        )
        is_new = lcp[high] == max_length
        low, high = low[is_new], high[is_new]
        if not len(high):
            break
        lcp[high] = length
    return lcp[:size]


def window_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Assign each position a class ID. IDs match if and only if the next `length` bytes match."""
    suffixes = suffix_array(data)
    lcp = bounded_common_prefixes(burrows_wheeler(data, suffixes), length)
    class_ids = np.empty(len(suffixes), np.int64)
    class_ids[suffixes] = np.cumsum(lcp < length)
    return class_ids[:-1]
