"""Depth-limited suffix array construction using a most-significant-digit (MSD) radix sort."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm import ragged

_DIGIT_BYTES = 8

# Number of suffixes per full-depth comparison, small enough that their copies stay in CPU cache.
_COMPARISON_BATCH_SIZE = 512


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of the byte array `data` that begin at `starts` by their first `depth` bytes.

    Returns the sort order as indices into `starts`, and the offsets into that order of the groups with
    identical `depth`-byte prefixes. Every suffix must be at least `depth` bytes long.

    Each pass splits every group by one digit: the eight bytes after its longest common prefix (LCP).
    A group is finished once it has a single member or its LCP reaches `depth`.
    """
    padded = np.concatenate((data, np.zeros(depth + _DIGIT_BYTES, np.uint8)))
    digit_view = np.ndarray(len(data), ">u8", padded, strides=(1,))
    order = np.arange(len(starts))
    is_group_start = order == 0
    tied_idx = order.copy()
    group_ids = np.zeros_like(order)
    group_lcp = np.zeros_like(order)
    while len(tied_idx):
        excess_bits = 8 * np.maximum(group_lcp + _DIGIT_BYTES - depth, 0)
        digits = digit_view[starts[order[tied_idx]] + group_lcp] >> excess_bits.view(
            np.uint64
        )
        permutation = _argsort_within_groups(digits, group_ids)
        order[tied_idx] = order[tied_idx[permutation]]
        is_group_start[tied_idx] = is_first = ragged.is_run_start(
            digits[permutation], group_ids
        )

        tied_idx = tied_idx[np.flatnonzero(~(is_first & np.append(is_first[1:], True)))]
        group_starts = np.flatnonzero(is_group_start[tied_idx])
        adjacent_lcp = _compute_lcp_lengths(padded, starts[order[tied_idx]], depth)
        adjacent_lcp[group_starts] = depth
        group_ids = ragged.parent_indices(np.append(group_starts, len(tied_idx)))
        group_lcp = np.minimum.reduceat(adjacent_lcp, group_starts)[group_ids]
        unresolved = np.flatnonzero(group_lcp < depth)
        tied_idx = tied_idx[unresolved]
        group_ids = group_ids[unresolved]
        group_lcp = group_lcp[unresolved]
    return order, np.append(np.flatnonzero(is_group_start), len(order))


def _argsort_within_groups(digits: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Sort like `np.lexsort((digits, group_ids))`, using two plain integer sorts, which are much faster in NumPy."""
    digit_order = np.argsort(digits)
    if group_ids[0] == group_ids[-1]:
        return digit_order
    return digit_order[
        np.sort(group_ids[digit_order] << 32 | np.arange(len(digits))) & 0xFFFFFFFF
    ]


def _compute_lcp_lengths(
    padded: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each suffix and its predecessor, capped at `depth` bytes."""
    suffixes = sliding_window_view(padded, depth + 1)
    lcp_lengths = np.zeros_like(positions)
    for start in range(1, len(positions), _COMPARISON_BATCH_SIZE):
        batch = suffixes[positions[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp_lengths[start : start + _COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp_lengths
