"""Build suffix and longest common prefix (LCP) arrays for a shard of text, and merge sorted runs across shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
_INITIAL_DEPTH = 5
MAX_SHARD_BYTES = 2**_BITS - _INITIAL_DEPTH

_LANE_LENGTH = 48


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of the eight bytes at each offset as a uint64. It is seven elements shorter than ``data``."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=1)


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of each suffix, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are grouped by their leading bytes. Each pass then splits every group by the ranks of the suffixes
    ``depth`` bytes ahead, which doubles the sorted depth. Singleton groups are skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    positions = np.arange(size)
    prefixes = sliding_uint64_view(np.pad(data, (0, 8)), ">")[:size] >> np.uint64(
        64 - 8 * _INITIAL_DEPTH
    )
    keys = prefixes.astype(np.int64) << _BITS | positions
    # Positions past the end get the lowest ranks, in descending order, so that a shorter suffix sorts first.
    ranks = np.concatenate(
        [np.zeros(size, np.int32), np.arange(_INITIAL_DEPTH, dtype=np.int32)[::-1]]
    )
    depth = _INITIAL_DEPTH
    while len(keys):
        keys.sort()
        suffixes = keys & (2**_BITS - 1)
        keys >>= _BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        groups = np.maximum.accumulate(positions * is_group_start[:-1])
        ranks[suffixes] = groups + _INITIAL_DEPTH
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = (groups[is_tied] << _BITS | ranks[depth:][suffixes]) << _BITS | suffixes
        depth *= 2
    ranks = ranks[:size].astype(np.int64) - _INITIAL_DEPTH
    order = np.empty(size, np.int64)
    order[ranks] = np.arange(size)
    return order, ranks


def lcp_array(
    data: np.ndarray, order: np.ndarray, ranks: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, capped at ``limit`` (Kasai et al., 2001).

    In text order, the LCP length drops by at most one per position, so each comparison resumes where the previous
    one ended. The text is split into short lanes, and each step is vectorized across all lanes.
    """
    size = len(data)
    words = sliding_uint64_view(np.pad(data, (0, 8)))
    lcp = np.zeros(size, np.int64)
    lane_lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        suffixes = np.arange(step, size, _LANE_LENGTH)
        rank = ranks[step::_LANE_LENGTH]
        predecessors = order[rank - 1]
        max_lcp = np.minimum(size - np.maximum(suffixes, predecessors), limit) * (
            rank > 0
        )
        lane_lcp = np.maximum(lane_lcp[: len(suffixes)] - 1, 0)
        active_lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(active_lanes):
            match_lengths = lane_lcp[active_lanes]
            diff_bits = (
                words[suffixes[active_lanes] + match_lengths]
                ^ words[predecessors[active_lanes] + match_lengths]
            )
            match_lengths += (
                np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
            )
            lane_lcp[active_lanes] = match_lengths
            active_lanes = active_lanes[
                (diff_bits == 0) & (match_lengths < max_lcp[active_lanes])
            ]
        lcp[rank] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp


def merge_runs(runs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge non-empty sorted runs of distinct strings, pairwise by binary search.

    Return the deduplicated strings and a mask of those that occur in more than one run.
    """
    if len(runs) == 1:
        return runs[0], np.zeros(len(runs[0]), bool)
    mid = len(runs) // 2
    (left, left_shared), (right, right_shared) = merge_runs(runs[:mid]), merge_runs(
        runs[mid:]
    )
    insertion_points = np.searchsorted(left, right)
    is_new = np.searchsorted(left, right, "right") == insertion_points
    left_shared[insertion_points[~is_new]] = True

    from_right = np.zeros(len(left) + np.count_nonzero(is_new), bool)
    from_right[insertion_points[is_new] + np.arange(len(from_right) - len(left))] = True
    merged = np.empty(len(from_right), left.dtype)
    is_shared = np.empty(len(from_right), bool)
    merged[from_right], merged[~from_right] = right[is_new], left
    is_shared[from_right], is_shared[~from_right] = right_shared[is_new], left_shared
    return merged, is_shared
