"""Anchor selection for sliding byte windows (winnowing: Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is its minimizer: the minimum hash of its half-length substrings. Equal windows have equal anchors,
and adjacent windows usually share one, so a single row can represent a *segment* of consecutive windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardflow.llm.arrays import is_run_start, mix64
from wardflow.llm.suffix_arrays import sliding_uint64_view

# The anchor never changes in periodic text, so segments are split at multiples of this to bound their length.
MAX_SEGMENT_LENGTH = 2**15

_POSITION_BITS = 16
_WINDOWS_PER_BATCH = 2**15
MAX_WINDOW_LENGTH = 2**_POSITION_BITS - _WINDOWS_PER_BATCH


class Segments(NamedTuple):
    """Runs of ``windows`` windows from byte ``start`` of a ``text``. ``uses`` counts occurrences of the ``anchor``."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    uses: np.ndarray


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring starting at each position. ``length`` must be at least 8."""
    hashes = mix64(sliding_uint64_view(data))
    width = 8
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * np.uint64(31) + hashes[step:])
        width = width + step
    return hashes


def find_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Segments:
    """Group the ``length``-byte windows of ``as_bytes`` output into segments. Windows never cross text boundaries."""
    change_points, anchors = _find_minimizer_changes(np.pad(data, (0, length)), length)
    text_starts = offsets[:-1]
    text_ends = np.maximum(offsets[1:] - length, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, text_starts, text_ends]))
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    is_valid = (sizes > 0) & (starts < text_ends[text_idx])
    text_idx = text_idx[is_valid]
    starts = starts[is_valid]
    sizes = sizes[is_valid]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1].view(
        np.int64
    )
    starts = starts - text_starts[text_idx]
    run_idx = np.flatnonzero(
        is_run_start(text_idx, anchors, starts // MAX_SEGMENT_LENGTH)
    )
    counts = np.diff(run_idx, append=len(text_idx))
    return Segments(
        text_idx[run_idx],
        starts[run_idx],
        np.add.reduceat(sizes, run_idx),
        anchors[run_idx],
        counts,
    )


def _find_minimizer_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows where the minimizer position changes, and each new minimizer's hash."""
    n_candidates = length - length // 2 + 1
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    all_positions = np.arange(2**_POSITION_BITS, dtype=np.uint64)
    batch_results = []
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = substring_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + length - 1], length // 2
        )
        minimizers = hashes & ~position_mask | all_positions[: len(hashes)]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        change_points = np.flatnonzero(is_run_start(minimizers))
        positions = (minimizers[change_points] & position_mask).astype(np.int64)
        batch_results.append(
            (change_points + offset, positions + offset, hashes[positions])
        )
    change_points, positions, anchors = map(np.concatenate, zip(*batch_results))
    position_changed = is_run_start(positions)
    return change_points[position_changed], anchors[position_changed]
