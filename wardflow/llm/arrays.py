"""Vectorised NumPy and Arrow helpers for processing batches of texts.

A list of lists is stored as a flat array plus *offsets*: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a block's working arrays to fit in the CPU cache. Longer texts are never split.
BLOCK_BYTES = 2**20

# The golden ratio as a 64-bit fraction, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_into_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices that group whole texts into blocks of at most ``block_bytes``, excluding each one's first text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_points = np.flatnonzero(np.diff(ends // block_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def as_bytes(
    texts: pa.Array, terminators: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by its terminator (default: newline). Return the bytes and offsets."""
    binary = pa.large_binary()
    suffix = (
        pa.scalar(b"\n", binary) if terminators is None else terminators.cast(binary)
    )
    joined = pc.binary_join_element_wise(
        texts.cast(binary).fill_null(b""), suffix, pa.scalar(b"", binary)
    )
    _, offsets_buffer, data_buffer = joined.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(joined) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rows_as_binaries(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array with one value per row."""
    return as_binaries(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def as_lists(fields: dict[str, np.ndarray | pa.Array], offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list-of-structs array from flat ``fields`` and list ``offsets``."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )


def record_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array | list
) -> pa.RecordBatch:
    """Build a record batch with the given ``schema``, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    column_values = (columns.get(field.name, pa.nulls(n_rows)) for field in schema)
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(column_values, schema)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_per_list(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``, such as ``np.add`` or ``np.maximum``. Empty lists reduce to 0."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros(
        len(non_empty), np.int64 if values.dtype.kind in "bi" else values.dtype
    )
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Encode rows of small non-negative integers as 0-based codes, by first appearance. Equal rows share a code."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = factorize_rows(keys)
        keys = keys * base + column
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code. ``codes`` must come from :func:`factorize_rows`."""
    return is_run_start(np.maximum.accumulate(codes))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed
