"""SetSketch (Ertl, 2021): a fixed-size, mergeable sketch for set similarity and locality-sensitive hashing (LSH).

Register ``i`` hashes every element to an exponentially distributed value and keeps the minimum, quantized to a
level ``k`` on the scale ``BASE ** -k``. The sketch of a union is the register-wise maximum of the levels. The
probability that two sets match in a register is at least their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from wardflow.llm.arrays import is_run_start, parent_indices, mix64

REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

# Maximum probability that LSH banding misses a pair exactly at the threshold. It falls quickly for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-6
# How many standard errors below the threshold an estimate must be to reject a pair.
_MARGIN = 6

_MULTIPLIERS = mix64(mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64))).astype(
    np.uint32
) | np.uint32(1)
_ELEMENTS_PER_BATCH = 2**16


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a row of registers for each list of 64-bit element ``hashes``. Empty lists produce all zeros.

    Elements are processed in cache-sized batches, and the partial sketches of each list are merged.
    """
    registers = np.zeros((len(offsets) - 1, REGISTERS), REGISTER_TYPE)
    elements = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    list_ids = parent_indices(offsets)
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        run_starts = np.flatnonzero(is_run_start(list_ids[batch]))
        min_hashes = np.array(
            [
                np.minimum.reduceat(elements[batch] * multiplier, run_starts)
                for multiplier in _MULTIPLIERS
            ]
        )
        samples = -np.log1p(-(min_hashes.T / 2**32)) / RATE
        levels = np.clip(
            np.floor(1 - np.log(samples) / math.log(BASE)),
            0,
            np.iinfo(REGISTER_TYPE).max,
        )
        batch_list_ids = list_ids[batch][run_starts]
        registers[batch_list_ids] = merge(
            registers[batch_list_ids], levels.astype(REGISTER_TYPE)
        )
    return registers


def merge(registers: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(registers, other)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to several others by maximum likelihood, given their cardinalities.

    Let ``u`` and ``v`` be the two cardinalities as fractions of their sum. A register is higher, lower or equal with
    probability ``u - vJ``, ``v - uJ`` and ``J``, to within ``BASE - 1``. The likelihood of the three counts is
    maximized at the smaller root of a quadratic. This is more accurate than the fraction of equal registers.
    """
    u = size / (size + other_sizes)
    v = 1 - u
    num_higher = np.count_nonzero(registers > other_registers, axis=1)
    num_lower = np.count_nonzero(registers < other_registers, axis=1)
    u_term = u * u * (REGISTERS - num_higher)
    v_term = v * v * (REGISTERS - num_lower)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * num_higher * num_lower * (u * v) ** 2
    )
    return (u_term + v_term - sqrt_discriminant) / (2 * REGISTERS * u * v)


def similarity_cutoff(threshold: float) -> float:
    """Return the estimated similarity below which a pair is assumed not to meet ``threshold``."""
    return (
        threshold
        - _MARGIN * math.sqrt(threshold * (1 - threshold) / REGISTERS)
        - _MARGIN / REGISTERS
    )


def registers_per_band(threshold: float) -> int:
    """Return the largest (most selective) LSH band width that satisfies :data:`MAX_FALSE_NEGATIVE_RATE`."""
    widths = range(1, REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (REGISTERS // width) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )
