"""A linear-chain conditional random field (CRF) with binary tags (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of the ``scores`` of its tokens tagged 1, plus ``coupling`` for each adjacent
pair tagged 1. With binary tags, a forward or backward message is a scalar (the odds of tag 1) and each update is a
linear fractional transformation. These compose, so a pairwise prefix scan runs exact inference on all texts at once,
and the cost per token does not grow with text length.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from wardflow.llm.arrays import is_run_start

_MAX_SCORE = 30.0
_BATCH_TOKENS = 50_000
_LEAST_STEPS = 100
_LEAST_EPOCHS = 4
_LEARNING_RATE = 0.5


def marginals(
    scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that each token has tag 1, and that it and its predecessor in the text both do."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition = np.exp(coupling)
    has_prev = np.ones(len(scores) + 1)
    has_prev[offsets] = 0
    forward = _solve_recurrence(odds * transition * has_prev[:-1], odds, has_prev[:-1])
    backward = _solve_recurrence(
        (odds * transition * has_prev[1:])[::-1], odds[::-1], has_prev[:0:-1]
    )[::-1]

    prev_forward = np.roll(forward, 1) * has_prev[:-1]
    joint = transition * prev_forward * backward
    normaliser = 1 + prev_forward + backward + joint
    return (backward + joint) / normaliser, joint / normaliser


def maximise_likelihood(
    features: np.ndarray, tags: np.ndarray, offsets: np.ndarray, max_bias: float
) -> np.ndarray:
    """Fit the CRF to ``tags`` and return the feature weights, followed by the bias and the coupling.

    ``features`` has one column of feature ids per token. Training uses AdaGrad on mini-batches of whole texts.
    The bias is capped at ``max_bias`` because it alone scores tokens with unseen features, which training never covers.
    """
    bias = features.max() + 1
    coupling = features.max() + 2
    weights = np.zeros(coupling + 1)
    grad_sq_sum = np.full(coupling + 1, 0.01)
    weights[bias] = max_bias
    split_points = np.append(
        np.flatnonzero(is_run_start(offsets[:-1] // _BATCH_TOKENS)), len(offsets) - 1
    )
    batches = [offsets[start : end + 1] for start, end in pairwise(split_points)]
    for batch in batches * max(_LEAST_EPOCHS, _LEAST_STEPS // len(batches)):
        inputs = features[:, batch[0] : batch[-1]]
        targets = tags[batch[0] : batch[-1]]
        probs, pair_probs = marginals(
            weights[inputs].sum(axis=0) + weights[bias],
            weights[coupling],
            batch - batch[0],
        )
        errors = targets - probs
        gradient = np.bincount(
            inputs.ravel(), np.tile(errors, len(inputs)), len(weights)
        ).astype(float)
        gradient[bias] = errors.sum()
        gradient[coupling] = (
            np.count_nonzero(targets & np.roll(targets, 1) & (pair_probs > 0))
            - pair_probs.sum()
        )
        nonzero = np.flatnonzero(gradient)
        grad_sq_sum[nonzero] += gradient[nonzero] ** 2
        weights[nonzero] += (
            _LEARNING_RATE * gradient[nonzero] / np.sqrt(grad_sq_sum[nonzero])
        )
        weights[bias] = min(weights[bias], max_bias)
    return weights


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)``, starting from 0."""
    x = b.copy()
    if len(x) > 1:
        even = slice(0, len(x) - 1, 2)
        odd = slice(1, None, 2)
        scale = c[odd] * b[even] + 1
        x[odd] = _solve_recurrence(
            (a[odd] * a[even] + b[odd] * c[even]) / scale,
            (a[odd] * b[even] + b[odd]) / scale,
            (c[odd] * a[even] + c[even]) / scale,
        )
        x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
