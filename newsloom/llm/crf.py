"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

A binary tag sequence ``y`` has the weight ``exp(sum(y[t] * scores[t]) + coupling * sum(y[t - 1] * y[t]))``.
With two tags, and tag 0 assumed beyond both ends, this parameterization can express any transition matrix.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 40.0
_LBFGS_HISTORY_SIZE = 8


class Marginals(NamedTuple):
    """Per-token probabilities of tag 1, the expected number of 1-to-1 transitions, and the log partition function."""

    tokens: np.ndarray
    pairs: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> Marginals:
    """Compute exact marginals. ``has_prev`` is False for the first token of each sequence."""
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    trans = np.where(
        has_prev, math.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE)), 1.0
    )
    forward = _forward_odds(odds, trans)
    backward = _forward_odds(odds[::-1], np.roll(trans, -1)[::-1])[::-1]
    joint = forward * backward
    pair_weights = forward[:-1] * trans[1:] * backward[1:]
    expected_pairs = (
        pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    ) @ has_prev[1:]
    log_partition = np.log1p(forward).sum()
    return Marginals(
        joint / (odds + joint),
        expected_pairs,
        log_partition + (scores - _MAX_SCORE).clip(0).sum(),
    )


def _forward_odds(odds: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """Compute the odds of tag 1 at each token given the tokens up to it. ``trans`` holds the transition potentials.

    The recurrence is sequential, so it is vectorized as a blocked scan. The first pass computes each block's transfer
    function, the state is then propagated across blocks, and the second pass computes the values within each block.
    """
    length = max(1, math.isqrt(len(odds) // 32))
    n_tokens = len(odds)
    padding = (0, -len(odds) % length)
    odds, trans = (
        np.pad(values, padding, constant_values=1).reshape(-1, length).T.copy()
        for values in (odds, trans)
    )
    alpha0, alpha1 = np.eye(2)[:, :, None].repeat(odds.shape[1], axis=2)
    for step_odds, step_trans in zip(odds, trans):
        alpha0, alpha1 = alpha0 + alpha1, step_odds * (alpha0 + step_trans * alpha1)
        alpha0, alpha1 = alpha0 / alpha0[0], alpha1 / alpha0[0]
    initial_states = [0.0]
    for a, b, c, d in zip(*alpha1.tolist(), *alpha0.tolist()):
        initial_states.append(
            (a + b * initial_states[-1]) / (c + d * initial_states[-1])
        )
    state = np.array(initial_states[:-1])
    for step_odds, step_trans in zip(odds, trans):
        step_odds *= (1 + step_trans * state) / (1 + state)
        state = step_odds
    return odds.T.ravel()[:n_tokens]


def fit_chain(
    features: np.ndarray,
    type_ids: np.ndarray,
    tags: np.ndarray,
    has_prev: np.ndarray,
    l2_penalty: float,
    steps: int,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and coupling by maximizing the L2-regularized likelihood of ``tags``.

    Token ``t`` has type ``type_ids[t]``. Each column of ``features`` holds the zero-based feature indices of one type.
    """
    n_features = features.max(initial=-1) + 1

    def count_features(per_token: np.ndarray, n_pairs: float) -> np.ndarray:
        per_type = np.tile(
            np.bincount(type_ids, per_token, features.shape[1]), len(features)
        )
        return np.append(
            np.bincount(features.ravel(), per_type, n_features),
            [per_token.sum(), n_pairs],
        )

    observed = count_features(tags, (tags[:-1] & tags[1:] & has_prev[1:]).sum())
    positive_rate = (tags.sum() + 1) / (len(tags) + 2)
    initial_weights = np.append(
        np.zeros(n_features), [math.log(positive_rate / (1 - positive_rate)), 0]
    )
    # Feature frequencies span six orders of magnitude. Precondition by curvature so they converge at similar rates.
    scales = (
        l2_penalty
        + count_features(np.full(len(tags), positive_rate / 16), 0)
        + observed / 16
    ) ** -0.5

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        delta = x * scales
        weights = initial_weights + delta
        marginals = forward_backward(
            (weights[features].sum(axis=0) + weights[-2])[type_ids],
            has_prev,
            weights[-1],
        )
        loss = (
            marginals.log_partition
            - weights @ observed
            + l2_penalty / 2 * delta @ delta
        )
        return (
            loss,
            (
                count_features(marginals.tokens, marginals.pairs)
                - observed
                + l2_penalty * delta
            )
            * scales,
        )

    weights = (
        initial_weights
        + minimize(objective, np.zeros(len(initial_weights)), steps) * scales
    )
    return weights[:-2], float(weights[-2]), float(weights[-1])


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize ``objective`` from the initial point ``x`` using L-BFGS with backtracking line search.

    ``objective`` must be strictly convex and return its value and gradient.
    """
    value, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        if -gradient @ direction <= 1e-5 * (1 + abs(value)):
            break
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
