"""Sparse logistic regression, for far more features than examples.

Each weight pays a price in proportion to its size (a lasso), set to what a useless feature could
gain by chance from the errors that are left. So the price falls as the fit improves, and stays up
where the labels are noise (Sun and Zhang, "Scaled Sparse Linear Regression", 2012). A feature has a
weight only if its pull on the errors exceeds its price, which can be checked for any number of
features without fitting them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Chance gives a pull of this many standard deviations to one useless feature in 16,000.
_NOISE_MULTIPLIER = 4.0
# One example pulls by less than 1, so a feature that only one has stays out.
_MIN_L1_PENALTY = 1.0
L2_PENALTY = 0.5
_BATCH_ROWS = 512
_CONVERGENCE_TOLERANCE = 1e-2
_NEWTON_STEPS = 50
_PROXIMAL_STEPS = 400


@dataclass(frozen=True)
class LassoFit:
    """The first of the ``weights`` is the intercept. ``errors`` are targets less probabilities."""

    weights: np.ndarray
    errors: np.ndarray

    @property
    def noise(self) -> float:
        return float(np.sqrt(np.mean(self.errors**2)))


def l1_penalty[T](sum_of_squares: T, noise: float) -> T:
    """What a unit of weight costs for a feature of some spread. It takes arrays or columns."""
    return _MIN_L1_PENALTY + _NOISE_MULTIPLIER * noise * sum_of_squares**0.5


def fit(
    features: np.ndarray, target: np.ndarray, start: np.ndarray, sparse: bool = True
) -> LassoFit:
    """Newton's method from ``start``. The first feature is 1 throughout.

    All other weights are held back by a weak ridge, and if ``sparse`` by their prices too.
    """
    ridge = np.append(1e-9, np.full(len(start) - 1, L2_PENALTY))
    means = features.mean(axis=0, dtype=np.float32)
    spread = sum(
        ((rows - means) ** 2).sum(axis=0) for _, rows in _iter_batches(features)
    )

    def scores(weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [rows @ weights.astype(np.float32) for _, rows in _iter_batches(features)]
        )

    def fitted(weights: np.ndarray) -> LassoFit:
        return LassoFit(
            weights, target - 0.5 - 0.5 * np.tanh(scores(weights).astype(float) / 2)
        )

    def loss(weights: np.ndarray) -> float:
        misfit = (
            np.logaddexp(0, found := scores(weights).astype(float)) - target * found
        )
        return misfit.sum() + ridge @ weights**2 / 2 + prices @ np.abs(weights)

    best = fitted(start)
    for _ in range(_NEWTON_STEPS):
        weights, prices = best.weights, sparse * np.append(
            0, l1_penalty(spread[1:], best.noise)
        )
        slope, curvature = ridge * weights, np.diag(ridge)
        for some, rows in _iter_batches(features):
            slope -= best.errors[some].astype(np.float32) @ rows
            likely = (target - best.errors)[some].clip(0, 1)
            rows *= np.sqrt(likely * (1 - likely))[:, None]
            curvature += rows.T @ rows
        step = _minimize_l1_quadratic(curvature, slope, prices, weights) - weights
        before = loss(weights)
        while (
            np.abs(step).max() > _CONVERGENCE_TOLERANCE
            and loss(weights + step) > before
        ):
            step /= 2
        best = fitted(weights + step)
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE:
            break
    return best


def _iter_batches(features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    for first in range(0, len(features), _BATCH_ROWS):
        some = slice(first, first + _BATCH_ROWS)
        yield some, features[some].astype(np.float32)


def _minimize_l1_quadratic(
    curvature: np.ndarray, slope: np.ndarray, prices: np.ndarray, around: np.ndarray
) -> np.ndarray:
    """Where a quadratic plus the prices is lowest, by accelerated soft thresholding."""
    if not prices.any():
        return around - np.linalg.solve(curvature, slope)
    # The intercept is free, so it is solved for. What is left is far better conditioned.
    follows = curvature[0] / curvature[0, 0]
    inner = curvature - np.outer(follows, curvature[0])
    tilt = slope - follows * slope[0]
    scale = np.sqrt(np.diag(inner).clip(L2_PENALTY))
    stride = 1 / (scale * (np.abs(inner) @ (1 / scale))).clip(L2_PENALTY)
    point = ahead = around
    for turn in range(_PROXIMAL_STEPS):
        moved = ahead - stride * (tilt + inner @ (ahead - around))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - stride * prices, 0)
        point, ahead = moved, moved + turn / (turn + 3) * (moved - point)
    point[0] -= slope[0] / curvature[0, 0] + follows @ (point - around)
    return point
