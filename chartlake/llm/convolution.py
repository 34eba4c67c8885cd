"""Pattern matching of integer blocks within windows using exact convolution.

A block matches where the sum of its squared differences from the window is zero. That sum expands
to two sums of squares minus twice the cross-correlation, which a number-theoretic transform (NTT)
computes for all shifts at once. It is evaluated modulo primes whose product exceeds its maximum
possible value, so there are no rounding errors or false positives.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Primes below 2**31 that have roots of unity of order 2**26, each mapped to a primitive root.
_PRIMITIVE_ROOTS = {2013265921: 31, 1811939329: 13, 469762049: 3}
_MAX_TRANSFORM_SIZE = 1 << 26


def find_occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of where each block matches its window, for each shift below the block size.

    Blocks and windows are columns of integers below 2**31, and the result has one row per shift.
    The block size must be a power of two, and windows must be twice as long.
    """
    if len(windows) > _MAX_TRANSFORM_SIZE:
        raise ValueError(f"a window holds at most {_MAX_TRANSFORM_SIZE} numbers")
    max_sum = len(blocks) * int(max(blocks.max(initial=0), windows.max(initial=0))) ** 2
    matches, modulus = np.ones(blocks.shape, bool), 1
    for prime in _PRIMITIVE_ROOTS:
        candidates = np.flatnonzero(matches.any(axis=0))
        if modulus > max_sum or not len(candidates):
            break
        matches[:, candidates] &= (
            squared_differences(blocks[:, candidates], windows[:, candidates], prime)
            == 0
        )
        modulus *= prime
    return matches


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Compute the sum of squared differences at each shift, modulo ``prime``."""
    size = len(blocks)
    blocks = blocks.astype(np.int64) % prime
    windows = windows.astype(np.int64) % prime
    reversed_blocks = np.concatenate([blocks[::-1], np.zeros_like(blocks)])
    spectrum = _ntt(reversed_blocks, prime) * _ntt(windows, prime) % prime
    correlations = _inverse_ntt(spectrum, prime)[size - 1 : -1]
    window_squares = windows * windows % prime
    prefix_sums = np.cumsum(window_squares, axis=0) - window_squares
    block_sum_squares = (blocks * blocks % prime).sum(axis=0)
    return (
        block_sum_squares + prefix_sums[size:] - prefix_sums[:size] - 2 * correlations
    ) % prime


def _ntt(columns: np.ndarray, prime: int) -> np.ndarray:
    """Compute the NTT of each column, with output rows in bit-reversed order."""
    values = columns.copy(order="C")
    half = len(columns) // 2
    while half:
        low, high = values.reshape(-1, 2, half, values.shape[1]).swapaxes(0, 1)
        low[:], high[:] = (low + high) % prime, (low - high) * _twiddles(
            half, prime, 1
        ) % prime
        half //= 2
    return values


def _inverse_ntt(spectrum: np.ndarray, prime: int) -> np.ndarray:
    values, half = spectrum.copy(order="C"), 1
    while half < len(values):
        low, high = values.reshape(-1, 2, half, values.shape[1]).swapaxes(0, 1)
        twiddled = high * _twiddles(half, prime, -1)
        low[:], high[:] = (low + twiddled) % prime, (low - twiddled) % prime
        half *= 2
    return values * pow(len(values), -1, prime) % prime


@lru_cache(maxsize=128)
def _twiddles(count: int, prime: int, direction: int) -> np.ndarray:
    """Return a column of the first ``count`` powers of a root of unity of order ``2 * count``."""
    root = pow(_PRIMITIVE_ROOTS[prime], direction * ((prime - 1) // (2 * count)), prime)
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(root, len(powers), prime) % prime]
        )
    return powers[:, None]
