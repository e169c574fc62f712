"""Deterministic random sampling based on seeds and row keys.

Sampling is stateless, so task retries, different partitionings and later out-of-bag passes all
produce identical draws.
"""

from __future__ import annotations

import math

import numpy as np

_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each key to a pseudorandom unsigned 64-bit integer with the SplitMix64 finaliser."""
    bits = keys.astype(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def derive_seeds(seed: int, count: int) -> np.ndarray:
    """Derive ``count`` independent seeds. Increasing ``count`` leaves the earlier seeds unchanged."""
    return splitmix64(splitmix64(np.array([seed])) + np.arange(count, dtype=np.uint64))


def draw_bootstrap_counts(tree_seeds: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
    """Return how many times each row appears in each tree's bootstrap sample, with shape (trees, rows).

    Counts are Poisson with mean 1, which approximates sampling with replacement without needing the total row count.
    """
    return paired_counts(tree_seeds[:, None], row_hashes)


def paired_counts(tree_seeds: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
    """Element-wise version of ``draw_bootstrap_counts`` for the given (tree, row) pairs."""
    draws = (tree_seeds | 1) * row_hashes.view(np.uint64)
    draws >>= 64 - _DRAW_BITS
    return _POISSON_LOOKUP.take(draws.view(np.int64), mode="wrap")
