"""Positions of vectors on randomly projected and shifted Hilbert curves (Liao et al., 2001)."""

from __future__ import annotations

import numpy as np

_DIMENSIONS = 10
_BITS = 6


def curve_keys(unit_vectors: np.ndarray, curve_id: int) -> np.ndarray:
    """Return each unit vector's index on curve ``curve_id``. Deterministic across tasks."""
    rng = np.random.default_rng([curve_id, unit_vectors.shape[1]])
    projected = unit_vectors @ rng.normal(size=(unit_vectors.shape[1], _DIMENSIONS))
    # Projections of unit vectors are normally distributed; map them roughly uniformly to (0, 1).
    scaled = 0.5 + 0.5 * np.tanh(0.85 * projected)
    shifted = (scaled + rng.uniform(0.25, 0.75, _DIMENSIONS)) / 2
    return hilbert_index((shifted * 2**_BITS).astype(np.int64), _BITS)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            reflect_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - reflect_bit)
            axes[0] ^= swap_mask | low_bits_mask * reflect_bit
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis >> level ^ index) & 1
    return index
