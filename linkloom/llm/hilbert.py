"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each grid cell's Hilbert index as a row of bytes that sorts in numeric order.

    Args:
        cells: One row of ``uint8`` coordinates below ``2 ** bits`` per cell, with any number of
            dimensions.
    """
    axes = cells.T.copy()
    # Undo the curve's reflections and rotations at each level, from coarsest to finest.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
