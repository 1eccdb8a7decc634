"""Hilbert curve indexing, which orders grid cells so that consecutive cells are always adjacent."""

from __future__ import annotations

import numpy as np

_KEY_BITS = 63


def to_unit_cube(points: np.ndarray) -> np.ndarray:
    """Map approximately standard normal coordinates to approximately uniform values between 0 and 1."""
    return (1 + np.tanh(0.8 * points)) / 2


def hilbert_keys(points: np.ndarray, bits: int | None = None) -> np.ndarray:
    """Return the Hilbert index of each row of ``points``, whose coordinates lie between 0 and 1.

    Each axis is quantized into ``2 ** bits`` cells; by default as many as fit in a 64-bit key. Uses the algorithm
    from Skilling, "Programming the Hilbert curve" (2004).
    """
    n_axes = points.shape[1]
    bits = min(_KEY_BITS // n_axes, 31) if bits is None else bits
    if not 0 < bits * n_axes <= _KEY_BITS:
        raise ValueError(f"A key cannot hold {n_axes} axes of {bits} bits")
    axes = np.clip(points.T * 2.0**bits, 0, 2**bits - 1).astype(np.int64, order="C")

    # Starting at the most significant bit, rotate and reflect the lower bits into their cell's coordinate frame.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
