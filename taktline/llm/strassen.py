"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

from __future__ import annotations

import numpy as np

# Minimum submatrix dimension. Below this, the extra additions outweigh the saved multiplications.
LEAF_SIZE = 16


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices of any size.

    Inputs are zero-padded so every dimension can be halved at each recursion level. Intermediate
    sums may overflow, but the wraparound cancels out: any result entry that fits in int64 is exact.
    """
    levels = max((min(*left.shape, len(right)) // leaf_size).bit_length() - 1, 0)
    padded = (
        np.pad(matrix, [(0, -n % 2**levels) for n in matrix.shape])
        for matrix in (left, right)
    )
    return _multiply(*padded, levels)[: len(left), : len(right)]


def _multiply(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return np.einsum("ik,jk->ij", left, right)
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    factors = (
        (a11 + a22, b11 + b22),
        (a21 + a22, b11),
        (a11, b12 - b22),
        (a22, b21 - b11),
        (a11 + a12, b22),
        (a21 - a11, b11 + b12),
        (a12 - a22, b21 + b22),
    )
    m1, m2, m3, m4, m5, m6, m7 = (_multiply(*pair, levels - 1) for pair in factors)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    return [
        quadrant for half in np.vsplit(matrix, 2) for quadrant in np.hsplit(half, 2)
    ]
