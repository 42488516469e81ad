"""Exact integer matrix multiplication using fast floating-point BLAS.

A float64 represents every integer up to 2**53 exactly. Integers are split into limbs narrow enough
that no limb dot product exceeds that bound, regardless of BLAS summation order. The partial
products of all limb pairs are then shifted and summed as int64. Based on Ozaki et al.,
"Error-free transformations of matrix multiplication" (Numerical Algorithms, 2012).
"""

from __future__ import annotations

import numpy as np

FLOAT_BITS = 53


def limb_bits(num_terms: int) -> int:
    """Return the maximum limb width that keeps a sum of `num_terms` products below 2**53."""
    return (FLOAT_BITS - max(num_terms - 1, 0).bit_length()) // 2


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split int64 values into as few float64 limbs as needed, least significant first.

    The most significant limb carries the sign. Every limb is smaller than 2**bits in magnitude.
    """
    limbs = []
    while values.size and (values.max() >= 1 << bits or values.min() <= -(1 << bits)):
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right` exactly modulo 2**64 for int64 matrices, optionally batched."""
    bits = limb_bits(left.shape[-1])
    right_limbs = split_limbs(right, bits)
    return sum(
        (left_limb @ right_limb).astype(np.int64) << bits * (left_index + right_index)
        for left_index, left_limb in enumerate(split_limbs(left, bits))
        for right_index, right_limb in enumerate(right_limbs)
        if bits * (left_index + right_index) < 64
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it.

    Both inputs are batches of matrices with one row per point or centroid. Ties go to the lowest
    index. Intermediate terms may overflow safely, since their sum is correct whenever it fits in
    int64. Raises `OverflowError` if a squared distance might not fit.
    """
    mins = np.minimum(points.min(axis=-2), centroids.min(axis=-2))
    maxs = np.maximum(points.max(axis=-2), centroids.max(axis=-2))
    if np.any(((maxs.astype(object) - mins.astype(object)) ** 2).sum(axis=-1) >= 2**63):
        raise OverflowError("squared distances do not fit 64 bits; use a smaller scale")
    distances = -2 * exact_product(points, centroids.swapaxes(-1, -2))
    distances += (points * points).sum(axis=-1)[..., :, None]
    distances += (centroids * centroids).sum(axis=-1)[..., None, :]
    return distances.argmin(axis=-1), distances.min(axis=-1)
