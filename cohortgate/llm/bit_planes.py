"""Compute exact cross-products of integer vectors using popcounts.

Each dimension is shifted to a minimum of zero and split into bit planes, and each plane is packed
across rows into 64-bit words. The sum of ``x * y`` over the rows is then the sum, over the planes
``p`` of ``x`` and ``q`` of ``y``, of ``2 ** (p + q)`` times the popcount of their bitwise AND.
Results are Python integers, so there is no rounding or overflow.
"""

from __future__ import annotations

import numpy as np


def pack_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack an unsigned (row, dimension) matrix into words indexed by (plane, dimension, block).

    Each block holds 64 rows.
    """
    n_rows, n_dimensions = values.shape
    max_value = int(values.max(initial=0))
    columns = np.zeros(
        (n_dimensions, -(-n_rows // 64) * 64), np.min_scalar_type(max_value)
    )
    columns[:, :n_rows] = values.T
    planes = [
        np.packbits(columns & (1 << plane) != 0, axis=1)
        for plane in range(max(max_value.bit_length(), 1))
    ]
    return np.stack(planes).view(np.uint64)


def compute_plane_products(planes: np.ndarray) -> np.ndarray:
    """Sum ``x[i] * x[j]`` over the rows for every pair of dimensions, given packed bit planes."""
    n_planes, n_dimensions, n_words = planes.shape
    dtype = np.int64 if (64 * n_words) << (2 * n_planes) < 2**63 else object
    weights = np.array([1 << plane for plane in range(n_planes)], dtype)
    upper = np.zeros((n_dimensions, n_dimensions), dtype)
    for plane, dimension in zip(*np.nonzero(planes.any(axis=2))):
        common_bits = planes[:, dimension:] & planes[plane, dimension]
        counts = (
            np.bitwise_count(common_bits)
            .sum(axis=2, dtype=np.int64)
            .astype(dtype, copy=False)
        )
        upper[dimension, dimension:] += weights[plane] * (weights @ counts)
    return (upper + np.triu(upper, 1).T).astype(object)


def compute_moments(rows: np.ndarray) -> np.ndarray:
    """Compute the cross-product matrix of int64 rows after prepending a column of ones.

    The first entry is the row count, and the rest of the first row holds the column sums.
    """
    minima = rows.min(axis=0)
    # The difference may overflow int64, but is correct when reinterpreted as unsigned.
    shifted = np.insert((rows - minima).view(np.uint64), 0, 1, axis=1)
    products = compute_plane_products(pack_bit_planes(shifted))
    shift = np.insert(minima, 0, 0).astype(object)
    sums = products[0]
    return products + np.outer(shift, sums) + np.outer(sums + len(rows) * shift, shift)


def compute_scatter_matrix(moments: np.ndarray) -> np.ndarray:
    """Return covariance times the squared row count, from summed :func:`compute_moments` output."""
    count, sums = moments[0, 0], moments[0, 1:]
    return count * moments[1:, 1:] - np.outer(sums, sums)
