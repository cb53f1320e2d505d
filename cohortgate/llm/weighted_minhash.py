"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard
similarity.
"""

from __future__ import annotations

import numpy as np

from cohortgate.llm.arrays import hash_tuples, generate_seeds

_FEATURE_BATCH_SIZE = 128


class WeightedSampler:
    """Draws ``n_bands * band_size`` samples using hash-derived pseudorandom numbers."""

    def __init__(self, n_bands: int, band_size: int):
        self._n_bands = n_bands
        self._multipliers = generate_seeds(5 * n_bands * band_size, stream=0).reshape(
            5, -1, 1
        )

    def samples(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: one hash of the selected feature and level per sample.

        ``features`` must already be hashed and ``weights`` must be positive.
        """
        sample_indices = np.arange(self._multipliers.shape[1])
        min_costs = np.full(len(sample_indices), np.inf, np.float32)
        selected = np.zeros((2, len(sample_indices)), np.int64)
        log_weights = np.log(weights, dtype=np.float32)
        for batch_start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _FEATURE_BATCH_SIZE)
            uniform = self._uniforms(features[batch])
            (r, c), beta = -np.log(uniform[:2] * uniform[2:4]), uniform[4]
            levels = np.floor(log_weights[batch] / r + beta)
            costs = np.log(c) - r * (levels - beta + 1)
            best = costs.argmin(axis=1)
            improved = sample_indices[costs[sample_indices, best] < min_costs]
            best = best[improved]
            min_costs[improved] = costs[improved, best]
            selected[:, improved] = batch_start + best, levels[improved, best]
        return hash_tuples([features[selected[0]], selected[1].view(np.uint64)])

    def bands(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one int64 LSH key per band, shared by sets whose samples in that band match."""
        band_samples = self.samples(features, weights).reshape(-1, self._n_bands)
        return hash_tuples(
            [np.arange(self._n_bands, dtype=np.uint64), *band_samples]
        ).view(np.int64)

    def _uniforms(self, features: np.ndarray) -> np.ndarray:
        """Return five uniform values in the open interval (0, 1) per sample and feature."""
        bits = self._multipliers * features.astype(np.uint32)
        bits ^= (features >> 32).astype(np.uint32)
        bits ^= bits >> 16
        bits *= 0x7FEB352D
        bits >>= 8
        bits |= 1
        return np.multiply(bits.view(np.int32), 2.0**-24, dtype=np.float32)
