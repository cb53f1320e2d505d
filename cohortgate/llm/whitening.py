"""PCA whitening of fixed-point embeddings using an exact covariance matrix.

Each task computes the cross-products of its rows by popcount (see
:mod:`cohortgate.llm.bit_planes`), and Spark sums them. The totals are centred in integer arithmetic
and rounded once, just before the eigendecomposition. The fit is therefore independent of row order
and partitioning, and loses no precision when the mean is far from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName
from cohortgate.llm import bit_planes
from cohortgate.llm.arrays import Batches, to_list_array
from cohortgate.llm.execution import map_batches
from cohortgate.workspace import materialize

# Fixed-point values are clamped to this magnitude so the difference of any two fits in a long.
FULL_SCALE = 2**61

# Arbitrary-precision totals are split into digits of this many bits, which Spark sums as decimals.
_DIGIT_BITS = 62
_DECIMAL = pa.decimal128(38, 0)


def to_fixed_point(embedding: ColumnOrName, scale: int, zero_point: int = 0) -> Column:
    """Quantise each element ``c`` to ``floor(scale * c) + zero_point``, or null if not finite."""

    def quantize(value: Column) -> Column:
        value = value.cast("double")
        clamped = F.least(
            F.greatest(value * scale, F.lit(-FULL_SCALE)), F.lit(FULL_SCALE)
        )
        return F.when(F.abs(value) < float("inf"), F.floor(clamped) + zero_point)

    return F.transform(embedding, quantize)


def _filter_complete_vectors(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    # The explode blocks filter pushdown, which would compute each vector a second time.
    vector = F.explode(F.array(F.col("vector").cast("array<bigint>"))).alias("vector")
    return vectors.select(*passthrough_cols, vector).filter(
        "NOT exists(vector, entry -> entry IS NULL)"
    )


def _deduplicate_vectors(vectors: DataFrame, padding: int) -> tuple[DataFrame, int]:
    """Return distinct null-free vectors without trailing padding, and the max untrimmed length."""
    trimmed_length = (
        f"array_max(transform(vector, (entry, n) -> IF(entry = {padding}, 0, n + 1)))"
    )
    trimmed = f"IF(try_element_at(vector, -1) = {padding}, slice(vector, 1, {trimmed_length}), vector)"
    observation = Observation()
    distinct_vectors = materialize(
        _filter_complete_vectors(vectors)
        .groupBy(F.expr(trimmed).alias("vector"))
        .agg(F.max(F.size("vector")).alias("width"))
        .observe(observation, F.expr("coalesce(max(width), 0) AS width"))
    )
    return distinct_vectors.drop("width"), observation.get["width"]


def _to_matrix(vectors: pa.Array, width: int, padding: int) -> np.ndarray:
    rows = np.full((len(vectors), width), padding, np.int64)
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"a vector has more than the {width} dimensions that were fitted"
        )
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def _split_into_digits(values: np.ndarray) -> Iterator[np.ndarray]:
    """Split arbitrary-precision integers into signed 64-bit digits, least significant first."""
    signs = np.where(values < 0, -1, 1)
    remaining = np.abs(values)
    while remaining.any():
        yield signs * (remaining % 2**_DIGIT_BITS).astype(np.int64)
        remaining = remaining >> _DIGIT_BITS


def compute_exact_moments(
    vectors: DataFrame, width: int, padding: int = 0
) -> np.ndarray:
    """Compute :func:`bit_planes.compute_moments` over the entire ``vector`` column.

    Only the resulting matrix is collected to the driver.
    """
    upper_indices = np.triu_indices(width + 1)

    def compute_partition_moments(batches: Batches) -> Batches:
        moments = np.zeros((width + 1, width + 1), object)
        for batch in filter(len, batches):
            moments += bit_planes.compute_moments(
                _to_matrix(batch["vector"], width, padding)
            )
        for position, digits in enumerate(
            _split_into_digits(moments[np.triu_indices(width + 1)])
        ):
            cells = np.flatnonzero(digits)
            columns = [cells, np.full(len(cells), position), digits[cells]]
            yield pa.record_batch(columns, ["cell", "place", "digit"])

    digit_sums = (
        map_batches(
            vectors, compute_partition_moments, "cell long, place long, digit long"
        )
        .groupBy("cell", "place")
        .agg(F.sum(F.col("digit").cast("decimal(28, 0)")))
        .toArrow()
    )
    upper_values = np.zeros(len(upper_indices[0]), object)
    for cell, position, digit in zip(
        *(column.to_pylist() for column in digit_sums.columns)
    ):
        upper_values[cell] += int(digit) << (position * _DIGIT_BITS)
    moments = np.zeros((width + 1, width + 1), object)
    moments[upper_indices] = moments.T[upper_indices] = upper_values
    return moments


@dataclass(frozen=True)
class PrincipalComponents:
    """The leading unit eigenvectors of a covariance matrix, stored as the columns of ``axes``.

    ``n`` is the number of fitted vectors, ``sums`` their exact per-dimension sums, and
    ``variances`` the eigenvalues.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, moments: np.ndarray, n_components: int | None) -> PrincipalComponents:
        n = moments[0, 0]
        scatter = bit_planes.compute_scatter_matrix(moments)
        divisor = max(n, 1) ** 2
        variances, axes = np.linalg.eigh((scatter / divisor).astype(float))
        tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
        top_indices = np.flatnonzero(variances > tolerance)[::-1][: max(n - 1, 0)][
            :n_components
        ]
        axes = axes[:, top_indices]
        # Eigenvector signs are arbitrary. Make the largest-magnitude entry positive for determinism.
        axes *= [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
        return cls(
            n, moments[0, 1:], axes, variances[top_indices], np.trace(scatter) / divisor
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        offsets, remainders = self._from_mean(rows)
        centred = offsets - (remainders / max(self.n, 1)).astype(float)
        return centred @ (self.axes / np.sqrt(self.variances))

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Return the exact sum of ``(n * x - sums) ** 2`` over dimensions for each row ``x``."""
        offsets, remainders = self._from_mean(rows)
        max_offset = int(np.abs(offsets).max(initial=0))
        dtype = (
            np.int64
            if len(remainders) * max_offset * max(max_offset, self.n) < 2**63
            else object
        )
        offsets = offsets.astype(dtype, copy=False)
        squared_norms = (offsets * offsets).sum(axis=1).astype(object)
        cross_terms = (offsets @ remainders.astype(dtype)).astype(object)
        return self.n**2 * squared_norms - 2 * self.n * cross_terms + sum(remainders**2)

    def _from_mean(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows minus the floored mean, and the mean's remainder in units of ``1/n``."""
        n = max(self.n, 1)
        return rows - (self.sums // n).astype(np.int64), self.sums % n


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to the distinct values of an integer ``vector`` column.

    Vectors are deduplicated for the fit so that frequent ones do not bias it, and duplicates are
    dropped map-side before the shuffle. Vectors that are null or contain nulls are excluded from
    both the fit and the output. Vectors shorter than the longest are padded with ``padding``. Every
    other row produces an output row, including duplicates and rows with a null id. Other columns
    are ignored.

    Zero-variance directions cannot be whitened, so too few or collinear vectors give fewer
    components than requested, and empty input or a single vector gives none. Repeated eigenvalues
    get an arbitrary orthonormal basis. Each task holds one batch and one square matrix in memory.
    """

    components: PrincipalComponents
    distinct: DataFrame
    padding: int

    @classmethod
    def fit(
        cls, vectors: DataFrame, n_components: int | None = None, padding: int = 0
    ) -> WhiteningModel:
        """Fit the model, keeping the top ``n_components`` by variance (all by default)."""
        distinct_vectors, width = _deduplicate_vectors(vectors, padding)
        moments = compute_exact_moments(distinct_vectors, width, padding)
        return cls(
            PrincipalComponents.of(moments, n_components), distinct_vectors, padding
        )

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return each row's ``vec_id``, ``whitened`` vector and ``deviation``, without a shuffle.

        ``deviation`` is the squared distance from the mean multiplied by ``n ** 2``. It is exact,
        and null only if it exceeds 38 digits.
        """
        components = self.components
        padding = self.padding

        def whiten_partition(batches: Batches) -> Batches:
            for batch in batches:
                rows = _to_matrix(batch["vector"], len(components.sums), padding)
                whitened = components.whiten(rows)
                offsets = np.arange(len(rows) + 1) * whitened.shape[1]
                deviations = [
                    value if value < 10**38 else None
                    for value in components.deviations(rows)
                ]
                columns = [
                    to_list_array(whitened.ravel(), offsets),
                    pa.array(deviations, _DECIMAL),
                ]
                yield pa.record_batch(
                    [batch["vec_id"], *columns], ["vec_id", "whitened", "deviation"]
                )

        valid_vectors = _filter_complete_vectors(
            vectors.selectExpr("bigint(vec_id) AS vec_id", "vector"), "vec_id"
        )
        return map_batches(
            valid_vectors,
            whiten_partition,
            "vec_id long, whitened array<double>, deviation dec(38)",
        )

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        The covariance is recomputed from the distinct vectors used for the fit.
        """
        components = self.components
        padding = self.padding
        size = len(components.variances) + 1
        if size == 1:
            return 0.0

        def compute_gram_matrix(batches: Batches) -> Batches:
            gram = np.zeros((size, size))
            for batch in batches:
                rows = _to_matrix(batch["vector"], len(components.sums), padding)
                whitened = np.insert(components.whiten(rows), 0, 1, axis=1)
                gram += whitened.T @ whitened
            yield pa.record_batch(
                [np.arange(size * size), gram.ravel()], ["cell", "value"]
            )

        partial_sums = map_batches(
            self.distinct, compute_gram_matrix, "cell long, value double"
        )
        cell_totals = (
            partial_sums.groupBy("cell").sum("value").toArrow().sort_by("cell")
        )
        means = cell_totals.column(1).to_numpy().reshape(size, size) / components.n
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(np.abs(covariance - np.eye(size - 1)).max())
