"""Iterative proportional fitting (raking) of a contingency table (Deming and Stephan, 1940).

Raking rescales the cells to each dimension's target marginals in turn until all of them match,
changing the table as little as possible. Small tables are collected and raked on the driver. Larger
ones, e.g. when every host is a source, stay distributed, and each scaling step is an aggregation
and a join. Both paths produce the same shares.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf, isfinite
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortgate.operators.joins import hide_partitioning
from cohortgate.operators.tablesets import union_by_name
from cohortgate.workspace import discard, materialize, materialize_counted

MAX_COLLECTED_CELLS = 1_000_000
MAX_ITERATIONS = 1000
TOLERANCE = 1e-9
# If the residual changes by less than this in one iteration, fitting has stalled.
_STALL_TOLERANCE = 1e-13

# Either a mapping of value to target share, or an exponent applied to the dimension's current
# shares: 1 leaves them unchanged and 0 makes them uniform.
Target = Mapping[Any, float] | float


def rake_cells(
    cells: DataFrame,
    targets: Mapping[str, Target],
    max_collected_cells: int = MAX_COLLECTED_CELLS,
) -> tuple[DataFrame, float]:
    """Return the cells with a ``fitted`` share column, and the maximum residual from any target.

    ``cells`` has one column per target dimension, plus ``amount``. ``max_collected_cells`` limits
    the size of a table raked on the driver and does not affect the result.
    """
    explicit_targets = (
        target for target in targets.values() if isinstance(target, Mapping)
    )
    if not all(
        isfinite(share) and share >= 0
        for target in explicit_targets
        for share in target.values()
    ):
        raise ValueError("target shares must be finite and not negative")
    materialized_cells, n_cells = materialize_counted(cells)
    return (_rake_gathered if n_cells <= max_collected_cells else _rake_distributed)(
        materialized_cells, targets
    )


def rake(
    amounts: np.ndarray, groups: list[np.ndarray], target_shares: list[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return the cells' fitted shares and the maximum residual from any target.

    In dimension ``d``, cell ``i`` belongs to group ``groups[d][i]``, and ``target_shares[d]`` holds
    the target share of each group.
    """
    fitted, residual = amounts / max(amounts.sum(), 1), inf
    for _ in range(MAX_ITERATIONS):
        for group_ids, target in zip(groups, target_shares):
            marginals = np.bincount(group_ids, fitted, len(target))
            factors = np.divide(
                target, marginals, out=np.zeros(len(marginals)), where=marginals > 0
            )
            fitted = fitted * factors[group_ids]
        fitted /= fitted.sum() or 1
        residuals = (
            np.bincount(group_ids, fitted, len(target)) - target
            for group_ids, target in zip(groups, target_shares)
        )
        prev_residual = residual
        residual = max(np.abs(diff).max(initial=0) for diff in residuals)
        if _has_converged(prev_residual, residual):
            break
    return fitted, float(residual)


def _has_converged(prev_residual: float, residual: float) -> bool:
    return residual <= TOLERANCE or abs(prev_residual - residual) <= _STALL_TOLERANCE


def _compute_target_shares(
    values: list, marginals: np.ndarray, target: Target
) -> np.ndarray:
    """Return a dimension's target shares for the observed values, normalised to sum to 1."""
    if isinstance(target, Mapping):
        weights = np.array([target.get(value, 0) for value in values], np.float64) * (
            marginals > 0
        )
    else:
        weights = np.power(
            marginals, target, out=np.zeros(len(marginals)), where=marginals > 0
        )
    return weights / (weights.sum() or 1)


def _rake_gathered(
    cells: DataFrame, targets: Mapping[str, Target]
) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by([(dimension, "ascending") for dimension in targets])
    amounts = table["amount"].to_numpy()
    groups = []
    target_shares = []
    for dimension, target in targets.items():
        encoded = (
            table[dimension].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        groups.append(encoded.indices.to_numpy())
        marginals = np.bincount(groups[-1], amounts)
        target_shares.append(
            _compute_target_shares(encoded.dictionary.to_pylist(), marginals, target)
        )
    fitted, residual = rake(amounts, groups, target_shares)
    return (
        cells.sparkSession.createDataFrame(
            table.append_column("fitted", pa.array(fitted))
        ),
        residual,
    )


def _normalise_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(
        column, F.col(column) / (df.agg(F.sum(column)).first()[0] or 1)
    )


def _compute_marginals(cells: DataFrame, dimension: str) -> DataFrame:
    """Return the marginal total (``held``) per ``value``, a struct so that joins are null-safe."""
    return cells.groupBy(F.struct(dimension).alias("value")).agg(
        F.sum("fitted").alias("held")
    )


def _build_target_share_table(marginals: DataFrame, target: Target) -> DataFrame:
    """Distributed :func:`_compute_target_shares`, returning ``value`` and ``wanted`` columns."""
    positive_marginals = marginals.filter("held > 0")
    if isinstance(target, Mapping):
        schema = StructType([positive_marginals.schema["value"]]).add(
            "wanted", "double"
        )
        target_rows = [((value,), float(share)) for value, share in target.items()]
        weights = positive_marginals.join(
            marginals.sparkSession.createDataFrame(target_rows, schema), "value"
        )
    else:
        weights = positive_marginals.withColumn("wanted", F.pow("held", float(target)))
    return _normalise_column(materialize(weights.select("value", "wanted")), "wanted")


def _scale_to_target(
    cells: DataFrame, dimension: str, target_shares: DataFrame
) -> DataFrame:
    """Rescale the cells so that one dimension's marginals match its target shares."""
    factors = hide_partitioning(
        _compute_marginals(cells, dimension).join(target_shares, "value")
    )
    return (
        cells.withColumn("value", F.struct(dimension))
        .join(factors, "value", "left")
        .withColumn("fitted", F.expr("fitted * coalesce(try_divide(wanted, held), 0)"))
        .select(*cells.columns)
    )


def _rake_distributed(
    cells: DataFrame, targets: Mapping[str, Target]
) -> tuple[DataFrame, float]:
    cells, residual = cells.withColumn("fitted", F.col("amount")), inf
    target_shares = {
        dimension: _build_target_share_table(
            _compute_marginals(cells, dimension), target
        )
        for dimension, target in targets.items()
    }
    for _ in range(MAX_ITERATIONS):
        for dimension in targets:
            prev_cells, cells = cells, materialize(
                _scale_to_target(cells, dimension, target_shares[dimension])
            )
            discard(prev_cells)
        fitted = _normalise_column(cells, "fitted")
        residuals = [
            _compute_marginals(fitted, dimension)
            .join(shares, "value")
            .selectExpr("abs(held - wanted) AS gap")
            for dimension, shares in target_shares.items()
        ]
        prev_residual = residual
        residual = union_by_name(residuals).agg(F.max("gap")).first()[0] or 0.0
        if _has_converged(prev_residual, residual):
            break
    return fitted, residual
