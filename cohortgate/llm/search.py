"""Exact top-k inner product search using a pivot distance table (Micó et al., 1994).

By the triangle inequality, each pivot gives a lower bound on the distance between two vectors.
Since ``2 q·x = |q|² + |x|² - d(q, x)²``, it also gives an upper bound on their score. Candidates
are scored in descending order of their tightest bound until no bound reaches the k-th best score.

Vectors with the same two nearest pivots form a *cell*, and cells are partitioned into blocks of
bounded size. Each query first searches a nearby block and uses the k-th best score there as its
pruning threshold (``floor``). A cell's range of pivot distances bounds all of its scores, so the
query is then routed only to the blocks of cells that can reach that threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName
from cohortgate.llm.arrays import (
    Batches,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary,
    to_list_array,
)
from cohortgate.llm.execution import map_batches, get_shuffle_partitions
from cohortgate.operators.joins import measured
from cohortgate.workspace import discard, materialize

N_PIVOTS = 32
# Number of vectors sampled for pivot selection. Pivot choice affects speed, never results.
PIVOT_SAMPLE_SIZE = 2048
BLOCK_ROWS = 4096

_NO_SCORE = np.iinfo(np.int64).min
# Scores are clipped to this magnitude for ranking. A clipped score in the top k raises an error.
_OVERFLOW = np.iinfo(np.int64).max
_QUERY_BATCH_SIZE = 32
_CANDIDATE_BATCH_SIZE = 48
_ROUTING_BATCH_SIZE = 64
# Bounds are computed in single precision, so relax them by well over the rounding error.
_BOUND_TOLERANCE = 2.0**-18


def quantise(vector: ColumnOrName, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where the result is not finite.

    The results are doubles, which represent them exactly at any magnitude.
    """

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        is_integral = F.abs(scaled) >= 2.0**52
        return F.when(~is_integral, F.floor(scaled)).when(
            F.abs(scaled) < float("inf"), scaled
        )

    return F.transform(vector, quantise_component)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer-valued lists to matrix rows, truncated or zero-padded to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    offsets = vectors.offsets.to_numpy()
    lengths = np.minimum(np.diff(offsets), width)
    values = vectors.values.to_numpy()[concat_ranges(offsets[:-1], lengths)]
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _cast_for_exact_products(matrix: np.ndarray, max_sq_norm: float) -> np.ndarray:
    """Cast to the fastest dtype that gives exact inner products up to the given squared norm."""
    if max_sq_norm < 2.0**62:
        return matrix.astype(np.float32 if max_sq_norm < 2**24 else np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)


def _decode_pivot_distances(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_binary(rows["distances"], np.float64)[0].reshape(len(rows), -1)


def _compute_pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivots], axis=1
    )


def _select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = np.zeros((1, sample.shape[1]))
    min_dists = _compute_pivot_distances(sample, pivots)[:, 0]
    while len(pivots) < max_pivots and min_dists.max(initial=0) > 0:
        pivots = np.vstack([pivots, sample[min_dists.argmax()]])
        min_dists = np.minimum(
            min_dists, _compute_pivot_distances(sample, pivots[-1:])[:, 0]
        )
    return pivots


def search_block(queries: pa.Table, block: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top ``k`` matches in a block that score at least its ``floor``.

    The ``n_scored`` column holds the number of candidates scored for the query.
    """
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    vectors = _to_matrix(block["vector"], width)
    query_vectors = _to_matrix(queries["vector"], width)
    block_dists, query_dists = _decode_pivot_distances(
        block
    ).T, _decode_pivot_distances(queries)
    sq_norms = block_dists[0] ** 2
    query_sq_norms = query_dists[:, 0] ** 2
    max_sq_norm = max(sq_norms.max(), query_sq_norms.max()) * (1 + _BOUND_TOLERANCE)
    vectors = _cast_for_exact_products(vectors, max_sq_norm)
    query_vectors = _cast_for_exact_products(query_vectors, max_sq_norm)
    max_dist = max(block_dists.max(), query_dists.max(), 1)
    block_dists, query_dists = (
        (dists / max_dist).astype(np.float32, "C")
        for dists in (block_dists, query_dists)
    )
    thresholds = queries["floor"].fill_null(_NO_SCORE).to_numpy()
    results = []
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        min_dists = np.maximum(
            _compute_lower_bounds(query_dists[batch], block_dists) - _BOUND_TOLERANCE, 0
        ) * np.float64(max_dist)
        bounds = (query_sq_norms[batch, None] / 2 + sq_norms / 2) * (
            1 + _BOUND_TOLERANCE
        ) - min_dists**2 / 2
        np.maximum(bounds, _NO_SCORE, out=bounds)
        bounds[query_ids[batch, None] == ids] = -np.inf
        rows, columns, scores, n_scored = _score_with_pruning(
            query_vectors[batch], vectors, bounds, thresholds[batch], k
        )
        hits = {
            "query": queries["query"][batch].take(rows),
            "query_id": query_ids[batch][rows],
            "vec_id": ids[columns],
            "score": scores,
            "n_scored": n_scored[rows],
        }
        results.append(pa.table(hits))
    return pa.concat_tables(results).combine_chunks()


def _compute_lower_bounds(
    query_dists: np.ndarray, block_dists: np.ndarray
) -> np.ndarray:
    """Return the largest absolute difference in pivot distance for each query-candidate pair."""
    bounds = np.empty((len(query_dists), block_dists.shape[1]), np.float32)
    diffs = np.empty_like(block_dists)
    for dists, row in zip(query_dists, bounds):
        np.abs(np.subtract(block_dists, dists[:, None], out=diffs), out=diffs).max(
            axis=0, out=row
        )
    return bounds


def _score_with_pruning(
    query_vectors: np.ndarray,
    vectors: np.ndarray,
    bounds: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Score candidates in descending order of their upper bound, with early termination.

    A query stops once the next bound is below its threshold or its k-th best score. Returns the
    query indices, candidate indices and scores of the top matches, and the number of candidates
    scored per query.
    """
    order = np.argsort(-bounds, axis=1)
    thresholds = thresholds.copy()
    bounds = np.take_along_axis(bounds, order, axis=1)
    scores = np.full(bounds.shape, _NO_SCORE)
    top_scores = np.full((len(query_vectors), k), _NO_SCORE)
    active = np.arange(len(query_vectors))
    for start in range(0, len(vectors), _CANDIDATE_BATCH_SIZE):
        active = active[bounds[active, start] >= thresholds[active]]
        if not len(active):
            break
        batch = active, slice(start, start + _CANDIDATE_BATCH_SIZE)
        products = (
            vectors.take(order[batch], axis=0) @ query_vectors[active, :, None]
        )[:, :, 0]
        if products.dtype == object:
            products = products.clip(-_OVERFLOW, _OVERFLOW)
        batch_scores = np.where(
            bounds[batch] > -np.inf, products.astype(np.int64), _NO_SCORE
        )
        scores[batch] = batch_scores
        top_scores[active] = np.sort(
            np.hstack([top_scores[active], batch_scores]), axis=1
        )[:, -k:]
        thresholds[active] = np.maximum(thresholds[active], top_scores[active, 0])
    rows, positions = np.nonzero(
        scores >= np.maximum(thresholds, _NO_SCORE + 1)[:, None]
    )
    columns = order[rows, positions]
    values = scores[rows, positions]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top = np.lexsort((columns, -values, rows))[ranks < k]
    return rows[top], columns[top], values[top], (scores > _NO_SCORE).sum(axis=1)


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    element_type = (
        "double" if dict(rows.dtypes)["vector"] == "array<double>" else "long"
    )
    # The generator blocks filter pushdown, which would compute each vector a second time.
    vector_expr = f"explode(array(CAST(vector AS array<{element_type}>))) AS vector"
    return rows.selectExpr("bigint(vec_id) AS id", vector_expr).filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _with_pivot_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``distances`` to the pivots, and its ``cell``."""

    def add_distances(batches: Batches) -> Batches:
        for batch in batches:
            dists = _compute_pivot_distances(
                _to_matrix(batch["vector"], pivots.shape[1]), pivots
            )
            packed = to_binary(dists, np.arange(len(batch) + 1) * len(pivots))
            nearest = np.argsort(dists, axis=1, kind="stable")[:, :2]
            cells = pa.array(nearest[:, 0] * len(pivots) + nearest[:, -1])
            yield batch.append_column("distances", packed).append_column("cell", cells)

    return map_batches(
        rows, add_distances, f"{rows.schema.toDDL()}, distances binary, cell long"
    )


class CellStats(NamedTuple):
    """Per-cell row counts (``sizes``) and min/max distances to each pivot (``least``/``most``)."""

    sizes: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @classmethod
    def measure(cls, index_df: DataFrame, n_pivots: int) -> CellStats:
        """Aggregate a materialized index table, collecting at most ``n_pivots**3`` rows."""

        def aggregate_batches(batches: Batches) -> Batches:
            for batch in batches:
                cells, counts = np.unique(batch["cell"].to_numpy(), return_counts=True)
                sorted_dists = _decode_pivot_distances(batch)[
                    np.argsort(batch["cell"].to_numpy())
                ]
                starts = lengths_to_offsets(counts)[:-1]
                flat_indices = (cells[:, None] * n_pivots + np.arange(n_pivots)).ravel()
                extrema = (
                    ufunc.reduceat(sorted_dists, starts).ravel()
                    for ufunc in (np.minimum, np.maximum)
                )
                columns = [flat_indices, counts.repeat(n_pivots), *extrema]
                yield pa.record_batch(columns, ["place", "size", "least", "most"])

        schema = "place long, size long, least double, most double"
        aggregated = (
            map_batches(index_df.select("cell", "distances"), aggregate_batches, schema)
            .groupBy("place")
            .agg(F.sum("size"), F.min("least"), F.max("most"))
            .toArrow()
        )
        stats = np.zeros((3, n_pivots**3))
        stats[:, aggregated[0].to_numpy()] = [
            column.to_numpy() for column in aggregated.columns[1:]
        ]
        sizes, min_dists, max_dists = stats.reshape(3, -1, n_pivots)
        return cls(sizes[:, 0].astype(np.int64), min_dists, max_dists)

    def best_possible(
        self, query_vectors: np.ndarray, query_dists: np.ndarray, pivots: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the score for each query-cell pair.

        A cell lies in a spherical shell around each pivot, which gives a lower bound on its
        distance to the query. In addition, a vector within ``r`` of a pivot ``p`` scores at most
        ``q·p + |q| r``. The tighter of the two bounds is used.
        """
        non_empty = np.flatnonzero(self.sizes)
        min_dists = self.least[non_empty]
        max_dists = self.most[non_empty]
        query_norms = query_dists[:, :1]
        tolerance = _BOUND_TOLERANCE * max(max_dists.max(initial=0), query_dists.max())
        cell_dists = np.zeros((len(query_vectors), len(non_empty)))
        ball_bounds = np.inf
        for pivot, dists, low, high in zip(
            pivots, query_dists.T[:, :, None], min_dists.T, max_dists.T
        ):
            cell_dists = np.maximum(
                cell_dists, np.maximum(low - dists, dists - high) - tolerance
            )
            ball_bounds = np.minimum(
                ball_bounds,
                (query_vectors @ pivot)[:, None] + query_norms * (high + tolerance),
            )
        shell_bounds = (query_norms**2 + max_dists[:, 0] ** 2) / 2 * (
            1 + _BOUND_TOLERANCE
        ) - cell_dists**2 / 2
        bounds = np.full((len(query_vectors), len(self.sizes)), -np.inf)
        bounds[:, non_empty] = np.maximum(
            np.minimum(shell_bounds, ball_bounds), _NO_SCORE
        )
        return bounds


def _split_batches(batches: Batches, size: int) -> Batches:
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _get_block_ranges(
    cell_mask: np.ndarray, first_blocks: np.ndarray, last_blocks: np.ndarray
) -> pa.ListArray:
    """Return the contiguous ``first``-``last`` block ranges that cover each query's cells."""
    queries, cells = np.nonzero(cell_mask)
    has_gap = np.append(False, first_blocks[cells[1:]] > last_blocks[cells[:-1]] + 1)[
        : len(cells)
    ]
    runs = run_offsets(queries, np.cumsum(has_gap))
    endpoints = [first_blocks[cells[runs[:-1]]], last_blocks[cells[runs[1:] - 1]]]
    query_offsets = np.searchsorted(queries[runs[:-1]], np.arange(len(cell_mask) + 1))
    return to_list_array(
        pa.StructArray.from_arrays(endpoints, ["first", "last"]), query_offsets
    )


@dataclass(frozen=True)
class PivotIndex:
    """Materialized vectors with their distances to ``pivots``. The first pivot is the origin."""

    pivots: np.ndarray
    table: DataFrame
    cells: CellStats
    block_rows: int

    @classmethod
    def build(
        cls, rows: DataFrame, n_pivots: int = N_PIVOTS, block_rows: int = BLOCK_ROWS
    ) -> PivotIndex:
        """Build an index from ``vec_id`` and an integer-valued ``vector``, ignoring other columns.

        Rows with a null id, vector or component are dropped. All others are indexed regardless of
        vector length. Shorter vectors are treated as zero-padded, and rows are not deduplicated.
        """
        rows = materialize(_select_valid_vectors(rows))
        width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = (
            rows.orderBy(F.xxhash64("id", "vector")).limit(PIVOT_SAMPLE_SIZE).toArrow()
        )
        pivots = _select_farthest_pivots(_to_matrix(sample["vector"], width), n_pivots)
        index_df = materialize(_with_pivot_distances(rows, pivots))
        discard(rows)
        return cls(
            pivots, index_df, CellStats.measure(index_df, len(pivots)), block_rows
        )

    @property
    def n_blocks(self) -> int:
        return max(1, -(-int(self.cells.sizes.sum()) // self.block_rows))

    def top_k(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query row's top ``k``.

        Queries have the same schema as indexed rows and never match rows with the same id. Ties are
        broken by the smaller ``vec_id``. A query with fewer than ``k`` candidates returns them all,
        and one with none returns no rows. Fails if a returned score would overflow 64 bits.
        """
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        overflow_error = F.raise_error(
            F.format_string("a score of query %d overflows", "query_id")
        )
        score = F.when(F.abs("score") < _OVERFLOW, F.col("score")).otherwise(
            overflow_error
        )
        return (
            self._search(self.route(queries, k), k)
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", score.alias("score"))
        )

    def route(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query and its ``floor`` once per ``block`` that may hold a top-k match."""
        distances_df = _with_pivot_distances(
            _select_valid_vectors(queries), self.pivots
        )
        query_df = materialize(
            distances_df.withColumn("query", F.monotonically_increasing_id())
        )
        probe_df = query_df.withColumns(
            {"block": self._own_block(), "floor": F.lit(None).cast("long")}
        )
        thresholds_df = (
            self._search(probe_df, k)
            .groupBy("query")
            .agg(F.expr(f"if(count(*) = {k}, min(score), NULL) AS floor"))
        )
        joined_df = query_df.join(thresholds_df, "query", "left")
        cells = self.cells
        pivots = self.pivots
        offsets = lengths_to_offsets(cells.sizes)
        first_blocks = offsets[:-1] // self._rows_per_block
        last_blocks = (offsets[1:] - 1) // self._rows_per_block

        def add_block_ranges(batches: Batches) -> Batches:
            for batch in _split_batches(batches, _ROUTING_BATCH_SIZE):
                vectors = _to_matrix(batch["vector"], pivots.shape[1])
                bounds = cells.best_possible(
                    vectors, _decode_pivot_distances(batch), pivots
                )
                cell_mask = (
                    bounds >= batch["floor"].fill_null(_NO_SCORE).to_numpy()[:, None]
                )
                yield batch.append_column(
                    "runs", _get_block_ranges(cell_mask, first_blocks, last_blocks)
                )

        schema = (
            f"{joined_df.schema.toDDL()}, runs array<struct<first: long, last: long>>"
        )
        return (
            materialize(map_batches(joined_df, add_block_ranges, schema))
            .selectExpr("* EXCEPT (runs)", "inline(runs)")
            .selectExpr(
                "* EXCEPT (first, last)", "explode(sequence(first, last)) AS block"
            )
        )

    @property
    def _rows_per_block(self) -> int:
        return max(1, -(-int(self.cells.sizes.sum()) // self.n_blocks))

    def _own_block(self) -> Column:
        """Return the block that each row is assigned to.

        Cells are concatenated and split into equal-sized blocks, so a large cell spans several.
        """
        cell_offset, cell_size = (
            F.expr(f"array({', '.join(f'{n}L' for n in values)})")[F.col("cell")]
            for values in (
                lengths_to_offsets(self.cells.sizes),
                np.maximum(self.cells.sizes, 1),
            )
        )
        return F.floor(
            (cell_offset + F.pmod(F.xxhash64("id"), cell_size)) / self._rows_per_block
        )

    def _search(self, query_df: DataFrame, k: int) -> DataFrame:
        """Search each query's ``block``, salting the queries and replicating the block per salt."""
        width = self.pivots.shape[1]
        n_partitions = get_shuffle_partitions(query_df.sparkSession)
        columns = ["query", "query_id", "vec_id", "score"]

        def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
            if not len(queries) or not len(block):
                return pa.schema(dict.fromkeys(columns, pa.int64())).empty_table()
            return search_block(queries, block, width, k).select(columns)

        # With few blocks, use more salts than the query count requires so that no task is idle.
        min_salts = f"least({-(-n_partitions // self.n_blocks)}, ceil(count(*) / {_QUERY_BATCH_SIZE}))"
        n_salts = F.expr(
            f"greatest(ceil(count(*) / {self.block_rows}), {min_salts}) AS n_lots"
        )
        salt_counts_df = measured(query_df.groupBy("block").agg(n_salts))

        def group_by_tile(rows: DataFrame, salt_expr: str):
            salted_df = rows.join(salt_counts_df, "block").withColumn(
                "lot", F.expr(salt_expr)
            )
            tiled_df = salted_df.withColumn(
                "tile", F.expr("shiftleft(block, 32) + lot")
            )
            return (
                tiled_df.drop("n_lots")
                .repartition(n_partitions, "tile")
                .groupBy("tile")
            )

        queries = group_by_tile(query_df, "pmod(xxhash64(query), n_lots)")
        blocks = self.table.withColumn("block", self._own_block())
        blocks = group_by_tile(blocks, "explode(sequence(0, n_lots - 1))")
        return queries.cogroup(blocks).applyInArrow(
            search_tile, ", ".join(f"{c} long" for c in columns)
        )
