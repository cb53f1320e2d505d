import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from cohortgate.llm import bit_planes, queries
from cohortgate.llm.whitening import (
    FULL_SCALE,
    WhiteningModel,
    compute_exact_moments,
    to_fixed_point,
)
from tests.support import row_multiset, evaluate_expression, make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_moments(rows):
    augmented = np.insert(np.array(rows, object), 0, 1, axis=1)
    return augmented.T @ augmented


@examples(deadline=None)
@given(
    arrays(np.int64, st.tuples(st.integers(1, 130), st.integers(0, 4))),
    st.integers(0, 62),
)
def test_bit_plane_moments_match_integer_products(rows, shift):
    assert (
        bit_planes.compute_moments(rows >> shift) == reference_moments(rows >> shift)
    ).all()


@pytest.mark.parametrize("partitions", [1, 7])
def test_moments_beyond_128_bits_are_exact_for_any_partitioning(spark, partitions):
    rows = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (300, 3)).tolist()
    vectors = make_df(spark, VECTOR_SCHEMA, enumerate(rows)).repartition(partitions)
    assert (compute_exact_moments(vectors, 3) == reference_moments(rows)).all()


def test_whitening_is_invariant_to_large_mean_shift(spark):
    rows = np.random.default_rng(2).integers(-9, 9, (200, 5))
    base_df, shifted_df = (
        make_df(spark, VECTOR_SCHEMA, enumerate((rows + offset).tolist()))
        for offset in (0, 10**17)
    )
    assert row_multiset(WhiteningModel.fit(base_df).transform(base_df)) == row_multiset(
        WhiteningModel.fit(shifted_df).transform(shifted_df)
    )


def test_query_matches_numpy_reference(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    x_unique = np.unique(x, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(x_unique.T, bias=True))
    expected = (
        (x - x_unique.mean(axis=0))
        @ eigenvectors[:, :-17:-1]
        / np.sqrt(variances[:-17:-1])
    )

    actual = (
        queries.whitened_embeddings(spark, medium_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(-1, 16) for name in actual.column_names
    }
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    assert np.allclose(columns["whitened"], expected * signs, atol=1e-7)
    assert np.allclose(columns["explained"], variances[:-17:-1] / variances.sum())
    assert (
        columns["deviation"].T
        == ((len(x_unique) * x - x_unique.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (columns["component"] == np.arange(1, 17)).all() and (
        columns["n"] == len(x_unique)
    ).all()
    assert columns["identity_error"].max() < 1e-9


def test_fit_deduplicates_and_skips_incomplete_vectors(spark):
    rows = [
        (1, [0, 0]),
        *[(2, [4, 0])] * 50,
        (None, [0, 2]),
        (4, [4, 2]),
        (5, [4]),
        (6, []),
    ]
    vectors = make_df(spark, VECTOR_SCHEMA, [*rows, (7, None), (8, [1, None])])
    vectors = vectors.withColumns({"whitened": F.lit("x"), "deviation": F.lit(0)})
    model = WhiteningModel.fit(vectors)
    assert (model.components.n, model.components.explained) == (4, [0.8, 0.2])
    expected = {
        1: (-1, -1),
        2: (1, -1),
        None: (-1, 1),
        4: (1, 1),
        5: (1, -1),
        6: (-1, -1),
    }
    assert row_multiset(model.transform(vectors)) == row_multiset(
        (vec_id, expected[vec_id], 80) for vec_id, _ in rows
    )


@pytest.mark.parametrize(
    ("rows", "n_components"),
    [([], 0), ([[3, 4]], 0), ([[], []], 0), ([[0, 0, 7], [1, 2, 7], [3, 6, 7]], 1)],
)
def test_zero_variance_components_are_dropped(spark, rows, n_components):
    vectors = make_df(spark, VECTOR_SCHEMA, enumerate(rows))
    model = WhiteningModel.fit(vectors, 16)
    sizes = [len(row.whitened) for row in model.transform(vectors).collect()]
    assert sizes == [n_components] * len(rows) and model.identity_error() < 1e-9


def test_handles_repeated_eigenvalues(spark):
    vectors = make_df(
        spark, VECTOR_SCHEMA, enumerate([[1, 0], [-1, 0], [0, 1], [0, -1]])
    )
    assert WhiteningModel.fit(vectors).identity_error() < 1e-12


def test_query_handles_empty_table(spark, tmp_path):
    empty_df = make_df(spark, "vec_id long, embedding array<float>", [])
    empty_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert not queries.whitened_embeddings(spark, str(tmp_path)).collect()


def test_fixed_point_rounds_down_saturates_and_maps_non_finite_to_null(spark):
    values = [[0.5, -0.001, 3e38], [float("nan"), float("-inf"), None], None]
    actual = evaluate_expression(
        spark, "array<float>", values, lambda column: to_fixed_point(column, 64, 10)
    )
    assert actual == [[42, 9, FULL_SCALE + 10], [None] * 3, None]
