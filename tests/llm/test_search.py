import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortgate.llm.search import PivotIndex, quantise, search_block
from tests.llm.corpora import documents

SCHEMA = "vec_id long, vector array<long>"


def make_clustered_vectors(count, dim, spread):
    rng = np.random.default_rng(0)
    centres = rng.integers(-20 * spread, 20 * spread, (8, dim))
    vectors = centres[rng.integers(8, size=count)] + rng.integers(
        -spread, spread + 1, (count, dim)
    )
    return list(enumerate(vectors.tolist()))


def brute_force_neighbours(rows, k):
    valid_rows = [
        (i, v) for i, v in rows if i is not None and v is not None and None not in v
    ]
    neighbours = []
    for query_id, query in (row for row in valid_rows if row[0] % 5 == 0):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in valid_rows
            if i != query_id
        )
        neighbours += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbours)


EDGE_CASE_VECTORS = [
    (0, None),
    (5, [1, None]),
    (None, [1, 1]),
    (10, []),
    (15, [0, 0]),
    (-5, [3]),
    (7, [-1, 2, 9]),
]
CASES = {
    "clusters": make_clustered_vectors(600, 6, 2),
    "large components": make_clustered_vectors(200, 12, 700_000),
    "scores at the ends of 64 bits": [
        *make_clustered_vectors(40, 2, 2),
        *(
            (100 + 5 * n, [(-1) ** n * (2_999_999_999 - n // 4), n % 3])
            for n in range(12)
        ),
    ],
    "one vector in a third of the rows": [
        (i, v if i % 3 else [9] * 4) for i, v in make_clustered_vectors(600, 4, 1)
    ],
    "odd and repeated rows": [*EDGE_CASE_VECTORS, (20, [2, 2]), (20, [2, 2])],
    "one row": [(0, [1])],
    "no rows": [],
}


@pytest.mark.parametrize("case", CASES)
def test_search_matches_brute_force(spark, case):
    df = documents(spark, CASES[case], SCHEMA)
    actual = PivotIndex.build(df, n_pivots=6, block_rows=50).top_k(
        df.filter("vec_id % 5 = 0"), 7
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_neighbours(
        CASES[case], 7
    )


def test_bounds_prune_most_candidates_for_clustered_vectors(spark):
    rows = make_clustered_vectors(3000, 6, 5)
    index_df = PivotIndex.build(spark.createDataFrame(rows, SCHEMA)).table
    queries_df = index_df.filter("id % 5 = 0").selectExpr(
        "*", "id AS query", "bigint(NULL) AS floor"
    )
    hits = search_block(
        queries_df.toArrow(), index_df.toArrow(), width=6, k=3
    ).to_pydict()
    assert np.mean(hits["n_scored"]) < 300
    actual = zip(hits["query_id"], hits["vec_id"], hits["score"])
    assert set(actual) == {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(rows, 3)
    }


def test_queries_are_routed_to_few_blocks_for_clustered_vectors(spark):
    df = spark.createDataFrame(make_clustered_vectors(4000, 24, 5), SCHEMA)
    index = PivotIndex.build(df, block_rows=50)
    assert (
        index.route(df.filter("vec_id % 5 = 0"), 7).count() < 0.2 * 800 * index.n_blocks
    )


def test_quantise_maps_only_non_finite_components_to_null(spark):
    vectors = [
        [0.5, -0.01, 0.0],
        None,
        [1.0, None],
        [float("nan"), float("-inf")],
        [2.0**100],
        [],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "x array<float>")
    actual = [row[0] for row in df.select(quantise(F.col("x"), 64)).collect()]
    assert actual == [[32, -1, 0], None, [64, None], [None, None], [2**106], []]


def test_large_norm_vectors_raise_only_if_returned_score_overflows(spark):
    vectors = [[1.0, 0.0], [1e8, 0.0], [2.0, 3e38], [-3e38, 0.0], [0.5, 0.5]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, x array<float>")
    quantised_df = df.select("vec_id", quantise("x", 64).alias("vector"))
    index = PivotIndex.build(quantised_df)
    query_df = quantised_df.filter("vec_id = 0")
    top_hits = [row[2:] for row in sorted(index.top_k(query_df, 3).collect())]
    assert top_hits == [(1, 409_600_000_000), (2, 8192), (4, 2048)]
    with pytest.raises(Exception, match="a score of query 0 overflows"):
        index.top_k(query_df, 4).collect()
