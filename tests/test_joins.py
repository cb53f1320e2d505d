import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortgate.operators import joins, ordering
from tests.support import row_multiset, get_executed_plan, make_df

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def sides(spark):
    left = make_df(
        spark, "`a.b` string, k int", [("x", 1), ("x", 1), ("y", 2), ("z", None)]
    )
    right = make_df(
        spark, "k int, v string", [(1, "p"), (1, "q"), (3, "r"), (None, "s")]
    )
    return left, right


def test_membership_joins_do_not_duplicate_rows_or_match_null_keys(sides):
    assert row_multiset(joins.keep_members(*sides, "k")) == row_multiset(
        [("x", 1), ("x", 1)]
    )
    assert row_multiset(joins.drop_members(*sides, "k")) == row_multiset(
        [("y", 2), ("z", None)]
    )
    assert row_multiset(joins.flag_membership(*sides, "k", "found")) == row_multiset(
        [("x", 1, True), ("x", 1, True), ("y", 2, False), ("z", None, False)]
    )


def test_outer_joins_match_builtin_joins(sides):
    left, right = sides
    assert row_multiset(joins.left_join(left, right, "k")) == row_multiset(
        left.join(right, "k", "left")
    )
    assert row_multiset(joins.full_join(left, right, "k")) == row_multiset(
        left.join(right, "k", "full")
    )


def test_latest_per_key_preserves_null_values_and_ranks_null_order_last(spark):
    df = make_df(
        spark, "k int, v string, at int", [(1, "z", 1), (1, None, 2), (1, "y", None)]
    )
    assert row_multiset(
        joins.get_latest_per_key(df, "k", "at", n=F.count("*"))
    ) == row_multiset([(1, None, 2, 3)])


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, keys_df: joins.keep_members(skewed_df, keys_df, "k"),
        lambda skewed_df, keys_df: joins.drop_members(skewed_df, keys_df, "k"),
        lambda skewed_df, keys_df: joins.flag_membership(
            skewed_df, keys_df, "k", "found"
        ),
        lambda skewed_df, keys_df: joins.left_join(keys_df, skewed_df, "k"),
        lambda skewed_df, keys_df: joins.full_join(skewed_df, keys_df, "k"),
    ],
    ids=["keep", "drop", "flag", "left with hot partners", "full"],
)
def test_aqe_skew_join_splits_hot_key(spark, settings, join):
    settings(SMALL_CLUSTER_CONF)
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 1, id) AS k", "xxhash64(id) AS v"
    )
    assert "skew=true" in get_executed_plan(join(skewed_df, spark.range(500).toDF("k")))


@pytest.mark.parametrize(
    "max_bytes, strategy", [(1_000, "BroadcastHash"), (100, "SortMerge")]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    sides, max_bytes, strategy
):
    left, right = sides
    joined_df = left.join(joins.measured(right, max_bytes), "k")
    assert f"{strategy}Join" in get_executed_plan(joined_df) and row_multiset(
        joined_df
    ) == row_multiset(left.join(right, "k"))


@pytest.fixture
def ranged(spark):
    rng = random.Random(2)
    keys = ["hot"] * 300 + [rng.choice("abxyz") for _ in range(100)]
    rows = [
        (key, index or None, rng.choice([1, 2, 3])) for index, key in enumerate(keys)
    ]
    return ordering.in_ranges(
        make_df(spark, "k string, at int, v int", rows), ["k", "at"], ranges=9
    )


def test_lag_and_running_total_match_window_functions_when_hot_key_spans_ranges(ranged):
    assert (
        ranged.filter("k = 'hot'").select(ordering.RANGE_COLUMN).distinct().count() > 4
    )
    key_window = Window.partitionBy("k").orderBy("at")
    with_nulls_df = ranged.withColumn("v", F.nullif("v", F.lit(2)))
    assert row_multiset(
        ordering.with_lag(with_nulls_df, ["k"], "at", "v", "x").select("at", "x")
    ) == row_multiset(with_nulls_df.select("at", F.lag("v").over(key_window)))
    totals_df = ordering.with_running_total(ranged, ["k"], "at", F.col("v"), "x")
    assert row_multiset(totals_df.select("at", "x")) == row_multiset(
        ranged.select("at", F.sum("v").over(key_window))
    )
