"""Tests that compare sketch-based estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from cohortgate.jobs import privacy, privacy_sql, quality
from cohortgate.operators import disclosure, profiling
from cohortgate.operators.visits import MEASURES
from cohortgate.sources.tables import TrialTables
from tests.support import (
    assert_matches_sql,
    row_multiset,
    connect_duckdb,
    get_executed_plan,
    make_df,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    connection = connect_duckdb(data_dir)
    estimates = quality.approx_distinct_profile(spark, data_dir).collect()
    exact_counts = {
        (trial, column): counts
        for column in set(connection.sql("FROM visits").columns) - {"trial"}
        for trial, *counts in connection.sql(
            f"SELECT trial, count({column}), count(DISTINCT {column}) FROM visits GROUP BY trial"
        ).fetchall()
    }
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        n_values, n_distinct = exact_counts[row.trial, row.column_name]
        assert row.n_values == n_values
        assert abs(row.approx_distinct - n_distinct) <= 0.05 * n_distinct


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        f"""SELECT trial, timepoint, name, list(value ORDER BY value)
        FROM (UNPIVOT visits ON {", ".join(MEASURES)}) WHERE isfinite(value) GROUP BY ALL"""
    )
    values_by_group = {row[:3]: row[3] for row in groups.fetchall()}
    estimates = quality.approx_lab_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row[:3]]
        assert row.n_values == len(values) and row.p01 <= row.p50 <= row.p99
        for quantile, value in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            tolerance = 1 + len(values) / 200
            start = bisect_left(values, value)
            end = bisect_right(values, value)
            assert (
                start < end
                and start + 1 - tolerance <= quantile * len(values) <= end + tolerance
            )


def test_overlap_estimate_is_accurate_beyond_sketch_size(spark):
    tables = {
        "b": spark.range(200_000, 500_000).selectExpr("string(id) AS k"),
        "a": spark.range(600_000).selectExpr("string(id div 2) AS k"),
        "c": make_df(spark, "k string", [("",), (None,), ("7",)]),
    }
    ab, ac, bc = profiling.estimate_key_overlap(tables, "k").collect()
    assert ab[:2] == ("a", "b") and ab[2:] == pytest.approx(
        [3e5, 3e5, 5e5, 1e5], rel=0.03
    )
    assert ac.n_b == 2 and bc.n_both == 0


def test_manifest_overlap_is_exact_for_small_tables(spark, data_dir):
    estimates = quality.approx_source_overlap(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    assert len(estimates) == 3
    for row in estimates:
        keys_a, keys_b = (
            set(connection.sql(f"SELECT patientid FROM {name}").fetchall()) - {(None,)}
            for name in row[:2]
        )
        assert row[2:] == (
            len(keys_a),
            len(keys_b),
            len(keys_a | keys_b),
            len(keys_a & keys_b),
        )


def test_review_sample_is_uniform_and_deterministic_with_exact_counts(spark, data_dir):
    comment_counts = connect_duckdb(data_dir).sql(
        "SELECT trial, comments, count(*) FROM visits WHERE comments <> '' GROUP BY ALL"
    )
    exact_counts = {row[:2]: row[2] for row in comment_counts.fetchall()}
    sample = privacy.review_sample(spark, data_dir).collect()
    for trial in {trial for trial, _ in exact_counts}:
        population = sorted(text for name, text in exact_counts if name == trial)
        trial_sample = {row.comments: row for row in sample if row.trial == trial}
        assert len(trial_sample) == min(200, len(population))
        assert all(
            row[2:] == (exact_counts[row[:2]], len(population))
            for row in trial_sample.values()
        )
        if len(trial_sample) == 200:
            assert (
                70
                <= len(trial_sample.keys() & set(population[: len(population) // 2]))
                <= 130
            )
    repartitioned_df = TrialTables(spark, data_dir)["visits"].repartition(5)
    assert row_multiset(
        disclosure.sample_distinct_texts(repartitioned_df, "comments", "trial", 200, 1)
    ) == row_multiset(sample)


def test_review_sample_applies_partial_group_limit_before_shuffle(
    spark, settings, medium_dir
):
    sample_df = privacy.review_sample(spark, medium_dir)
    assert "row_number(), 200, Partial" in get_executed_plan(sample_df)
    expected = row_multiset(sample_df)
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert row_multiset(privacy.review_sample(spark, medium_dir)) == expected


def test_different_seed_gives_different_sample(spark, medium_dir):
    assert row_multiset(
        privacy.review_sample(spark, medium_dir, seed=2)
    ) != row_multiset(privacy.review_sample(spark, medium_dir))


def test_identifier_hits_match_sql_with_direct_matching_disabled(spark, data_dir):
    tables = TrialTables(spark, data_dir)
    hits_df = disclosure.find_own_identifier_leaks(
        tables["visits"], tables["randomisations"], few=0
    )
    assert_matches_sql(hits_df, privacy_sql.FREE_TEXT_IDENTIFIER_HITS, data_dir)


@pytest.mark.parametrize("few", [0, disclosure.MAX_DIRECT_MATCH_IDENTIFIERS])
def test_finds_identifier_at_end_of_long_comment(spark, few):
    # The health numbers and birth date are synthetic.
    participants = [
        (1, "T", None, date(1950, 3, 2), "999 0001111"),
        (2, "T", None, None, " "),
    ]
    comments = [
        (1, "x\n" * 20_000 + "99900 01111"),
        (1, "102/03/19501"),
        (2, "9990001111"),
    ]
    visits = [
        {"visit_id": visit_id, "trial": "T", "patno": patno, "comments": text}
        for visit_id, (patno, text) in enumerate(comments)
    ]
    hits_df = disclosure.find_own_identifier_leaks(
        make_df(spark, "visits", visits),
        make_df(spark, "randomisations", participants),
        few,
    )
    assert row_multiset(
        hits_df.select("visit_id", "has_health_number", "has_birth_date")
    ) == row_multiset([(0, True, False), (1, False, True)])
