"""Tests for cohorts too large to broadcast and join keys that are skewed on both sides."""

import pytest
from pyspark.sql import functions as F

from cohortgate.operators import cohort, genomes, joins, reconcile, roster
from cohortgate.operators.bloom import BloomFilter, BloomShape
from cohortgate.plans import feed
from tests.support import (
    CONSENT_GIVEN,
    row_multiset,
    get_executed_plan,
    make_df,
    count_shuffled_rows,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1000"}


@pytest.fixture
def members(spark):
    return spark.range(0, 100_000, 10).selectExpr("'T' AS trial", "id AS patno")


@pytest.fixture
def forms(spark):
    return spark.range(100_000).selectExpr(
        "'T' AS trial", "nullif(id, 30) AS patno", "0 AS _block"
    )


def test_prefilter_drops_most_withheld_rows_before_shuffle(settings, members, forms):
    settings(NO_BROADCAST_CONF)
    filtered_df = cohort.filter_tables_by_cohort(
        {"forms": forms}, members, unique=True
    )["forms"]
    baseline_df = joins.keep_members(
        forms, members, cohort.PARTICIPANT_KEY, unique=True
    )
    assert (
        row_multiset(filtered_df) == row_multiset(baseline_df)
        and filtered_df.columns == forms.columns
    )
    assert (
        count_shuffled_rows(filtered_df)
        < 20_500
        < 100_000
        < count_shuffled_rows(baseline_df)
    )


def test_bloom_filter_is_shared_across_tables_and_skipped_for_small_cohort(
    settings, monkeypatch, members, forms
):
    build_calls = []
    original_build = BloomFilter.build
    monkeypatch.setattr(
        BloomFilter,
        "build",
        lambda *args: build_calls.append(1) or original_build(*args),
    )
    tables = dict.fromkeys("abc", forms)
    assert "xxhash64" not in get_executed_plan(
        cohort.filter_tables_by_cohort(tables, members)["a"]
    )
    settings(NO_BROADCAST_CONF)
    cohort.filter_tables_by_cohort(tables, members)
    cohort.filter_tables_by_mixed_keys(
        tables, {"patno": members}, dict.fromkeys(tables, "patno")
    )
    assert len(build_calls) == 2


@pytest.mark.parametrize("max_bytes", [2048, 8192, 2**20])
def test_bloom_filter_stays_within_bounds_with_no_false_negatives(
    members, forms, max_bytes
):
    shape = BloomShape.for_keys(10_000, max_bytes)
    bloom = BloomFilter.build(members, shape)
    counts_df = bloom.screen(forms).selectExpr(
        "count_if(patno % 10 = 0)", "count_if(patno % 10 > 0)"
    )
    n_members, n_false_positives = counts_df.first()
    assert bloom.blocks.count() * 64 <= max_bytes and n_members == 9_999
    assert n_false_positives / 90_000 < 1.2 * shape.pass_rate + 0.002


def test_key_type_mismatch_or_saturated_filter_drops_no_members(
    settings, members, forms
):
    settings(NO_BROADCAST_CONF)
    int_key_df = forms.withColumn("patno", F.col("patno").cast("int"))
    assert (
        cohort.filter_tables_by_cohort({"t": int_key_df}, members)["t"].count() == 9_999
    )
    assert cohort.build_cohort_prefilter(members, "patno", max_bytes=64)(forms) is forms


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 5_000)


@pytest.mark.parametrize(("n_left", "n_right"), [(400, 400), (4000, 40), (40, 4000)])
def test_salted_join_matches_inner_join_with_duplicate_rows(
    spark, small_tasks, n_left, n_right
):
    left = make_df(
        spark, "`a.b` string, k int", [("same", 1)] * n_left + [("x", 2), ("y", None)]
    )
    right = make_df(
        spark, "k int, v int", [(1, n % 7) for n in range(n_right)] + [(2, 0)] * 50
    )
    joined_df = joins.join_in_lots(left, right, "k")
    assert joined_df.columns == ["k", "a.b", "v"] and row_multiset(
        joined_df
    ) == row_multiset(left.join(right, "k"))
    assert max_partition_rows(joined_df) < 30_000


def _make_skewed_df(spark, schema, **values):
    return make_df(spark, schema, [{"trial": "T", **CONSENT_GIVEN, **values}] * 300)


def _build_crosswalk(spark):
    biobank_df = make_df(
        spark, "biobank_manifest", [(f"P{n}", "000-0000", "x") for n in range(300)]
    )
    forms_df = _make_skewed_df(spark, "consent_manifest", trialno="000-0000")
    sequencing_df = make_df(spark, "sequencing_manifest", [])
    diagnosed_df = reconcile.diagnose_forms(forms_df, biobank_df, sequencing_df, {})
    return reconcile.lookup_crosswalk(diagnosed_df, biobank_df)


@pytest.mark.parametrize(
    "join",
    [
        lambda spark: genomes.link_genomes(
            _make_skewed_df(spark, "sequencing_manifest", patientid="P"),
            _make_skewed_df(spark, "consent_manifest", patientid="P"),
            make_df(spark, "trial_links", []),
        ),
        lambda spark: roster.build_roster(
            _make_skewed_df(spark, "trial_links", trialno="N"),
            _make_skewed_df(spark, "consent_manifest", trialno="N"),
        ),
        _build_crosswalk,
        lambda spark: feed.enrich_samples(
            _make_skewed_df(spark, "individualId string", individualId="N"),
            _make_skewed_df(spark, "trialno string, hb double", trialno="N"),
            {"hb": "haemoglobin"},
        ),
    ],
    ids=["genomes", "roster", "crosswalk", "feed"],
)
def test_key_skewed_on_both_sides_is_spread_across_partitions(spark, small_tasks, join):
    partition_sizes_df = join(spark).groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_size = partition_sizes_df.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert total_rows == 90_000 and max_partition_size < 30_000
