from datetime import datetime
from itertools import product

from cohortgate.jobs import cohorts
from cohortgate.operators import cohort, consent, gates, genomes, reconcile
from tests.support import (
    CONSENT_REFUSED,
    CONSENT_GIVEN,
    row_multiset,
    connect_duckdb,
    get_executed_plan,
    make_df,
)


def test_table_skips_cohort_filter_only_if_declared_keyless(spark):
    df = make_df(
        spark, "patno long, patientid string", [(1, "B"), (2, "A"), (None, None)]
    )
    cohorts_by_key = {
        "patno": make_df(spark, "patno long", [(1,), (1,), (None,)]),
        "patientid": make_df(spark, "patientid string", [("A",)]),
    }
    filtered = cohort.filter_tables_by_mixed_keys(
        dict.fromkeys(["forms", "genomes", "lots", "forgotten"], df),
        cohorts_by_key,
        {"forms": "patno", "genomes": "patientid"},
        keyless=["lots"],
    )
    assert row_multiset(filtered["forms"]) == row_multiset([(1, "B")])
    assert row_multiset(filtered["genomes"]) == row_multiset([(2, "A")])
    assert (filtered["lots"].count(), filtered["forgotten"].count()) == (3, 0)


def test_withheld_and_released_counts_sum_to_total(spark, awkward_dir):
    withheld_df = cohorts.withheld_rows_by_reason(spark, awkward_dir).filter(
        "table_name = 'visits'"
    )
    n_released = cohorts.released_visits(spark, awkward_dir).count()
    [(n_rows,)] = (
        connect_duckdb(awkward_dir).sql("SELECT count(*) FROM visits").fetchall()
    )
    assert n_released + sum(row.n_rows for row in withheld_df.collect()) == n_rows


def test_withheld_columns_are_pruned_from_scan(spark, settings, small_dir):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(cohorts.released_visits(spark, small_dir))
    assert "assessdaten:string" in plan
    assert "comments:string" not in plan and "compby" not in plan


def test_null_keys_are_allowed_only_in_exempt_tables(spark):
    null_key_df = make_df(spark, "patno long", [(1,), (None,)])
    tables = {
        "genomes": null_key_df,
        "visits": null_key_df,
        "lots": null_key_df.toDF("lot"),
        "none": null_key_df.limit(0),
    }
    assert row_multiset(
        gates.check_required_key(tables, "patno", ["T"], ["genomes"]).drop("trial")
    ) == row_multiset(
        [
            ("genomes", True, 2, 1, True),
            ("visits", True, 2, 1, False),
            ("lots", False, 2, None, False),
            ("none", True, 0, 0, True),
        ]
    )


def test_classify_linkage_for_every_flag_combination(spark):
    schema = ", ".join(f"{flag} boolean" for flag in reconcile.LINKAGE_FLAGS)
    flags_df = make_df(spark, schema, product([False, True], repeat=4))
    partial = "partial_biobank_match"
    disagrees = "biobank_disagrees"
    assert [
        row[0] for row in flags_df.select(reconcile.classify_linkage()).collect()
    ] == [
        *("no_external_record", "sequenced_unlinked", partial, partial),
        *(partial, "trialno_suspect", "no_clinical_data", "no_clinical_data"),
        *(None, disagrees, "patientid_suspect", disagrees),
        *(partial, disagrees, partial, "all_agree"),
    ]


def test_consent_update_applies_from_its_timestamp_and_second_form_covers_gap(spark):
    def jan_2019(day):
        return datetime(2019, 1, day)

    form = {"trial": "T", "trialno": "1", "deleted": False}
    manifest_df = make_df(
        spark, "consent_manifest", [{"consent_id": 1, **form, **CONSENT_GIVEN}]
    )
    changes = [
        (1, 2, CONSENT_REFUSED),
        (2, 4, CONSENT_GIVEN),
        (1, 5, CONSENT_GIVEN),
        (2, 6, {"deleted": True}),
        (1, 8, CONSENT_GIVEN),
        (1, 8, CONSENT_REFUSED),
    ]
    updates_df = make_df(
        spark,
        "consent_updates",
        [
            {
                "update_id": update_id,
                "consent_id": consent_id,
                "changed_at": jan_2019(day),
                **form,
                **flags,
            }
            for update_id, (consent_id, day, flags) in enumerate(changes)
        ],
    )
    visits_df = make_df(
        spark,
        "visits",
        [
            {"trial": "T", "patno": 7, "entered_at": jan_2019(day)}
            for day in range(1, 10)
        ],
    )
    links_df = make_df(spark, "trial_links", [(7, "T", "1")] * 2)
    assert row_multiset(
        consent.count_consented_entries(visits_df, manifest_df, updates_df, links_df)
    ) == row_multiset([("T", 7, 9, 5, jan_2019(2))])


def test_sample_pairs_are_independent_of_pairs_per_task(spark):
    rows = [("many", f"g{n % 9}", "x_GL") for n in range(12)]
    rows += [("many", f"t{n}", None) for n in range(7)]
    rows += [("alone", "t", "x_T1"), (None, "g", "x_GL"), (None, "t", "x_T1")]
    samples_df = make_df(
        spark, "trialno string, sample_well string, sample_id string", rows
    )
    expected = [("many", f"g{g % 9}", f"t{t}") for g in range(12) for t in range(7)]
    expected += [("alone", None, "t"), (None, "g", None), (None, None, "t")]
    for pairs_per_task in (10, 10_000):
        assert row_multiset(
            genomes.pair_samples(samples_df, "trialno", pairs_per_task)
        ) == row_multiset(expected)
