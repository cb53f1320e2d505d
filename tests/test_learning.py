import json
import random
from datetime import date, timedelta
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cohortgate.jobs import learning
from cohortgate.learning import match_probability, record_linkage, tumour_content
from tests.support import assert_matches_sql, row_multiset, connect_duckdb, make_df


def _copy_with_replaced_table(data_dir, output_dir, table_name, query):
    output_dir.mkdir()
    connect_duckdb(data_dir).sql(query).write_parquet(
        str(output_dir / f"{table_name}.parquet")
    )
    return str(output_dir)


def _read_quality_report(output_dir):
    return json.loads(Path(output_dir, "quality.json").read_text())


def test_free_text_risk_meets_auc_threshold_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored_df = learning.learn_free_text_risk(spark, medium_dir, str(tmp_path))
    held_out = scored_df.filter("held_out").collect()
    pos_scores, neg_scores = (
        [r.score for r in held_out if r.comment_flagged is label]
        for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert auc >= 0.85 and _read_quality_report(tmp_path)[
        "area_under_roc"
    ] == pytest.approx(auc)

    flipped_dir = _copy_with_replaced_table(
        medium_dir,
        tmp_path / "flipped",
        "visits",
        "SELECT * REPLACE (comment_flagged <> (visit_id % 5 = 0) AS comment_flagged) FROM visits",
    )
    rescored_df = learning.learn_free_text_risk(spark, flipped_dir)
    assert row_multiset(rescored_df.drop("comment_flagged")) == row_multiset(
        scored_df.drop("comment_flagged")
    )


def test_each_edge_case_comment_gets_one_score(spark, awkward_dir):
    visit_comments = connect_duckdb(awkward_dir).sql(
        "SELECT visit_id, entered_at, comments FROM visits WHERE comments <> ''"
    )
    comments = {row[:2]: row[2] for row in visit_comments.fetchall()}
    scored_rows = learning.learn_free_text_risk(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in scored_rows) == sorted(comments)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({(comments[row[:2]], row.score) for row in scored_rows}) == len(
        set(comments.values())
    )


def test_tumour_content_beats_mean_baseline_without_label_leakage(
    spark, medium_dir, tmp_path
):
    predictions_df = learning.learn_tumour_content(spark, medium_dir, str(tmp_path))
    labelled_rows = predictions_df.filter("bmt_cllcells IS NOT NULL").collect()
    train_mean = fmean(row.bmt_cllcells for row in labelled_rows if not row.held_out)
    model_rmse = (
        fmean(
            (row.predicted - row.bmt_cllcells) ** 2
            for row in labelled_rows
            if row.held_out
        )
        ** 0.5
    )
    baseline_rmse = (
        fmean(
            (train_mean - row.bmt_cllcells) ** 2
            for row in labelled_rows
            if row.held_out
        )
        ** 0.5
    )
    assert model_rmse <= 0.8 * baseline_rmse and _read_quality_report(tmp_path)[
        "rmse"
    ] == pytest.approx(model_rmse)

    saved_model = tumour_content.TumourContentModel(
        **json.loads((tmp_path / "model.json").read_text())
    )
    assert predictions_df.filter(saved_model.predict() != F.col("predicted")).isEmpty()
    masked_dir = _copy_with_replaced_table(
        medium_dir,
        tmp_path / "hidden",
        "baselines",
        "SELECT * REPLACE (IF(personid % 5 = 0, 0, bmt_cllcells) AS bmt_cllcells) FROM baselines",
    )
    rerun_df = learning.learn_tumour_content(spark, masked_dir)
    assert row_multiset(rerun_df.drop("bmt_cllcells")) == row_multiset(
        predictions_df.drop("bmt_cllcells")
    )


def test_tumour_content_is_valid_percentage_for_edge_case_inputs(spark, awkward_dir):
    predictions_df = learning.learn_tumour_content(spark, awkward_dir)
    assert all(0 <= row.predicted <= 100 for row in predictions_df.collect())
    expected_sql = """SELECT trial, personid, hb, plts, wbc, bmt_cllcells FROM baselines
        WHERE personid IS NOT NULL"""
    assert_matches_sql(
        predictions_df.drop("held_out", "predicted"), expected_sql, awkward_dir
    )


def test_learned_linkage_beats_exact_matching(spark, medium_dir, tmp_path):
    exact_matches = connect_duckdb(medium_dir).sql(
        """SELECT consent_id, min(patno) FROM consent_manifest c JOIN randomisations r
        ON r.trial = replace(c.trial, '/Cedar', '') AND initf03 = form_initials AND dob = form_dob
        GROUP BY consent_id HAVING count(DISTINCT patno) = 1"""
    )
    exact_patnos = dict(exact_matches.fetchall())
    predictions_df = learning.learn_record_linkage(spark, medium_dir, str(tmp_path))
    test_rows = predictions_df.filter("held_out AND known_patno IS NOT NULL").collect()
    n_correct = sum(row.predicted_patno == row.known_patno for row in test_rows)
    assert n_correct > sum(
        exact_patnos.get(row.consent_id) == row.known_patno for row in test_rows
    )
    assert _read_quality_report(tmp_path)["n_right"] == n_correct


def test_predicted_participants_exist_and_have_scores(spark, awkward_dir):
    conn = connect_duckdb(awkward_dir)
    trial_by_consent_id = dict(
        conn.sql(
            "SELECT consent_id, replace(trial, '/Cedar', '') FROM consent_manifest"
        ).fetchall()
    )
    participants = set(conn.sql("SELECT trial, patno FROM randomisations").fetchall())
    for row in learning.learn_record_linkage(spark, awkward_dir).collect():
        assert (row.score is None) == (row.predicted_patno is None)
        if row.score is not None:
            assert (
                0 <= row.score <= 1
                and (trial_by_consent_id[row.consent_id], row.predicted_patno)
                in participants
            )


def test_match_probability_distinguishes_typos_from_non_matches(spark):
    # Synthetic data: each biobank record is correct, has a mistyped ID, or has the next
    # participant's trial number.
    rng = random.Random(5)
    patient_ids = [
        f"{rng.choice('ABCDEFGH')}{n * 7919:07d}{rng.choice('STUVWXYZ')}"
        for n in range(1500)
    ]
    forms = [
        {
            "consent_id": n,
            "patientid": pid,
            "trialno": str(n),
            "form_initials": pid[0] + pid[-1],
        }
        for n, pid in enumerate(patient_ids)
    ]
    records = [
        (pid[:3] + pid[4:] if n % 10 == 0 else pid, str(n + (n % 50 > 45)), "book")
        for n, pid in enumerate(patient_ids)
    ]
    true_consent_ids = {record[0]: n for n, record in enumerate(records)}
    comparisons_df = match_probability.compare_records(
        make_df(spark, "consent_manifest", [*forms, {"consent_id": -1}]),
        {
            "biobank": make_df(
                spark, "biobank_manifest", [*records, records[0], (None, None, "book")]
            )
        },
    )
    model = match_probability.fit_match_model(comparisons_df, len(forms) * len(records))
    scored_pairs = comparisons_df.select(
        "consent_id", "other_patientid", model.predict()
    ).collect()
    confusion_matrix = row_multiset(
        [
            (true_consent_ids[pid] == consent_id, prob > 0.5)
            for consent_id, pid, prob in scored_pairs
        ]
    )
    assert confusion_matrix[False, False] > 50 and confusion_matrix[True, True] > 1400
    assert confusion_matrix[True, False] + confusion_matrix[False, True] <= 0.01 * len(
        scored_pairs
    )


def test_scores_all_mismatched_pairs_sharing_non_placeholder_trial_number(
    spark, medium_dir, tmp_path
):
    expected_pairs = connect_duckdb(medium_dir).sql(
        """SELECT consent_id, b.patientid FROM consent_manifest c JOIN biobank_manifest b
        USING (trialno) WHERE trialno <> '000-0000' AND b.patientid <> coalesce(c.patientid, '')"""
    )
    scored_df = learning.learn_linkage_without_labels(spark, medium_dir, str(tmp_path))
    assert (
        set(expected_pairs.fetchall())
        <= row_multiset(scored_df.select("consent_id", "other_patientid")).keys()
    )
    assert json.loads((tmp_path / "model.json").read_text())["converged"]


def test_keeps_all_learned_dob_offsets(spark):
    # Synthetic data: the date of birth on each form is off by a different number of days.
    dob_by_patno = {n: date(1900 + n, 1, 1) for n in range(1, 61)}
    participants_df = make_df(
        spark,
        "randomisations",
        [(n, "T", "AB", dob) for n, dob in dob_by_patno.items()],
    )
    rows = [
        {
            "consent_id": n,
            "trial": "T",
            "form_initials": "AB",
            "form_dob": dob + timedelta(n),
        }
        for n, dob in dob_by_patno.items()
    ]
    forms_df = make_df(spark, "consent_manifest", rows).selectExpr(
        "*", "consent_id AS known_patno"
    )
    offsets_df = record_linkage.learn_dob_offsets(forms_df, participants_df)
    candidates_df = record_linkage.find_candidates(
        forms_df, participants_df, offsets_df
    ).filter("alone")
    assert row_multiset(candidates_df.select("consent_id", "patno")) == row_multiset(
        [(n, n) for n in dob_by_patno]
    )


def test_dob_offset_matching_is_consistent_for_common_and_rare_initials(spark):
    base_date, offsets = date(1950, 1, 1), (-3, 1, 10)
    participants = [("AB", day) for day in range(0, 60, 2)] + [("CD", 11), ("CD", 20)]
    forms = [(initials, day) for initials in ("AB", "CD", "EF") for day in (1, 10, 23)]
    candidates_df = record_linkage.find_candidates(
        make_df(
            spark,
            "consent_id long, trial string, form_initials string, form_dob date, patientid string",
            [
                (n, "T", initials, base_date + timedelta(day))
                for n, (initials, day) in enumerate(forms)
            ],
        ),
        make_df(
            spark,
            "randomisations",
            [
                (n, "T", initials, base_date + timedelta(day))
                for n, (initials, day) in enumerate(participants)
            ],
        ),
        make_df(spark, "days int", [(offset,) for offset in offsets]),
    )
    offset_matches_df = candidates_df.filter("born_from LIKE '% days'").select(
        "consent_id", "patno", "born_from"
    )
    assert row_multiset(offset_matches_df) == row_multiset(
        (n, participants.index((initials, day + offset)), f"{offset:+d} days")
        for n, (initials, day) in enumerate(forms)
        for offset in offsets
        if (initials, day + offset) in participants
    )
