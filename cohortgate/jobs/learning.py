"""Jobs that train a model, save it with its evaluation metrics and score every row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cohortgate import files
from cohortgate.learning import (
    match_probability,
    record_linkage,
    text_risk,
    tumour_content,
)
from cohortgate.learning.holdout import is_held_out
from cohortgate.plans.programme import PLACEHOLDER_NUMBERS, get_linked_consent
from cohortgate.sinks.snapshots import write_snapshot
from cohortgate.sources.tables import TrialTables
from cohortgate.workspace import materialize, resolve_output_folder


def _write_quality_report(
    output_dir: str, predictions_df: DataFrame, evaluate: Callable[[DataFrame], dict]
) -> None:
    metrics = evaluate(predictions_df.filter("held_out"))
    files.write_json(predictions_df.sparkSession, f"{output_dir}/quality.json", metrics)


def learn_free_text_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each comment by re-identification risk to prioritise manual review."""
    output_dir = resolve_output_folder(spark, output, "text_risk")
    comments_df = materialize(
        TrialTables(spark, data_dir)["visits"]
        .filter("comments <> ''")
        .select("visit_id", "entered_at", "comment_flagged", "comments")
        .distinct()
        .withColumn("held_out", is_held_out("visit_id"))
    )
    model_tables = {
        "term_risks": text_risk.learn_term_risks(comments_df.filter("NOT held_out"))
    }
    term_risks_df = write_snapshot(spark, model_tables, f"{output_dir}/model")[
        "term_risks"
    ]
    scored_df = materialize(
        text_risk.score_comments(comments_df, term_risks_df).drop("comments")
    )
    _write_quality_report(output_dir, scored_df, text_risk.ranking_quality)
    return scored_df


def learn_tumour_content(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each baseline's tumour content from its blood count, keeping any measured value."""
    output_dir = resolve_output_folder(spark, output, "tumour_content")
    baselines_df = (
        TrialTables(spark, data_dir)["baselines"]
        .filter("personid IS NOT NULL")
        .select(
            "trial",
            "personid",
            *tumour_content.BLOOD_COUNT_COLUMNS,
            tumour_content.TARGET_COLUMN,
        )
        .withColumn("held_out", is_held_out("personid"))
    )
    model = tumour_content.fit_tumour_content_model(baselines_df.filter("NOT held_out"))
    files.write_json(spark, f"{output_dir}/model.json", asdict(model))
    predictions_df = baselines_df.withColumn("predicted", model.predict())
    _write_quality_report(output_dir, predictions_df, tumour_content.estimation_error)
    return predictions_df


def learn_record_linkage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each consent form's participant from personal details, not trial numbers."""
    trial_tables = TrialTables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "record_linkage")
    participants_df = trial_tables["randomisations"]
    forms_df = materialize(
        record_linkage.with_known_patno(
            get_linked_consent(trial_tables), trial_tables["trial_links"]
        ).withColumn("held_out", is_held_out("consent_id"))
    )
    train_df = forms_df.filter("known_patno IS NOT NULL AND NOT held_out")
    dob_offsets_df = materialize(
        record_linkage.learn_dob_offsets(train_df, participants_df)
    )
    candidates_df = materialize(
        record_linkage.find_candidates(forms_df, participants_df, dob_offsets_df)
    )
    model_tables = {
        "date_slips": dob_offsets_df,
        "hit_rates": record_linkage.learn_hit_rates(
            candidates_df, train_df, participants_df
        ),
    }
    hit_rates_df = write_snapshot(spark, model_tables, f"{output_dir}/model")[
        "hit_rates"
    ]
    predictions_df = materialize(
        forms_df.select("consent_id", "known_patno", "held_out").join(
            record_linkage.select_best_candidates(candidates_df, hit_rates_df),
            "consent_id",
            "left",
        )
    )
    _write_quality_report(output_dir, predictions_df, record_linkage.linkage_accuracy)
    return predictions_df


def learn_linkage_without_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate match probabilities between consent forms and partially matching records."""
    trial_tables = TrialTables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "match_probability")
    sources = trial_tables.pick("biobank_manifest", "sequencing_manifest")
    forms_df = trial_tables["consent_manifest"]
    comparisons_df = materialize(
        match_probability.compare_records(forms_df, sources, PLACEHOLDER_NUMBERS)
    )
    n_pairs = match_probability.count_possible_pairs(forms_df, sources)
    model = match_probability.fit_match_model(comparisons_df, n_pairs)
    files.write_json(spark, f"{output_dir}/model.json", asdict(model))
    mismatches_df = comparisons_df.filter(
        "patientid IS DISTINCT FROM other_patientid OR trialno_agreement = 'different'"
    )
    return mismatches_df.withColumn("match_probability", model.predict())
