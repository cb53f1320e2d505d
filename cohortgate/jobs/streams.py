"""Streaming jobs, backfilled from the stored tables.

Each job runs its stream in several batches, restarting the query between them, and returns the
stored result. A later run with the same output processes only the rows added since the last run. To
process live data instead, call the corresponding function from :mod:`cohortgate.streaming` on
:func:`cohortgate.streaming.batches.read_parquet_stream`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cohortgate.operators.cohort import PARTICIPANT_KEY
from cohortgate.operators.joins import distinct_keys
from cohortgate.plans.programme import resolve_study_labels, build_linked_cohort
from cohortgate.sources.plates import parse_plate_samples
from cohortgate.sources.tables import TrialTables, get_received_files
from cohortgate.streaming import consent, manifest, samples, visits
from cohortgate.streaming.backfill import backfill
from cohortgate.workspace import materialize, resolve_output_folder


def stream_consent_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each consent form's release eligibility as edits arrive."""
    tables = TrialTables(spark, data_dir)
    path = resolve_output_folder(spark, output, "consent_state")
    backfill(
        [tables["consent_updates"]],
        path,
        lambda updates_df: consent.track_consent(
            updates_df, tables["consent_manifest"], path
        ),
    )
    return consent.read_consent_states(spark, path)


def stream_withdrawal_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on visits entered within 30 days after an edit leaves a consent form ineligible."""
    tables = TrialTables(spark, data_dir)
    path = resolve_output_folder(spark, output, "withdrawal_alerts")
    backfill(
        [
            tables["consent_updates"],
            tables["visits"].select("visit_id", "entered_at", *PARTICIPANT_KEY),
        ],
        path,
        lambda updates_df, visits_df: consent.monitor_withdrawals(
            resolve_study_labels(updates_df), visits_df, tables["trial_links"], path
        ),
    )
    return consent.withdrawal_alerts(spark, path)


def stream_gated_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Release incoming assessments of consenting participants, deduplicated by visit version."""
    tables = TrialTables(spark, data_dir)
    path = resolve_output_folder(spark, output, "gated_visits")
    cohort_df = materialize(distinct_keys(build_linked_cohort(tables), PARTICIPANT_KEY))
    backfill(
        [tables["visits"].select(*visits.GATED_INPUT_COLUMNS)],
        path,
        lambda visits_df: visits.release_visits(visits_df, cohort_df, path),
    )
    return visits.read_released_visits(spark, path)


def stream_entry_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count data quality issues in incoming assessments, per study and entry month."""
    tables = TrialTables(spark, data_dir)
    path = resolve_output_folder(spark, output, "entry_quality")
    backfill(
        [tables["visits"].select(*visits.QUALITY_INPUT_COLUMNS)],
        path,
        lambda visits_df: visits.monitor_entry_quality(visits_df, path),
    )
    return visits.entry_quality(spark, path)


def stream_plate_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the well register as new and revised plate files arrive."""
    tables = TrialTables(spark, data_dir)
    path = resolve_output_folder(spark, output, "plate_register")
    backfill(
        [
            get_received_files(tables, "plate").select(
                "file_path", "received_at", "body"
            )
        ],
        path,
        lambda plates_df: samples.register_plates(plates_df, path),
    )
    return samples.plate_register(spark, path)


def stream_sequencing_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the sequencing manifest as plate files and report lines arrive, in either order."""
    tables = TrialTables(spark, data_dir)
    path = resolve_output_folder(spark, output, "live_manifest")
    plates_df = get_received_files(tables, "plate").select("file_path", "body")
    report_df = tables["delivery_report"]
    history = parse_plate_samples(plates_df, ["file_path"]), report_df
    backfill(
        [plates_df, report_df],
        path,
        lambda plate_stream, report_stream: manifest.track_manifest(
            parse_plate_samples(plate_stream, ["file_path"]),
            report_stream,
            path,
            history=history,
        ),
        max_bytes=math.inf,
    )
    return manifest.read_current_manifest(spark, path)


def stream_delivery_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain weekly delivery totals, applying the sequencing centre's later corrections."""
    tables = TrialTables(spark, data_dir)
    path = resolve_output_folder(spark, output, "delivery_totals")
    backfill(
        [tables["delivery_report"]],
        path,
        lambda report_df: samples.track_delivery_totals(report_df, path),
        max_bytes=math.inf,
    )
    return samples.delivery_totals(spark, path)


def stream_pair_ready(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the patients whose germline and tumour pair is completed by a new delivery."""
    tables = TrialTables(spark, data_dir)
    path = resolve_output_folder(spark, output, "ready_pairs")
    backfill(
        [tables["delivery_report"]],
        path,
        lambda report_df: samples.track_completed_pairs(
            report_df, tables["sequencing_manifest"], path
        ),
        max_bytes=math.inf,
    )
    return samples.ready_pairs(spark, path)
