"""Jobs that audit consent forms and backfill their missing identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortgate.operators import completion, consent
from cohortgate.plans.programme import (
    PLACEHOLDER_NUMBERS,
    resolve_study_labels,
    get_linked_consent,
)
from cohortgate.sinks.snapshots import write_snapshot
from cohortgate.sources.tables import TrialTables
from cohortgate.workspace import materialize, resolve_output_folder


def consent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find participants with both eligible and ineligible consent forms.

    The eligible form would take precedence in a release.
    """
    return consent.find_consent_conflicts(
        resolve_study_labels(TrialTables(spark, data_dir)["consent_manifest"])
    )


def deceased_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the deceased flag, which can replace consent, against the death forms."""
    data = TrialTables(spark, data_dir)
    return consent.find_deceased_flag_mismatches(
        get_linked_consent(data), data["trial_links"], data["deaths"]
    )


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's eligibility history as validity periods."""
    data = TrialTables(spark, data_dir)
    return consent.build_consent_periods(
        data["consent_manifest"], data["consent_updates"]
    )


def consent_at_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each participant's assessments that were entered while consent was in effect."""
    data = TrialTables(spark, data_dir)
    return consent.count_consented_entries(
        data["visits"],
        resolve_study_labels(data["consent_manifest"]),
        resolve_study_labels(data["consent_updates"]),
        data["trial_links"],
    )


def complete_consent_from_biobank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill patient ids and trial numbers from the biobank and return each form's outcome.

    Writes a snapshot with the completed table, the provenance of each filled identifier, and the
    ambiguous forms.
    """
    data = TrialTables(spark, data_dir)
    forms = data["consent_manifest"]
    biobank = data["biobank_manifest"]
    completed = materialize(
        completion.fill_missing_identifiers(forms, biobank, PLACEHOLDER_NUMBERS)
    )
    tables = {
        "consent_manifest": completed.drop("outcome"),
        "filled_identifiers": completion.filled_identifiers(completed, biobank),
        "ambiguous_forms": completed.filter("outcome = 'ambiguous'").drop("outcome"),
    }
    write_snapshot(
        spark,
        tables,
        f"{resolve_output_folder(spark, output, 'completed_consent')}/snapshot",
    )
    return completed.select("consent_id", "trial", "patientid", "trialno", "outcome")
