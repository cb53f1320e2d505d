"""Data profiling jobs for the source tables, and key validations that can block a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortgate.operators import gates, profiling
from cohortgate.operators.cohort import filter_trial
from cohortgate.operators.genomes import (
    count_genomes_without_form,
    count_linked_genomes,
)
from cohortgate.operators.tablesets import union_by_name
from cohortgate.operators.visits import MEASURES
from cohortgate.plans.programme import (
    CEDAR,
    LINKED_FORMS,
    LINKED_STUDIES,
    ROSTER_FORMS,
    resolve_study_labels,
    get_linked_consent,
)
from cohortgate.plans.studies import GENOMES_TABLE
from cohortgate.sinks.text import write_audit_tsv
from cohortgate.sources.tables import TrialTables
from cohortgate.workspace import materialize, resolve_output_folder

STUDY_TABLES = ("trial_links", *LINKED_FORMS, *ROSTER_FORMS)
MANIFESTS = ("consent_manifest", "sequencing_manifest", "biobank_manifest")
MONTH_COLUMNS = {"visits": ["assessdaten", "fbcdaten"], "deaths": ["deaddaten"]}
IDENTIFIER_COLUMNS = {
    "consent_manifest": ["patientid", "trialno"],
    "biobank_manifest": ["patientid", "trialno"],
    "trial_links": ["trialno"],
    "randomisations": ["trialnof03"],
    "sequencing_manifest": ["sample_id", "sample_well"],
    "delivery_report": ["platekey"],
}


def _write_report(report_df: DataFrame, output: str | None, name: str) -> DataFrame:
    report_df = materialize(report_df)
    write_audit_tsv(
        report_df,
        f"{resolve_output_folder(report_df.sparkSession, output, 'profile')}/{name}",
    )
    return report_df


def table_dims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report row, column and distinct row counts per study and source table."""
    tables = TrialTables(spark, data_dir).as_stored(*STUDY_TABLES)
    return _write_report(
        profiling.table_dims(tables, ["trial"], distinct=True), output, "table_dims"
    )


def null_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report missing value counts per column for each form and manifest."""
    tables = TrialTables(spark, data_dir).as_stored(*STUDY_TABLES, *MANIFESTS)
    return _write_report(profiling.null_profile(tables), output, "null_profile")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the cohort of each study that has a link table."""
    data = TrialTables(spark, data_dir)
    study_names = [study.name for study in (*LINKED_STUDIES, CEDAR)]
    consent_df = filter_trial(
        resolve_study_labels(data["consent_manifest"]), study_names
    )
    return gates.find_duplicate_cohort_keys(consent_df, data["trial_links"])


def check_required_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per linked study that each candidate table has a patno column.

    Null values are allowed only in the genomes table.
    """
    data = TrialTables(spark, data_dir)
    study_names = [study.name for study in LINKED_STUDIES]
    sequencing_df = data["sequencing_manifest"]
    consent_df = get_linked_consent(data)
    candidate_tables = data.pick(*LINKED_FORMS, "trial_links", "biobank_manifest")
    candidate_tables[GENOMES_TABLE] = union_by_name(
        [
            count_linked_genomes(sequencing_df, consent_df, data["trial_links"]),
            count_genomes_without_form(sequencing_df, consent_df, study_names),
        ]
    )
    return gates.check_required_key(
        candidate_tables, "patno", study_names, [GENOMES_TABLE], weight="n_rows"
    )


def month_text_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid month values that would be released as null, for the trial units to correct."""
    return profiling.find_invalid_months(TrialTables(spark, data_dir), MONTH_COLUMNS)


def identifier_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the identifier formats used in each source table."""
    return profiling.profile_identifier_formats(
        TrialTables(spark, data_dir), IDENTIFIER_COLUMNS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each assessment column.

    Low cardinality suggests a coded field; high cardinality suggests an ID or free text.
    """
    visits_df = TrialTables(spark, data_dir).as_stored("visits")["visits"]
    return profiling.estimate_distinct_counts(visits_df, ["trial"])


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each measurement to help detect unit errors and placeholder values."""
    visits_df = TrialTables(spark, data_dir)["visits"]
    return profiling.estimate_quantiles(visits_df, MEASURES, ["trial", "timepoint"])


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the patient ID overlap between each pair of manifests without a join."""
    return profiling.estimate_key_overlap(
        TrialTables(spark, data_dir).pick(*MANIFESTS), "patientid"
    )
