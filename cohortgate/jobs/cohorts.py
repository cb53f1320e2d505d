"""Jobs that resolve the release cohort, select its rows and report exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortgate.functions.dates import month_to_date
from cohortgate.operators import cohort, visits
from cohortgate.operators.projection import project_allowlist
from cohortgate.plans import programme
from cohortgate.plans.programme import resolve_study_labels, build_linked_cohort
from cohortgate.sources.tables import TrialTables


def flag_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each consent form from a known study allows release.

    ``export_to_research`` is null when the decision depends on a null consent flag.
    """
    data = TrialTables(spark, data_dir)
    studies = [study.name for study in programme.STUDIES]
    forms = cohort.filter_trial(resolve_study_labels(data["consent_manifest"]), studies)
    return cohort.flag_eligible(forms, data["sequencing_manifest"]).selectExpr(
        "consent_id",
        "trial AS study",
        "patientid",
        "trialno",
        "export_to_research",
        "in_genome_manifest",
    )


def resolve_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the participants in the linked studies who have an eligible consent form."""
    data = TrialTables(spark, data_dir)
    return cohort.describe_cohort(
        resolve_study_labels(data["consent_manifest"]),
        data["trial_links"],
        data["sequencing_manifest"],
    )


def released_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consenting participants' assessments, with generalised dates and no free text."""
    data = TrialTables(spark, data_dir)
    cohort_tables = cohort.filter_tables_by_cohort(
        data.pick("visits"), build_linked_cohort(data)
    )
    return project_allowlist(cohort_tables["visits"], programme.VISIT_FIELDS)


def released_randomisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consenting participants' randomisations, with date of birth reduced to the year."""
    data = TrialTables(spark, data_dir)
    cohort_tables = cohort.filter_tables_by_cohort(
        data.pick("randomisations"), build_linked_cohort(data)
    )
    return project_allowlist(
        cohort_tables["randomisations"], programme.RANDOMISATION_FIELDS
    )


def withheld_rows_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the form rows withheld from release, by exclusion reason."""
    data = TrialTables(spark, data_dir)
    return cohort.count_withheld_rows(
        data.pick(*programme.LINKED_FORMS),
        resolve_study_labels(data["consent_manifest"]),
        data["trial_links"],
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consent forms remaining at each step from consent to a delivered genome pair."""
    data = TrialTables(spark, data_dir)
    return cohort.compute_attrition(
        data["consent_manifest"], data["sequencing_manifest"]
    )


def participant_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each released participant's available forms and follow-up for researchers."""
    data = TrialTables(spark, data_dir)
    return visits.compute_form_coverage(
        build_linked_cohort(data), **data.pick(*programme.LINKED_FORMS)
    )


def visits_by_timepoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot scheduled assessments by timepoint into one row per participant."""
    visits_df = TrialTables(spark, data_dir)["visits"].withColumn(
        "assessdate", month_to_date("assessdaten")
    )
    return visits.pivot_by_timepoint(visits_df, ["assessdate", "hb", "wbc"])
