"""Jobs that de-identify data and check for residual disclosure risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortgate.jobs.cohorts import released_randomisations
from cohortgate.operators import disclosure
from cohortgate.operators.cohort import filter_eligible_forms, filter_tables_by_cohort
from cohortgate.operators.joins import keep_members
from cohortgate.operators.profiling import count_denylist_hits
from cohortgate.operators.projection import deidentify, read_denylist
from cohortgate.operators.tablesets import union_with_table_name
from cohortgate.plans.programme import (
    BIRTH_YEAR_COLUMNS,
    POLICY_FOLDER,
    POPLAR,
    ROSTER_FORMS,
)
from cohortgate.sources.tables import TrialTables


def deidentify_forms(
    spark: SparkSession,
    data_dir: str,
    denylist: str = f"{POLICY_FOLDER}/registration_denylist.txt",
) -> DataFrame:
    """Return registrations and baselines without denylisted columns or full birth dates."""
    forms = TrialTables(spark, data_dir).pick(*ROSTER_FORMS)
    return union_with_table_name(
        deidentify(forms, read_denylist(spark, denylist), BIRTH_YEAR_COLUMNS)
    )


def denylist_check(
    spark: SparkSession,
    data_dir: str,
    denylist: str = f"{POLICY_FOLDER}/proposed_denylist.txt",
) -> DataFrame:
    """Dry-run a denylist on the received forms, reporting unmatched names and values dropped."""
    forms = TrialTables(spark, data_dir).as_stored(*ROSTER_FORMS)
    return count_denylist_hits(forms, read_denylist(spark, denylist))


def free_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct free-text values in the Poplar release for review before export."""
    inputs = POPLAR.load(TrialTables(spark, data_dir))
    cohort_df = keep_members(
        POPLAR.identities(inputs), filter_eligible_forms(inputs.consent), "trialno"
    )
    release_tables = filter_tables_by_cohort(inputs.forms, cohort_df, POPLAR.key)
    return disclosure.get_free_text_values(release_tables, POPLAR.free_text)


def free_text_identifier_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that leak the participant's withheld health number or birth date."""
    trial_tables = TrialTables(spark, data_dir)
    return disclosure.find_own_identifier_leaks(
        trial_tables["visits"], trial_tables["randomisations"]
    )


def small_group_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report k-anonymity group sizes for released participants by birth year, sex and race."""
    released_df = released_randomisations(spark, data_dir)
    return disclosure.count_small_groups(released_df, ["yobf03", "sexf03", "racef03"])


def frequent_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently repeated comments, which only need to be reviewed once."""
    visits_df = TrialTables(spark, data_dir)["visits"]
    return disclosure.find_frequent_phrases(visits_df, "comments").toDF(
        "phrase", "approx_rows"
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 1
) -> DataFrame:
    """Return a reproducible sample of each study's distinct comments for manual review."""
    visits_df = TrialTables(spark, data_dir)["visits"]
    return disclosure.sample_distinct_texts(visits_df, "comments", "trial", size, seed)
