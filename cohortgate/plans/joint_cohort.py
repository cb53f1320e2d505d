"""Combined release of several studies, with participants keyed by trial and ``clinical_id``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.operators.cohort import (
    TRIAL_NUMBER_KEY,
    filter_eligible_forms,
    filter_tables_by_cohort,
)
from cohortgate.operators.joins import flag_membership, distinct_keys, aggregate_by_key
from cohortgate.operators.projection import deidentify
from cohortgate.operators.tablesets import TableSet, union_by_name
from cohortgate.plans.release import (
    ReleaseResult,
    ReleaseRun,
    find_incomplete_release_date,
)
from cohortgate.plans.studies import (
    CONSENT,
    GENOMES_TABLE,
    SEQUENCING,
    Extract,
    RosterStudy,
    Study,
)
from cohortgate.sinks.text import write_audit_tsv
from cohortgate.workspace import map_concurrently, run_concurrently

MEMBER_KEY = ["trial", "clinical_id"]
COHORT_TABLE = "cohort"


def _build_deidentified_forms(
    studies: Sequence[Study], data: TableSet, extracts: Mapping[str, Extract]
) -> dict[str, DataFrame]:
    """Return the de-identified forms of all studies, with their keys renamed to ``clinical_id``."""
    roster_studies = [
        study for study in studies if isinstance(study, RosterStudy) and study.forms
    ]
    is_keyed_by_patno = ~F.col("trial").isin([study.name for study in roster_studies])
    dfs_by_form = {
        name: [
            extract.of(data)
            .filter(is_keyed_by_patno)
            .withColumnRenamed("patno", "clinical_id")
        ]
        for name, extract in extracts.items()
    }
    for study in roster_studies:
        study_forms = {name: study.own_rows(data[name]) for name in study.forms}
        for name, df in deidentify(
            study_forms, study.denylist, study.birth_years
        ).items():
            dfs_by_form.setdefault(name, []).append(
                df.withColumnRenamed(study.key, "clinical_id")
            )
    return {name: union_by_name(dfs) for name, dfs in dfs_by_form.items()}


def release_joint_cohort(
    studies: Sequence[Study],
    data: TableSet,
    extracts: Mapping[str, Extract],
    output: str,
    release_date: date | None = None,
    require_sequenced: bool = True,
) -> ReleaseResult:
    """Write the cohort list, forms and genomes of all studies to ``<output>/<date>``.

    ``extracts`` are the forms keyed by patno. Duplicate consent forms and links neither fan out
    rows nor block the release. ``audit/left_out`` lists the eligible forms that add no participant
    to the cohort, with the reason. An interrupted release resumes with its original cohort. If no
    date is given, it also keeps its original date, and a new release uses today's.
    """
    spark = data[CONSENT].sparkSession
    run_date = (
        release_date or find_incomplete_release_date(spark, output) or date.today()
    )
    run = ReleaseRun(spark, f"{output}/{run_date.isoformat()}")
    eligible_df = filter_eligible_forms(
        union_by_name(study.own_consent(data) for study in studies)
    )
    eligible_df = eligible_df.select("consent_id", *TRIAL_NUMBER_KEY, "patientid")
    cohort = run.fix_cohort(
        {
            "forms": flag_membership(
                eligible_df, data[SEQUENCING], "patientid", "sequenced"
            ),
            "ids": distinct_keys(
                union_by_name(study.clinical_ids(data) for study in studies),
                [*MEMBER_KEY, "trialno"],
            ),
        }
    )
    passes_sequencing_check = F.col("sequenced") | (not require_sequenced)
    pairings_df = (
        cohort["forms"]
        .filter(passes_sequencing_check)
        .select(*TRIAL_NUMBER_KEY, "patientid")
        .distinct()
    )
    members_df = run.write_snapshot(
        "admitted", pairings_df.join(cohort["ids"], TRIAL_NUMBER_KEY)
    )
    tables = {
        COHORT_TABLE: aggregate_by_key(
            members_df, MEMBER_KEY, F.min("trialno").alias("trialno")
        ),
        GENOMES_TABLE: data[SEQUENCING].join(
            distinct_keys(members_df, [*MEMBER_KEY, "patientid"]), "patientid"
        ),
    }
    tables |= filter_tables_by_cohort(
        _build_deidentified_forms(studies, data, extracts), members_df, MEMBER_KEY
    )
    excluded_df = flag_membership(
        cohort["forms"], cohort["ids"], TRIAL_NUMBER_KEY, "has_clinical_id"
    )
    excluded_df = excluded_df.filter(
        ~(passes_sequencing_check & F.col("has_clinical_id"))
    )
    receipts, _ = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark, lambda name: run.write_table(name, tables[name]), tables
        ),
        lambda: run.produce("audit/left_out", partial(write_audit_tsv, excluded_df)),
    )
    run.seal(receipts)
    return ReleaseResult(run.path, tables, receipts)
