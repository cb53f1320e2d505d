"""Build a study roster by joining its clinical identities to its consent forms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import get_existing_columns, quoted
from cohortgate.functions.consent import CONSENT_FLAGS, export_decision
from cohortgate.functions.identifiers import compose_trialno, unpack_trialno
from cohortgate.operators.cohort import flag_eligible
from cohortgate.operators.joins import (
    Join,
    full_join,
    inner_join,
    keep_members,
    aggregate_by_key,
    hide_partitioning,
)
from cohortgate.operators.projection import drop_incomplete
from cohortgate.operators.tablesets import (
    TableSet,
    union_with_table_name,
    union_manifests,
)
from cohortgate.workspace import materialize


def with_composed_trialno(
    forms: TableSet, site_col: str, number_col: str
) -> dict[str, DataFrame]:
    """Build ``trialno`` from the site and patient number, skipping forms without both columns."""
    return {
        name: df.withColumn("trialno", compose_trialno(site_col, number_col))
        for name, df in forms.items()
        if len(get_existing_columns(df, [site_col, number_col])) == 2
    }


def with_unpacked_trialno(
    forms: TableSet, packed_columns: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Return the forms in ``packed_columns``, unpacking each mapped column into ``trialno``."""
    return {
        name: forms[name].withColumn("trialno", unpack_trialno(column))
        for name, column in packed_columns.items()
    }


def collect_identifiers(forms: TableSet, columns: Sequence[str]) -> DataFrame:
    """Return the distinct identifier tuples without nulls from forms that have all ``columns``."""
    id_forms = {
        name: df
        for name, df in forms.items()
        if len(get_existing_columns(df, columns)) == len(columns)
    }
    return drop_incomplete(union_manifests(id_forms, columns)).distinct()


def summarise_identity_evidence(forms: TableSet, key: str) -> DataFrame:
    """Count each form's rows per ``(trial, key, trialno)`` and flag ambiguous identities.

    An identity is ambiguous if the person has multiple trial numbers, or the trial number maps to
    multiple people.
    """
    identity_cols = ["trial", key, "trialno"]
    counts_df = materialize(
        drop_incomplete(
            union_with_table_name(
                {name: df.select(*identity_cols) for name, df in forms.items()}
            )
        )
        .groupBy(*identity_cols)
        .agg(
            *(
                F.count_if(F.col("table_name") == name).alias(f"n_{name}")
                for name in forms
            )
        )
    )
    person_key = ["trial", key]
    trialno_key = ["trial", "trialno"]
    return (
        counts_df.join(
            aggregate_by_key(counts_df, person_key, F.count("*").alias("numbers")),
            person_key,
        )
        .join(
            aggregate_by_key(counts_df, trialno_key, F.count("*").alias("people")),
            trialno_key,
        )
        .selectExpr(
            *map(quoted, counts_df.columns), "numbers > 1 OR people > 1 AS ambiguous"
        )
    )


def build_roster(identities: DataFrame, consent: DataFrame) -> DataFrame:
    """Full outer join one study's identities and consent forms on trial number.

    ``export_to_research`` is the export decision for the row's form, or null if there is no form.
    """
    forms = consent.select("trialno", "consent_id", "patientid", *CONSENT_FLAGS)
    return full_join(identities, forms, "trialno").withColumn(
        "export_to_research", export_decision()
    )


def participant_manifest(roster: DataFrame, sequencing: DataFrame) -> DataFrame:
    """Return the audit view of the roster, with a flag for sequenced participants."""
    return flag_eligible(roster.drop("export_to_research"), sequencing)


def admitted(roster: DataFrame, key: str) -> DataFrame:
    """Return all roster rows whose ``key`` has at least one row eligible for export."""
    return hide_partitioning(
        keep_members(roster, roster.filter("export_to_research"), key)
    )


def attach_trialno(
    form: DataFrame, roster: DataFrame, key: str, join: Join = inner_join
) -> DataFrame:
    """Join a form to the admitted roster rows to add ``trialno``, yielding one row per match.

    Any existing ``trialno`` on the form is dropped, as it is often only partly populated.
    """
    trial_numbers = admitted(roster, key).select(key, "trialno")
    return join(form.drop("trialno"), trial_numbers, key)


def get_cohort_genomes(
    sequencing: DataFrame,
    roster: DataFrame,
    id_columns: Sequence[str],
    join: Join = inner_join,
) -> DataFrame:
    """Return admitted patients' samples with their clinical ids, once per matching roster row."""
    admitted_ids = admitted(roster, "patientid").select("patientid", *id_columns)
    return join(sequencing, admitted_ids, "patientid")
