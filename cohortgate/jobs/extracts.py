"""Jobs that scaffold SQL extracts for data managers and audit them for identifying fields."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortgate.operators.exposure import ExtractAudit
from cohortgate.operators.projection import read_denylist
from cohortgate.plans.programme import EXTRACTS, IDENTIFYING_FIELDS, POLICY_FOLDER
from cohortgate.sinks.text import write_audit_tsv
from cohortgate.sources.extracts import run_extracts, write_starter_extracts
from cohortgate.sources.tables import TrialTables
from cohortgate.workspace import resolve_output_folder, run_concurrently


def audit_extract_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = f"{POLICY_FOLDER}/extracts",
    denylist: str | None = None,
) -> DataFrame:
    """Trace column lineage for a folder of extracts and flag columns that must not be released.

    ``denylist`` is the path to a file of field names that replaces the programme's denylist.
    Exposed columns are written to ``findings``, and identifying fields used only to select rows
    are written to ``row_conditions``.
    """
    policy = IDENTIFYING_FIELDS
    report_dir = resolve_output_folder(spark, output, "extract_audit")
    if denylist:
        policy = replace(policy, denied=read_denylist(spark, denylist))
    audit = ExtractAudit(
        spark, run_extracts(spark, folder, TrialTables(spark, data_dir)), policy
    )
    run_concurrently(
        spark,
        partial(write_audit_tsv, audit.findings(), f"{report_dir}/findings"),
        partial(
            write_audit_tsv, audit.row_conditions(), f"{report_dir}/row_conditions"
        ),
    )
    return audit.counted_columns().drop("column_no", "exposed_sources")


def draft_and_audit_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    tables: Collection[str] = tuple(EXTRACTS),
    denylist: str | None = None,
) -> DataFrame:
    """Add a starter query to a folder for each table that has none, then audit the whole folder.

    Starter queries select every column, so the audit shows which to remove before a release.
    """
    folder = resolve_output_folder(spark, folder, "extracts")
    write_starter_extracts(spark, TrialTables(spark, data_dir).pick(*tables), folder)
    return audit_extract_folder(spark, data_dir, output, folder, denylist)
