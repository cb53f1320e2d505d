"""Publish a study: validate, freeze the cohort, write, verify and mark complete.

A release is the folder ``<output>/<study>/<date>``::

    tables/     tab-separated text, a folder or file per table; the only data researchers receive
    snapshot/   typed copies of the same tables, if enabled for the study
    cohort/     the released participants, as determined by the first run
    audit/      manifests and profiles, which also cover participants who are not released
    _COMPLETE   written last, after the text has been read back and its counts verified
"""

from __future__ import annotations

import re
import warnings
from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortgate import files
from cohortgate.operators.exposure import ExtractAudit
from cohortgate.operators.tablesets import TableSet, create_literal_df
from cohortgate.plans.studies import CONSENT, Extract, StudyInputs, LinkedStudy, Study
from cohortgate.sinks.resumable import (
    COMPLETE_MARKER,
    AlreadyCompleteError,
    Receipt,
    ResumableRun,
    is_complete,
)
from cohortgate.sinks.text import verify_export, write_audit_tsv, write_release_tsv
from cohortgate.sources.extracts import run_extracts
from cohortgate.workspace import materialize_counted, map_concurrently

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


class ReleaseRefusedWarning(UserWarning):
    """A failed key check blocked a release. Use an ``error`` warning filter to raise instead."""


class ExportMismatchError(RuntimeError):
    """The row or column counts of the files on disk don't match what was written."""


@dataclass(frozen=True)
class ReleaseResult:
    """The result of a run: the released tables and receipts, or the findings that blocked it."""

    path: str
    tables: TableSet = field(default_factory=dict)
    receipts: Mapping[str, Receipt] = field(default_factory=dict)
    findings: DataFrame | None = None

    @property
    def published(self) -> bool:
        return self.findings is None


def get_study_folder(output: str, study: Study) -> str:
    return f"{output}/{files.encode_folder_name(study.folder)}"


def release_path(output: str, study: Study, release_date: date) -> str:
    return f"{get_study_folder(output, study)}/{release_date.isoformat()}"


def find_incomplete_release_date(
    spark: SparkSession, folder: str, sealed_in: str | None = None
) -> date | None:
    """Return the date of the latest release in a folder if it is incomplete, else None.

    ``sealed_in`` is the folder that completed releases are moved to, if any.
    """
    date_folders = [
        name for name in files.list_names(spark, folder) if re.fullmatch(_DATE, name)
    ]
    is_incomplete = date_folders and not is_complete(
        spark, f"{sealed_in or folder}/{date_folders[-1]}"
    )
    return date.fromisoformat(date_folders[-1]) if is_incomplete else None


def receipts_to_df(spark: SparkSession, receipts: Mapping[str, Receipt]) -> DataFrame:
    """Convert the receipts of a release's tables to a DataFrame."""
    rows = [{"table_name": name, **receipt} for name, receipt in receipts.items()]
    return create_literal_df(spark, rows, "table_name string, nrows bigint, ncols int")


def finalize_export(path: str, expected_df: DataFrame) -> DataFrame:
    """Verify the text under ``<path>/tables`` and mark the folder complete if every table passes.

    ``expected_df`` has ``table_name``, ``nrows`` and ``ncols``. Returns one row per table.
    """
    spark = expected_df.sparkSession
    report_df = verify_export(expected_df, f"{path}/tables")
    table_checks = [row.asDict() for row in report_df.collect()]
    if all(check["ok"] for check in table_checks):
        files.write_json(spark, f"{path}/{COMPLETE_MARKER}", table_checks)
    return create_literal_df(
        spark, table_checks, ", ".join(" ".join(column) for column in report_df.dtypes)
    )


class ReleaseRun(ResumableRun):
    """Writes a single release. Each step skips work completed by an earlier run."""

    def __init__(self, spark: SparkSession, path: str, single_files: bool = False):
        super().__init__(spark, path)
        self.single_files = single_files

    def fix_cohort(self, cohort: TableSet) -> TableSet:
        """Checkpoint the cohort so that all tables and reruns use the same consent state."""

        def write(path: str) -> None:
            map_concurrently(
                self.spark,
                lambda name: cohort[name].write.parquet(f"{path}/{name}"),
                cohort,
            )

        self.produce("cohort", write)
        return {name: self._typed(f"cohort/{name}", df) for name, df in cohort.items()}

    def write_snapshot(self, name: str, df: DataFrame) -> DataFrame:
        part = f"snapshot/{files.encode_folder_name(name)}"
        self.produce(part, df.write.parquet)
        return self._typed(part, df)

    def write_table(self, name: str, df: DataFrame) -> Receipt:
        part = f"tables/{files.encode_folder_name(name)}"

        def write(path: str) -> Receipt:
            return write_release_tsv(df, path, single_file=self.single_files)._asdict()

        if self.single_files:
            return self.produce_file(f"{part}.txt", write)
        return self.produce(part, write)

    def seal(self, receipts: Mapping[str, Receipt]) -> None:
        report_df = finalize_export(self.path, receipts_to_df(self.spark, receipts))
        if not is_complete(self.spark, self.path):
            raise ExportMismatchError(
                f"{self.path}: {report_df.filter('NOT ok').collect()}"
            )

    def publish(
        self, study: Study, inputs: StudyInputs, cohort: TableSet
    ) -> ReleaseResult:
        """Run all steps. Tables and reports are independent, so they are written concurrently."""
        cohort = self.fix_cohort(cohort)
        tables = source_tables = study.tables(inputs, cohort)
        if study.snapshot:
            tables = map_concurrently(
                self.spark,
                lambda name: self.write_snapshot(name, source_tables[name]),
                source_tables,
            )
        steps = {
            ("tables", name): partial(self.write_table, name, df)
            for name, df in tables.items()
        }
        for name, report_df in study.reports(inputs, cohort, tables).items():
            write = partial(study.write_report, report_df)
            steps["audit", name] = partial(self.produce, f"audit/{name}", write)
        step_results = map_concurrently(self.spark, lambda step: steps[step](), steps)
        receipts = {name: step_results["tables", name] for name in tables}
        self.seal(receipts)
        return ReleaseResult(self.path, tables, receipts)

    def _typed(self, part: str, template_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(template_df.schema).parquet(f"{self.path}/{part}")


def run_release_checks(
    study: Study, inputs: StudyInputs, output: str
) -> DataFrame | None:
    """Run the study's checks. Any findings are written under ``<output>/_findings`` and returned."""
    findings_df = study.findings(inputs)
    if findings_df is None:
        return None
    findings_df, n_findings = materialize_counted(findings_df)
    if not n_findings:
        return None
    report_path = f"{output}/_findings/{files.make_unique_name(study.name)}"
    write_audit_tsv(findings_df, report_path)
    message = (
        f"{study.name} is not released: {n_findings} key findings, see {report_path}"
    )
    warnings.warn(message, ReleaseRefusedWarning, stacklevel=3)
    return findings_df


def release_study(
    study: Study, data: TableSet, output: str, release_date: date | None = None
) -> ReleaseResult:
    """Release a study from the tables in ``data``, by default under today's date.

    If a key check fails, no release folder is created. An interrupted release resumes with its
    original cohort and, if no date is given, its original date. Raises
    :class:`AlreadyCompleteError` if the release is already complete.
    """
    spark = data[CONSENT].sparkSession
    run_date = (
        release_date
        or find_incomplete_release_date(spark, get_study_folder(output, study))
        or date.today()
    )
    path = release_path(output, study, run_date)
    if is_complete(spark, path):
        raise AlreadyCompleteError(path)
    inputs = study.load(data)
    if not files.exists(spark, f"{path}/cohort"):
        findings_df = run_release_checks(study, inputs, output)
        if findings_df is not None:
            return ReleaseResult(path, findings=findings_df)
    run = ReleaseRun(spark, path, study.single_files)
    return run.publish(study, inputs, study.select_cohort(inputs))


def with_extract_folder(
    study: LinkedStudy, data: TableSet, folder: str
) -> tuple[LinkedStudy, TableSet]:
    """Return the study with its extracts replaced by a folder of SQL files, and its input tables.

    The queries see only the study's rows. Their results are validated and filtered to the cohort
    like any other extract. If a column derives from one of the study's identifying fields, even
    under an alias, this raises :class:`cohortgate.operators.exposure.ExposedFieldError` before any
    rows are read.
    """
    spark = data[CONSENT].sparkSession
    results = run_extracts(spark, folder, data, study.excluded, study.own_rows)
    ExtractAudit(spark, results, study.identifying).refuse_exposed()
    updated_study = replace(
        study, extracts={name: Extract(f"{name}.sql") for name in results}
    )
    return updated_study, ChainMap(
        {f"{name}.sql": df for name, df in results.items()}, data
    )


def release_extract_folder(
    study: LinkedStudy,
    data: TableSet,
    folder: str,
    output: str,
    release_date: date | None = None,
) -> ReleaseResult:
    """Run :func:`release_study` using the SQL extracts loaded by :func:`with_extract_folder`."""
    return release_study(
        *with_extract_folder(study, data, folder), output, release_date
    )


def write_release_set(
    spark: SparkSession, tables: TableSet, path: str, single_files: bool = False
) -> ReleaseResult:
    """Write, verify and finalize tables that the caller has already filtered to the cohort."""
    run = ReleaseRun(spark, path, single_files)
    receipts = map_concurrently(
        spark, lambda name: run.write_table(name, tables[name]), tables
    )
    run.seal(receipts)
    return ReleaseResult(path, tables, receipts)
