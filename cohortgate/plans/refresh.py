"""Resumable pipeline from received files to manifests, releases, reconciliation and feed."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortgate import files
from cohortgate.operators import genomes, reconcile
from cohortgate.operators.consent import current_consent
from cohortgate.operators.joins import drop_members, get_latest_per_key
from cohortgate.operators.profiling import table_dims
from cohortgate.operators.tablesets import (
    TableSet,
    create_literal_df,
    select_existing_columns,
    union_by_name,
)
from cohortgate.plans import programme
from cohortgate.plans.feed import feed_tables
from cohortgate.plans.release import release_path, release_study
from cohortgate.plans.studies import (
    CONSENT,
    GENOMES_TABLE,
    LINKS,
    SEQUENCING,
    LinkedStudy,
    Study,
)
from cohortgate.sinks.resumable import COMPLETE_MARKER, ResumableRun, is_complete
from cohortgate.sinks.snapshots import read_snapshot, write_snapshot
from cohortgate.sinks.text import write_audit_tsv
from cohortgate.sources import workbooks
from cohortgate.sources.plates import parse_plate_samples
from cohortgate.sources.released import scan_release
from cohortgate.sources.tables import get_received_files
from cohortgate.workspace import materialize, materialize_counted, run_concurrently

BIOBANK = "biobank_manifest"
REFUSED = "_refused"
SUMMARY = "step string, table_name string, outcome string, n_rows bigint"


def refreshed_consent(data: TableSet) -> TableSet:
    """Add newly checked forms from workbooks to the stored forms, then apply all logged edits."""
    parsed = workbooks.parse_checked_consent_forms(
        workbooks.scan_workbooks(get_received_files(data, "consent"))
    )
    received_at_df = get_received_files(data, "consent").select(
        "file_path", "received_at"
    )
    forms_with_id_df = parsed.rows.filter("consent_id IS NOT NULL").join(
        received_at_df, "file_path"
    )
    latest_df = get_latest_per_key(
        forms_with_id_df, "consent_id", ["received_at", "file_path", "row_no"]
    )
    forms_df = union_by_name(
        [data[CONSENT], drop_members(latest_df, data[CONSENT], "consent_id")]
    )
    return {
        CONSENT: current_consent(forms_df, data["consent_updates"]),
        "forms_without_id": parsed.rows.filter("consent_id IS NULL"),
        "unusable_workbooks": parsed.unusable,
    }


def refreshed_sequencing(data: TableSet) -> TableSet:
    """Add new plate samples to the stored samples and upsert deliveries from the latest report."""
    stored_df = data[SEQUENCING]
    report_df = data["delivery_report"]
    plate_samples_df = parse_plate_samples(get_received_files(data, "plate")).distinct()
    new_samples_df = drop_members(
        plate_samples_df, stored_df, ["sample_well", "sample_id"]
    )
    samples_df = union_by_name(
        [stored_df, materialize(genomes.with_patientid(new_samples_df))]
    )
    return {
        SEQUENCING: genomes.upsert_deliveries(samples_df, report_df).drop("change"),
        "unusable_report_lines": genomes.unusable_report_lines(samples_df, report_df),
    }


def refreshed_biobank(data: TableSet) -> TableSet:
    """Add pairings from workbooks that have not been loaded yet to the stored pairings."""
    sheets_df = workbooks.scan_workbooks(get_received_files(data, "biobank"))
    pairings = workbooks.parse_biobank_pairings(sheets_df, programme.BIOBANK_ANNOTATION)
    return {
        BIOBANK: union_by_name(
            [data[BIOBANK], drop_members(pairings.rows, data[BIOBANK], "origin")]
        ),
        "unusable_workbooks": pairings.unusable,
    }


_MANIFESTS = {
    CONSENT: refreshed_consent,
    SEQUENCING: refreshed_sequencing,
    BIOBANK: refreshed_biobank,
}


def _build_summary_rows(
    step: str, counts: dict[str, int], outcome: str = "written"
) -> list[dict]:
    return [
        {"step": step, "table_name": name, "outcome": outcome, "n_rows": n_rows}
        for name, n_rows in counts.items()
    ]


class _RefreshRunner(ResumableRun):
    """Runs the steps of a refresh. Each step returns its summary rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.attempt = files.count_numbered_files(spark, f"{path}/{REFUSED}") + 1

    def renewed(self, step: str) -> str:
        """Return the per-attempt folder of a step that reruns on corrected input after a refusal."""
        return step if self.attempt == 1 else f"{step}-{self.attempt}"

    def snapshot(self, step: str, build_tables: Callable[[], TableSet]) -> list[dict]:
        def write(path: str) -> dict:
            dims_df = table_dims(write_snapshot(self.spark, build_tables(), path))
            return {"counts": dict(dims_df.select("table_name", "nrows").collect())}

        return _build_summary_rows(step, self.produce(step, write)["counts"])

    def release(self, study: Study, data: TableSet, run_date: date) -> list[dict]:
        step = f"releases/{study.name}"
        path = self.release_path(study, run_date)
        if isinstance(study, LinkedStudy):
            study = replace(study, settle_forms=True)
        if not is_complete(self.spark, path):
            result = release_study(study, data, f"{self.path}/releases", run_date)
            if not result.published:
                return _build_summary_rows(
                    step, {"findings": result.findings.count()}, "refused"
                )
        table_checks = files.read_json(self.spark, f"{path}/{COMPLETE_MARKER}")
        return _build_summary_rows(
            step, {check["table_name"]: check["found_rows"] for check in table_checks}
        )

    def reconcile(
        self, studies: Sequence[Study], data: TableSet, run_date: date
    ) -> list[dict]:
        """Write the reconciliation report, using each study's release and links as clinical data."""

        def get_trial_numbers(study: Study) -> DataFrame:
            released_tables = scan_release(
                self.spark, f"{self.release_path(study, run_date)}/tables"
            )
            released_tables.pop(GENOMES_TABLE, None)
            clinical_tables = {**released_tables, LINKS: study.own_rows(data[LINKS])}
            return union_by_name(
                select_existing_columns(clinical_tables, ["trialno"]).values()
            )

        def write(path: str) -> dict:
            trial_numbers = {
                f"in_{study.name.lower()}": get_trial_numbers(study)
                for study in studies
            }
            forms_df = reconcile.diagnose_forms(
                data[CONSENT], data[BIOBANK], data[SEQUENCING], trial_numbers
            )
            report_df, n_rows = materialize_counted(
                reconcile.lookup_crosswalk(forms_df, data[BIOBANK])
            )
            write_audit_tsv(report_df, path)
            return {"counts": {"report": n_rows}}

        step = self.renewed("reconciliation")
        return _build_summary_rows(step, self.produce(step, write)["counts"])

    def feed(self, study: Study, run_date: date) -> list[dict]:
        def build_tables() -> TableSet:
            released_tables = read_snapshot(
                self.spark, f"{self.release_path(study, run_date)}/snapshot"
            )
            return feed_tables(
                released_tables, programme.FEED_CODES, programme.FEED_CONSENT
            )

        is_released = is_complete(self.spark, self.release_path(study, run_date))
        return self.snapshot("feed", build_tables) if is_released else []

    def release_path(self, study: Study, run_date: date) -> str:
        return release_path(f"{self.path}/releases", study, run_date)

    def together(self, *steps: Callable[[], list[dict]]) -> list[dict]:
        return [row for rows in run_concurrently(self.spark, *steps) for row in rows]


def refresh_programme(
    spark: SparkSession,
    data: TableSet,
    output: str,
    release_date: date | None = None,
    studies: Sequence[Study] = programme.STUDIES,
    feed_study: Study = programme.ROWAN,
) -> DataFrame:
    """Run every step not yet completed in ``output`` and return the row count of each table.

    Merging three consent sources leaves some participants with several forms. Forms that agree are
    deduplicated, and conflicting forms are withheld and reported. A study that still fails its key
    checks is marked ``refused``. This does not block other studies, but the refresh stays
    incomplete: the next run rebuilds the manifests from the corrected tables and releases the
    remaining studies under the date of the first run.
    """
    if is_complete(spark, output):
        return create_literal_df(
            spark, files.read_json(spark, f"{output}/{COMPLETE_MARKER}"), SUMMARY
        )
    run = _RefreshRunner(spark, output)
    date_receipt = {"date": (release_date or date.today()).isoformat()}
    run_date = date.fromisoformat(
        run.produce("release_date", lambda _: date_receipt)["date"]
    )

    manifests_dir = run.renewed("manifests")
    summary = run.together(
        *(
            partial(
                run.snapshot, f"{manifests_dir}/{name}", partial(build_manifest, data)
            )
            for name, build_manifest in _MANIFESTS.items()
        )
    )
    manifests = {
        name: spark.read.parquet(f"{output}/{manifests_dir}/{name}/{name}")
        for name in _MANIFESTS
    }
    refreshed_data = ChainMap(manifests, data)
    summary += run.together(
        *(partial(run.release, study, refreshed_data, run_date) for study in studies)
    )
    summary += run.together(
        partial(run.reconcile, studies, refreshed_data, run_date),
        partial(run.feed, feed_study, run_date),
    )
    if any(row["outcome"] == "refused" for row in summary):
        files.write_json(spark, f"{output}/{REFUSED}/{run.attempt}", summary)
    else:
        run.mark_complete(summary)
    return create_literal_df(spark, summary, SUMMARY)
