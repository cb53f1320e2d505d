"""Jobs that validate received files and ingest them into tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.operators import shapes
from cohortgate.operators.genomes import join_deliveries
from cohortgate.operators.profiling import profile_cardinality
from cohortgate.plans.intake import (
    get_ingestion_backlog,
    load_delimited,
    load_plates,
    ingest_inbox,
)
from cohortgate.plans.programme import BIOBANK_ANNOTATION, POLICY_FOLDER
from cohortgate.plans.upserts import load_form_files
from cohortgate.sinks.snapshots import write_snapshot
from cohortgate.sinks.store import TableStore
from cohortgate.sinks.text import write_audit_tsv, write_sheets
from cohortgate.sources import forms, workbooks
from cohortgate.sources.delimited import scan_received_files
from cohortgate.sources.extracts import run_extracts
from cohortgate.sources.inbox import list_inbox
from cohortgate.sources.plates import PREAMBLE_LINES, parse_plate_samples
from cohortgate.sources.tables import TrialTables, get_received_files
from cohortgate.workspace import materialize, resolve_output_folder, run_concurrently


def _snapshot_table(
    load_result: workbooks.LoadResult, output: str | None, table_name: str
) -> DataFrame:
    spark = load_result.rows.sparkSession
    tables = {table_name: load_result.rows, "unusable_workbooks": load_result.unusable}
    return write_snapshot(
        spark, tables, f"{resolve_output_folder(spark, output, table_name)}/snapshot"
    )[table_name]


def intake_inbox_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    any_preamble: bool = False,
    max_columns: int = forms.MAX_COLUMNS,
) -> DataFrame:
    """Ingest new and modified files from an inbox folder and return the ingestion log."""
    store = TableStore(spark, resolve_output_folder(spark, output, "intake"))
    ingestion_log_df = ingest_inbox(
        store, folder, BIOBANK_ANNOTATION, any_preamble, max_columns
    )
    return ingestion_log_df.drop("modified", "problem")


def inbox_backlog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List the files pending ingestion into ``output`` and those removed from the inbox."""
    return get_ingestion_backlog(
        TableStore(spark, resolve_output_folder(spark, output, "intake")), folder
    )


def measure_inbox_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate inbox file counts and sizes by directory and kind without opening the files."""
    directory_col = F.regexp_replace("file_path", r"/?[^/]*\z", "").alias("directory")
    return (
        list_inbox(spark, folder)
        .groupBy(directory_col, "kind")
        .agg(
            F.count("*").alias("n_files"),
            F.expr("count_if(n_bytes = 0) AS n_empty"),
            F.sum("n_bytes").alias("total_bytes"),
            F.max("n_bytes").alias("largest_bytes"),
        )
    )


def load_large_form_file(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    schema: str | None = None,
    sep: str = forms.FORM_SEPARATOR,
    set_aside: bool = False,
    encoding: str = "utf-8",
) -> DataFrame:
    """Load a delimited export of any size into a table with the given schema and return its rows.

    If ``schema`` is omitted, types are inferred. A malformed record fails the job unless
    ``set_aside`` is true, in which case it is quarantined.
    """
    snapshot_path = f"{resolve_output_folder(spark, output, 'form_export')}/snapshot"
    return load_delimited(spark, path, snapshot_path, schema, sep, set_aside, encoding)[
        "records"
    ]


def load_plates_any_preamble(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load plate files, detecting each header row and reporting irregular files.

    Reads from ``folder`` if given, otherwise from the received files in ``data_dir``.
    """
    if folder:
        files_df = scan_received_files(spark, folder, "*.csv")
    else:
        files_df = get_received_files(TrialTables(spark, data_dir), "plate")
    return load_plates(
        files_df, f"{resolve_output_folder(spark, output, 'plates')}/snapshot"
    )["plate_rows"]


def build_sequencing_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    any_preamble: bool = False,
) -> DataFrame:
    """Write the received plate samples with normalised well IDs, joined to their deliveries."""
    trial_tables = TrialTables(spark, data_dir)
    table_name = "sequencing_manifest"
    skip_lines = None if any_preamble else PREAMBLE_LINES
    samples_df = materialize(
        parse_plate_samples(get_received_files(trial_tables, "plate"), skip=skip_lines)
    )
    tables = {table_name: join_deliveries(samples_df, trial_tables["delivery_report"])}
    return write_snapshot(
        spark, tables, f"{resolve_output_folder(spark, output, table_name)}/snapshot"
    )[table_name]


def build_biobank_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned ID pairs from the biobank workbooks and report unusable workbooks."""
    sheets_df = workbooks.scan_workbooks(
        get_received_files(TrialTables(spark, data_dir), "biobank")
    )
    return _snapshot_table(
        workbooks.parse_biobank_pairings(sheets_df, BIOBANK_ANNOTATION),
        output,
        "biobank_manifest",
    )


def load_consent_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write newly checked consent forms to a typed table and report unusable workbooks."""
    sheets_df = workbooks.scan_workbooks(
        get_received_files(TrialTables(spark, data_dir), "consent")
    )
    return _snapshot_table(
        workbooks.parse_checked_consent_forms(sheets_df), output, "checked_consent"
    )


def scan_workbook_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export workbooks as pipe-delimited text, report unreadable ones and return the cells."""
    output_dir = resolve_output_folder(spark, output, "workbooks")
    files_df = TrialTables(spark, data_dir)["inbox_files"].filter(
        "workbook IS NOT NULL"
    )
    sheets_df = workbooks.scan_workbooks(files_df)
    run_concurrently(
        spark,
        lambda: write_sheets(sheets_df, f"{output_dir}/sheets"),
        lambda: write_audit_tsv(
            workbooks.unusable_workbooks(sheets_df), f"{output_dir}/unreadable"
        ),
    )
    return workbooks.explode_sheet_cells(sheets_df)


def load_received_forms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_columns: int = forms.MAX_COLUMNS,
) -> DataFrame:
    """Load new form files into one table per form and return one row per loaded field."""
    store = TableStore(spark, resolve_output_folder(spark, output, "forms"))
    files_df = get_received_files(TrialTables(spark, data_dir), "form")
    return forms.explode_form_cells(load_form_files(store, files_df, max_columns))


def infer_form_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in the received forms from all of its values."""
    return forms.infer_column_types(
        forms.form_records(get_received_files(TrialTables(spark, data_dir), "form"))
    )


def form_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or extra columns in each file relative to most files of the same form."""
    return forms.detect_header_drift(
        get_received_files(TrialTables(spark, data_dir), "form")
    )


def file_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and fields per form file to identify files that would break a naive parser."""
    lines_df = shapes.explode_body_lines(
        get_received_files(TrialTables(spark, data_dir), "form")
    )
    return shapes.compute_file_shapes(lines_df, forms.FORM_SEPARATOR)


def run_extract_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = f"{POLICY_FOLDER}/extracts",
    exclude: Collection[str] = (),
) -> DataFrame:
    """Write each query file's result to a table of the same name and return a column profile."""
    results = run_extracts(spark, folder, TrialTables(spark, data_dir), exclude)
    snapshot_tables = write_snapshot(
        spark, results, f"{resolve_output_folder(spark, output, 'extracts')}/snapshot"
    )
    return profile_cardinality(snapshot_tables).withColumnRenamed(
        "table_name", "extract_name"
    )
