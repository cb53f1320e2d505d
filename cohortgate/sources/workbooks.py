"""Excel workbooks, parsed in parallel on the executors and transformed with column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortgate.functions.consent import CONSENT_FLAGS
from cohortgate.functions.identifiers import normalize_trialno, strip_annotation
from cohortgate.functions.text import MISSING_MARKERS, ascii_upper, null_if_missing
from cohortgate.sources import workbook_tasks
from cohortgate.sources.delimited import field_named
from cohortgate.workspace import materialize

cloudpickle.register_pickle_by_value(workbook_tasks)

# Mappings from source headers to output column names.
BIOBANK_HEADERS = {"PatientID": "patientid", "TrialNo": "trialno"}
CONSENT_HEADERS = {
    "Row ID": "consent_id",
    "Trial Name": "trial",
    "BiobankPatientID": "patientid",
    "Trial Number": "trialno",
    "Valid Consent": "valid_consent",
    "Outstanding consent query": "outstanding_consent_query",
    "Patient deceased": "patient_deceased",
    "Partial consent": "partial_consent",
}


class LoadResult(NamedTuple):
    """The parsed rows, plus the ``file_path`` and ``problem`` of each rejected workbook."""

    rows: DataFrame
    unusable: DataFrame


def scan_workbooks(files_df: DataFrame) -> DataFrame:
    """Read the first sheet of each ``workbook``, returning one row per non-empty sheet row.

    ``fields`` and ``types`` are arrays indexed by column, and ``header`` holds row 1. Every file
    has a row 1, whose ``problem`` is set if the file could not be read. The result is materialized,
    so each workbook is parsed only once.
    """
    workbooks = files_df.select("file_path", "workbook")
    # Parsing costs far more than shuffling the compressed bytes, so repartition to use every core.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if workbooks.rdd.getNumPartitions() < parallelism:
        workbooks = workbooks.repartition(parallelism, "file_path")
    schema = from_arrow_schema(workbook_tasks.SHEET_ROW)
    return materialize(workbooks.mapInArrow(workbook_tasks.read_sheets, schema))


def _missing_headers(headers: Iterable[str]) -> Column:
    return F.array_except(F.lit(list(headers)).cast("array<string>"), "header")


def unusable_workbooks(sheets: DataFrame, headers: Iterable[str] = ()) -> DataFrame:
    """Return the workbooks that are unreadable or missing a required header."""
    missing = _missing_headers(headers)
    header_error = F.when(
        F.size(missing) > 0, F.concat(F.lit("lacks "), F.array_join(missing, ", "))
    )
    return (
        sheets.where("row_no = 1")
        .select("file_path", F.coalesce("problem", header_error).alias("problem"))
        .where("problem IS NOT NULL")
    )


def select_sheet_columns(sheets: DataFrame, headers: Mapping[str, str]) -> LoadResult:
    """Select and rename the mapped columns as strings, rejecting workbooks that are missing any."""
    rows = sheets.where(
        (F.col("row_no") > 1) & (F.size(_missing_headers(headers)) == 0)
    ).select(
        "file_path",
        "row_no",
        *(field_named(old).alias(new) for old, new in headers.items()),
    )
    return LoadResult(rows, unusable_workbooks(sheets, headers))


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per non-missing cell below the header, regardless of sheet layout."""
    return (
        sheets.where("row_no > 1")
        .selectExpr(
            "file_path", "row_no", "posexplode(arrays_zip(header, types, fields))"
        )
        .selectExpr(
            "file_path",
            "row_no",
            "pos + 1 AS column_no",
            "col.header AS column_name",
            "col.types AS cell_type",
            "col.fields AS value",
        )
        .where(~F.col("value").isin(*MISSING_MARKERS))
    )


def parse_biobank_pairings(sheets: DataFrame, annotation: str) -> LoadResult:
    """Parse biobank sheets into ``(patientid, trialno, origin)`` rows.

    Strips ``annotation`` from patient IDs and normalizes trial numbers to use hyphens.
    """
    rows, unusable = select_sheet_columns(sheets, BIOBANK_HEADERS)
    cleaned = rows.select(
        strip_annotation(null_if_missing("patientid"), annotation).alias("patientid"),
        normalize_trialno(null_if_missing("trialno")).alias("trialno"),
        F.col("file_path").alias("origin"),
    )
    return LoadResult(cleaned, unusable)


def parse_checked_consent_forms(sheets: DataFrame) -> LoadResult:
    """Parse checked consent forms into typed columns. Non-boolean flags like ``?`` become null."""
    trimmed = sheets.withColumn(
        "header", F.expr("transform(header, name -> trim(name))")
    )
    rows, unusable = select_sheet_columns(trimmed, CONSENT_HEADERS)
    row_id = F.col("consent_id")
    typed_columns = {
        "consent_id": F.when(row_id.rlike(r"^-?[0-9]+\z"), row_id.try_cast("bigint"))
    }
    for flag in CONSENT_FLAGS:
        flag_value = ascii_upper(flag)
        typed_columns[flag] = F.when(
            flag_value.isin("TRUE", "FALSE"), flag_value == "TRUE"
        )
    return LoadResult(rows.withColumns(typed_columns), unusable)
