"""Parse case report forms delivered as batches of pipe-delimited files with schema drift."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.text import null_if_missing
from cohortgate.operators.joins import aggregate_by_key, hide_partitioning
from cohortgate.sources.delimited import field_named, parse_records

FORM_SEPARATOR = "|"
LINEAGE_COLUMNS = ("file_path", "record_no")
# Table names for files whose form name is null or empty.
FALLBACK_FORM_NAMES = {None: "(unnamed)", "": "(blank)"}
# Exceeding this many distinct column names indicates that data rows are being parsed as headers.
MAX_COLUMNS = 100_000

_FILE_COLUMNS = ("file_path", "form_name")
_ACCEPTED_CONDITION = "record_no > 0 AND size(fields) = size(header)"
_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"


def form_records(form_files: DataFrame) -> DataFrame:
    """Parse form files into records, including rejected ones. Each header is record 0."""
    return parse_records(form_files, FORM_SEPARATOR, _FILE_COLUMNS)


def cluster_form_records(form_files: DataFrame) -> DataFrame:
    """Return :func:`form_records` clustered by form, so reading one form can skip the others."""
    return parse_records(
        form_files, FORM_SEPARATOR, _FILE_COLUMNS, cluster_by="form_name"
    )


def header_has_column(name: str) -> Column:
    """Check whether a record's file header contains the column, ignoring case."""
    return F.exists(
        "header", lambda column_name: column_name.rlike(rf"(?iu)\A{re.escape(name)}\z")
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the data records whose field count matches their header."""
    return records.filter(_ACCEPTED_CONDITION)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records whose field count differs from their header."""
    return records.filter("size(fields) <> size(header)")


def explode_form_cells(records: DataFrame) -> DataFrame:
    """Explode accepted records into one row per field, with its source column position and name."""
    return (
        records.filter(_ACCEPTED_CONDITION)
        .selectExpr(
            "file_path",
            "form_name",
            "record_no",
            "posexplode(arrays_zip(header, fields))",
        )
        .selectExpr(
            "* EXCEPT (pos, col)",
            "pos + 1 AS column_no",
            "col.header AS column_name",
            "col.fields AS value",
        )
        .withColumn("value", null_if_missing("value"))
    )


def _collect_form_columns(
    records: DataFrame, max_columns: int
) -> dict[str | None, dict[str, list[str]]]:
    """Collect each form's columns, ordered by average position, with their case variants."""
    column_stats = (
        records.filter("record_no = 0")
        .selectExpr("form_name", "posexplode(header) AS (place, name)")
        .groupBy("form_name", "name")
        .agg(F.avg("place").alias("place"), F.count("*").alias("n_files"))
        .limit(max_columns + 1)
        .collect()
    )
    if len(column_stats) > max_columns:
        raise ValueError(
            f"the form files have more than {max_columns} different column names"
        )
    columns_by_form: dict[str | None, dict[str, list[str]]] = {}
    for row in sorted(
        column_stats, key=lambda row: (row.place, -row.n_files, row.name)
    ):
        columns_by_form.setdefault(row.form_name, {}).setdefault(
            row.name.lower(), []
        ).append(row.name)
    return columns_by_form


def build_form_tables(
    records: DataFrame, with_origin: bool = True, max_columns: int = MAX_COLUMNS
) -> dict[str, DataFrame]:
    """Build one table of string columns per form from its accepted records, aligned by name.

    Names that differ only in case are merged, matching Spark's column resolution. ``records`` is
    scanned once per form, so it should be the materialized result of :func:`cluster_form_records`.
    Column names become schemas, so more than ``max_columns`` across all forms raises an error.
    """
    lineage_columns = LINEAGE_COLUMNS if with_origin else ()
    tables = {}
    for form, columns in _collect_form_columns(records, max_columns).items():
        value_columns = (
            null_if_missing(F.coalesce(*map(field_named, variants))).alias(
                f"{variants[0]} (form)"
                if name in ("", *lineage_columns)
                else variants[0]
            )
            for name, variants in columns.items()
        )
        form_df = records.filter(_ACCEPTED_CONDITION).filter(
            F.col("form_name").eqNullSafe(form)
        )
        tables[FALLBACK_FORM_NAMES.get(form, form)] = form_df.select(
            *value_columns, *lineage_columns
        )
    return dict(sorted(tables.items()))


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each column of each form."""
    cells = records.selectExpr(
        "form_name", "header", f"IF({_ACCEPTED_CONDITION}, fields, array()) AS fields"
    ).selectExpr(
        "form_name", "inline(arrays_zip(header, fields)) AS (column_name, value)"
    )
    type_expr = """CASE WHEN n_values = 0 THEN 'empty' WHEN n_booleans = n_values THEN 'boolean'
        WHEN n_integers = n_values THEN 'integer' WHEN n_non_numeric = 0 THEN 'double'
        ELSE 'string' END AS inferred_type"""
    return (
        cells.withColumn("value", null_if_missing("value"))
        .groupBy("form_name", "column_name")
        .agg(
            F.count("value").alias("n_values"),
            F.expr("count_if(value IN ('TRUE', 'FALSE')) AS n_booleans"),
            F.count_if(F.col("value").rlike(_INTEGER_PATTERN)).alias("n_integers"),
            F.count_if(~F.col("value").rlike(_NUMBER_PATTERN)).alias("n_non_numeric"),
            F.max(F.length("value")).alias("max_length"),
        )
        .selectExpr(
            "form_name",
            "column_name",
            type_expr,
            "n_values",
            "n_non_numeric",
            "max_length",
        )
    )


def detect_header_drift(form_files: DataFrame) -> DataFrame:
    """Return each file's missing and extra columns relative to the majority of its form's files."""
    first_line = F.regexp_extract("body", r"\A((?:[^\r\n]++|\r(?!\n))*+)", 1)
    headers = form_files.filter("form_name IS NOT NULL AND body <> ''").select(
        "file_path",
        "form_name",
        F.array_distinct(F.split(first_line, f"[{FORM_SEPARATOR}]")).alias("header"),
    )
    file_counts = aggregate_by_key(headers, "form_name", F.count("*").alias("n_files"))
    columns = headers.selectExpr(
        "file_path", "form_name", "explode_outer(header) AS column_name"
    )
    column_counts = aggregate_by_key(
        columns, ["form_name", "column_name"], F.count("*").alias("n_files_with")
    )
    column_counts = hide_partitioning(column_counts.join(file_counts, "form_name"))
    is_majority = "2 * n_files_with > n_files"
    # A form has fewer majority columns than twice its mean header width, so this join stays linear.
    missing = headers.join(column_counts.filter(is_majority), "form_name").filter(
        "NOT array_contains(header, column_name)"
    )
    extra = columns.join(
        column_counts.filter(f"NOT {is_majority}"), ["form_name", "column_name"]
    )
    return (
        missing.drop("header")
        .unionByName(extra)
        .selectExpr(
            "file_path",
            "column_name",
            "form_name",
            f"IF({is_majority}, 'missing', 'extra') AS drift",
            "n_files_with",
            "n_files",
        )
    )
