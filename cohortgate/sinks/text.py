"""Write tables as delimited UTF-8 text and verify the output.

A table is written as a folder of files that each start with the header or, optionally, as a single
file. Nothing is overwritten: writing to an existing path is an error.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortgate import files
from cohortgate.functions.rendering import (
    format_audit_value,
    contains_separator,
    is_text,
    format_release_value,
)
from cohortgate.functions.text import sanitize_folder_name
from cohortgate.operators.shapes import compare_shapes, compute_file_shapes
from cohortgate.sinks.single_file import write_single_file
from cohortgate.sources.released import scan_physical_lines


class WriteStats(NamedTuple):
    """Counts of the rows and columns written, and of values in which a separator was replaced."""

    nrows: int
    ncols: int
    n_replaced: int


def _write_lines(
    df: DataFrame,
    column_names: Sequence[str],
    value_exprs: Sequence[str],
    path: str,
    sep: str,
    single_file: bool = False,
) -> None:
    """Write one line of SQL ``value_exprs`` per row, with a ``column_names`` header in every file.

    Spark's CSV writer cannot do this: even with quoting off it wraps values that start with ``#``
    in NUL characters, and it drops the empty lines of a single-column table.
    """
    header = (
        sep.join(re.sub(f"[{re.escape(sep)}\r\n]", " ", name) for name in column_names)
        + "\n"
    )
    line = F.expr(f"array_join(array({', '.join(value_exprs)}), chr({ord(sep)}), '')")

    def write_text(text: Column, folder: str) -> None:
        df.select(text).write.option("maxRecordsPerFile", 0).text(
            folder, compression="none"
        )

    if single_file:
        return write_single_file(
            df.sparkSession, path, header, partial(write_text, line)
        )
    # Each partition becomes one file, and the ID's lower 33 bits are the row's index within it.
    is_first_row = F.expr(f"monotonically_increasing_id() % {2**33} = 0")
    write_text(F.concat_ws("", F.when(is_first_row, header), line), path)
    # Spark writes a file for the first partition even if it is empty.
    files.fill_empty_files(df.sparkSession, f"{path}/part-00000-*", header)


def write_release_tsv(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    replace_separators: bool = True,
    single_file: bool = False,
) -> WriteStats:
    """Write a table so that every row is one line with the same number of fields.

    Values are not quoted or trimmed, and null is written as an empty field. A separator or line
    break within a value is replaced with a space or, if ``replace_separators`` is false, raises
    ``ValueError`` before anything is written. A sorted table keeps its row order when its files are
    read in name order. With ``single_file``, ``path`` is one file with one header instead of a
    folder, and is still written in parallel.
    """
    separator_checks = [
        contains_separator(field, sep) for field in df.schema if is_text(field)
    ]
    if (
        separator_checks
        and not replace_separators
        and not df.filter(" OR ".join(separator_checks)).isEmpty()
    ):
        raise ValueError(f"values for {path} hold separators or line breaks")
    observation = Observation()
    n_replaced = (
        " + ".join(f"count_if({condition})" for condition in separator_checks) or "0"
    )
    observed_df = df.observe(
        observation, F.expr("count(*) AS nrows"), F.expr(f"{n_replaced} AS n_replaced")
    )
    value_exprs = [format_release_value(field, sep) for field in df.schema]
    _write_lines(observed_df, df.columns, value_exprs, path, sep, single_file)
    return WriteStats(ncols=len(df.columns), **observation.get)


def write_audit_tsv(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write a manifest or report, quoting strings to distinguish them from ``NA`` (null)."""
    quoted_names = ['"' + name.replace('"', '\\"') + '"' for name in df.columns]
    _write_lines(
        df,
        quoted_names,
        [format_audit_value(field, sep) for field in df.schema],
        path,
        sep,
    )


def write_sheets(sheets_df: DataFrame, path: str, sep: str = "|") -> None:
    """Write each decoded workbook as one delimited file with double-quote quoting, header first.

    Each file's folder is named after the workbook, with a hash suffix to avoid name collisions.
    """

    def format_field(_: Column, index: Column) -> Column:
        value = F.coalesce(F.get("fields", index), F.lit(""))
        quoted_value = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            value.contains(sep) | value.rlike('["\r\n]'), quoted_value
        ).otherwise(value)

    folder_name = F.concat_ws(
        "-", sanitize_folder_name("file_path"), F.hex(F.xxhash64("file_path"))
    )
    lines_df = sheets_df.filter("problem IS NULL").select(
        folder_name.alias("workbook"),
        "row_no",
        F.array_join(
            F.transform(F.arrays_zip("header", "fields"), format_field), sep
        ).alias("line"),
    )
    # A sheet has at most 2^20 rows, which bounds the skew that any one workbook can cause.
    n_partitions = max(
        lines_df.rdd.getNumPartitions(),
        sheets_df.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_df = lines_df.repartition(n_partitions, "workbook").sortWithinPartitions(
        "workbook", "row_no"
    )
    sorted_df.drop("row_no").write.partitionBy("workbook").text(path)


def verify_export(expected_df: DataFrame, folder: str, sep: str = "\t") -> DataFrame:
    """Compare the expected ``(table_name, nrows, ncols)`` with the tables on disk, in one pass.

    Each table is either a folder named after it or the single file ``<name>.txt``.
    """
    spark = expected_df.sparkSession
    shapes_df = compute_file_shapes(scan_physical_lines(spark, folder), sep)
    depth = files.parse_path(spark, folder)[2].count("/")
    relative_path = F.regexp_replace(
        "file_path", rf"\A[^:/]+:(//[^/]*)?+(/[^/]+){{{depth}}}/", ""
    )
    # Decode twice: the path is a URI, and the table name within it is also percent-encoded.
    table_name = F.url_decode(
        F.url_decode(F.regexp_replace(relative_path, r"/.*|\.txt\z", ""))
    )
    return compare_shapes(expected_df, shapes_df.withColumn("table_name", table_name))
