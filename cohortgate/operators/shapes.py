"""Line and field counts of delimited files, computed without regard to quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_body_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``body`` into ``(file_path, line)`` rows. An empty file yields one null line."""
    text = F.replace("body", F.lit("\0"), F.lit(""))
    lines = F.split(F.regexp_replace(text, r"\n\z", ""), "\n")
    return files_df.select(
        "file_path", F.explode_outer(F.when(text != "", lines)).alias("line")
    )


def compute_file_shapes(lines: DataFrame, sep: str) -> DataFrame:
    """Compute each file's line count (excluding the header) and min and max fields per line.

    Files are keyed by all columns except ``line``. NULs are ignored; an empty line has zero fields.
    """
    separator_bytes = F.octet_length("line") - F.octet_length(
        F.replace("line", F.lit(sep))
    )
    n_separators = (separator_bytes / len(sep.encode())).cast("int")
    n_fields = F.when(F.ltrim("line", F.lit("\0")) == "", 0).otherwise(n_separators + 1)
    return (
        lines.withColumn("fields", n_fields)
        .groupBy(*(name for name in lines.columns if name != "line"))
        .agg(
            F.expr("greatest(count(fields) - 1, 0) AS n_lines"),
            F.min("fields").alias("min_fields"),
            F.max("fields").alias("max_fields"),
        )
        .selectExpr("*", "min_fields = max_fields AS uniform")
    )


def compare_shapes(expected: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compare the expected ``nrows`` and ``ncols`` with the file shapes for each ``table_name``.

    ``ok`` is false for a table that is missing from either input.
    """
    match_sql = "found_rows = expected_rows AND min_fields = expected_cols AND max_fields = expected_cols"
    return (
        expected.unionByName(shapes, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.max("nrows").alias("expected_rows"),
            F.max("ncols").alias("expected_cols"),
            F.sum("n_lines").alias("found_rows"),
            F.min("min_fields").alias("min_fields"),
            F.max("max_fields").alias("max_fields"),
        )
        .selectExpr("*", f"({match_sql}) IS TRUE AS ok")
    )
