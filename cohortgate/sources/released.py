"""Read released text tables. A table is a single file or a folder of files with the same header."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate import files
from cohortgate.functions.columns import quoted
from cohortgate.workspace import map_concurrently


def _read_header(spark: SparkSession, path: str) -> str | None:
    if not files.is_folder(spark, path):
        return files.read_first_line(spark, path)
    headers = (
        files.read_first_line(spark, part) for part in files.iterate_files(spark, path)
    )
    return next(filter(None, headers), None)


def _scan_lines_without_header(
    spark: SparkSession, path: str, header: str | None
) -> DataFrame:
    """Read all lines except one header per file.

    Line numbers are unavailable, so lines equal to the header are counted and all but one restored.
    """
    lines = spark.read.text(path).selectExpr("value AS line", "_metadata.file_path")
    matches_header = F.col("line") == F.lit(header)
    header_counts = lines.filter(matches_header).groupBy("file_path", "line").count()
    duplicates = header_counts.filter("count > 1").selectExpr(
        "line", "explode(sequence(2, count))"
    )
    return lines.filter(~matches_header).select("line").union(duplicates.select("line"))


def scan_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a table, excluding each file's header. Large files are split."""
    return _scan_lines_without_header(spark, path, _read_header(spark, path))


def scan_released_table(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a table as string columns named by its header.

    Quotes are treated as data, values are not trimmed, and empty strings become null. Lines are
    split manually because Spark's CSV reader would skip whitespace-only lines.
    """
    header = _read_header(spark, path)
    column_names = header.split(sep) if header else []
    fields = _scan_lines_without_header(spark, path, header).select(
        F.split("line", re.escape(sep)).alias("f")
    )
    return fields.selectExpr(
        *(
            f"nullif(get(f, {index}), '') AS {quoted(name)}"
            for index, name in enumerate(column_names)
        )
    )


def scan_release(
    spark: SparkSession, folder: str, sep: str = "\t"
) -> dict[str, DataFrame]:
    """List a folder and read every table in it. Single-file tables are named by their file stem."""

    def scan_table(entry: str) -> tuple[str, DataFrame]:
        path = f"{folder}/{entry}"
        name = (
            unquote(entry) if files.is_folder(spark, path) else entry.rsplit(".", 1)[0]
        )
        return name, scan_released_table(spark, path, sep)

    return dict(
        map_concurrently(spark, scan_table, files.list_names(spark, folder)).values()
    )


def scan_releases(spark: SparkSession, root: str) -> dict[str, dict[str, DataFrame]]:
    """Apply :func:`scan_release` to every folder in ``root``."""
    return {
        unquote(name): scan_release(spark, f"{root}/{name}")
        for name in files.list_names(spark, root)
    }


def scan_physical_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_path, line)`` for every file under a folder, including headers."""
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path", "value AS line")
