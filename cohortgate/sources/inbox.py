"""Read-only access to the inbox, the landing folder where senders deliver their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.operators.joins import measured
from cohortgate.sources.delimited import split_fields, decode_text_content
from cohortgate.sources.folders import TASK_BYTES, list_files, read_files, read_lines
from cohortgate.sources.forms import FORM_SEPARATOR, cluster_form_records
from cohortgate.sources.records import (
    UNCLOSED_QUOTE_MESSAGE,
    ends_in_quotes,
    assemble_records,
)
from cohortgate.workspace import discard, materialize

# Expected path pattern for each kind of file.
LAYOUT = {
    "plate": r"plates/[^/]*\.csv",
    "biobank": r"biobank/[^/]*\.xlsx",
    "consent": r"consent/[^/]*\.xlsx",
    "form": r"forms/[^/]*/([^/]*)\.txt",
}
UNKNOWN = "unknown"


def _classify_files(df: DataFrame) -> DataFrame:
    path = F.col("file_path")
    kind_cases = (
        F.when(path.rlike(rf"\A{pattern}\z"), kind) for kind, pattern in LAYOUT.items()
    )
    form_name = F.when(
        F.col("kind") == "form", F.regexp_extract(path, LAYOUT["form"], 1)
    )
    return df.withColumn("kind", F.coalesce(*kind_cases, F.lit(UNKNOWN))).withColumn(
        "form_name", form_name
    )


def list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``file_path``, ``n_bytes``, ``modified``, ``kind`` and ``form_name``."""
    return _classify_files(list_files(spark, folder))


class InboxBatch:
    """Some listed files, each read once. Empty files and those of no known kind are not opened.

    A task reads a file whole, except that large form files are shared among tasks. Either way gives
    the same records, and a form file that ends inside a quoted value gives none.
    """

    def __init__(self, listing: DataFrame, folder: str):
        files_to_read = listing.filter(f"n_bytes > 0 AND kind <> '{UNKNOWN}'")
        is_large = F.expr(f"kind = 'form' AND n_bytes > {TASK_BYTES}")
        has_unclosed_quote = (F.col("kind") == "form") & ends_in_quotes(
            decode_text_content(), FORM_SEPARATOR
        )
        whole_files = _classify_files(
            read_files(files_to_read.filter(~is_large), folder)
        )
        self._whole = materialize(
            whole_files.withColumn(
                "problem",
                F.coalesce(
                    "problem", F.when(has_unclosed_quote, UNCLOSED_QUOTE_MESSAGE)
                ),
            )
        )
        large_files = files_to_read.filter(is_large)
        self._shared = None
        if not large_files.isEmpty():
            self._shared = assemble_records(
                read_lines(large_files, folder), FORM_SEPARATOR, strict=False
            )

    def received(self, kind: str) -> DataFrame:
        """Return files of one kind that were read whole, as ``body`` text and ``workbook`` bytes."""
        content_columns = decode_text_content().alias("body"), F.col("content").alias(
            "workbook"
        )
        valid_files = self._whole.filter(
            (F.col("kind") == kind) & F.col("problem").isNull()
        )
        return valid_files.select("file_path", "form_name", *content_columns)

    def form_records(self) -> DataFrame:
        """Return all form records; see :func:`cohortgate.sources.forms.cluster_form_records`."""
        records = cluster_form_records(self.received("form"))
        if not self._shared:
            return records
        fields = split_fields(F.col("record"), FORM_SEPARATOR)
        headers = self._shared.headers.selectExpr("file", "file AS file_path", "record")
        headers = (
            measured(_classify_files(headers))
            .withColumn("header", fields)
            .drop("record")
        )
        large_file_records = self._shared.headers.union(self._shared.data).join(
            headers, "file"
        )
        return records.union(
            large_file_records.withColumn("fields", fields).select(*records.columns)
        )

    def problems(self) -> DataFrame:
        """Return the ``file_path`` and ``problem`` of each file that could not be read."""
        errors = self._whole.select("file_path", "problem").dropna()
        return errors.union(self._shared.unusable) if self._shared else errors

    def discard(self) -> None:
        """Delete the materialized file contents. Call this once the batch is fully loaded."""
        discard(self._whole, *(self._shared.stored if self._shared else ()))
