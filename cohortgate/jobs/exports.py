"""Single-table export jobs. These produce working copies for the data team, not releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate import files
from cohortgate.operators.consent import EDITED_FIELDS
from cohortgate.operators.projection import date_only_field, project_allowlist
from cohortgate.sinks import text
from cohortgate.sinks.ordered import write_sorted
from cohortgate.sources.released import scan_data_lines
from cohortgate.sources.tables import TrialTables
from cohortgate.workspace import resolve_output_folder

_VISIT_FIELDS = (
    "visit_id",
    "patno",
    date_only_field("entered_on", "entered_at"),
    "hb",
    "mrdpct",
    "comment_flagged",
    "comments",
)


def write_release_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the assessments in the release format and return the lines read back from the output.

    ``report.json`` records how many values had a tab or line break replaced.
    """
    folder = resolve_output_folder(spark, output, "export")
    visits = project_allowlist(TrialTables(spark, data_dir)["visits"], _VISIT_FIELDS)
    write_stats = text.write_release_tsv(visits, f"{folder}/visits")
    files.write_json(spark, f"{folder}/report.json", write_stats._asdict())
    return scan_data_lines(spark, f"{folder}/visits")


def write_audit_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the consent manifest in the audit format and return each form's line as read back."""
    path = f"{resolve_output_folder(spark, output, 'export')}/consent_manifest"
    consent = TrialTables(spark, data_dir)["consent_manifest"]
    text.write_audit_tsv(consent.select("consent_id", *EDITED_FIELDS), path)
    consent_id = F.substring_index("line", "\t", 1).cast("bigint")
    return scan_data_lines(spark, path).select(consent_id.alias("consent_id"), "line")


def sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all assessments globally sorted by participant and return their row numbers."""
    visits = TrialTables(spark, data_dir)["visits"]
    # The last sort key avoids skew by letting many identical rows spread across several tasks.
    sort_keys = [
        "trial",
        F.asc_nulls_last("patno"),
        "entered_at",
        "visit_id",
        "_metadata.row_index",
    ]
    numbered_df = write_sorted(
        visits, f"{resolve_output_folder(spark, output, 'export')}/visits", sort_keys
    )
    return numbered_df.select("row_no", "trial", "patno", "entered_at", "visit_id")
