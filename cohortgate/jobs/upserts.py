"""Jobs that upsert consent edits, delivery reports and visit batches into tables at ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortgate.plans import upserts
from cohortgate.sinks.store import TableStore
from cohortgate.sources.tables import TrialTables
from cohortgate.workspace import resolve_output_folder

_VISIT_COLUMNS = (
    "visit_id",
    "trial",
    "patno",
    "timepoint",
    "entered_at",
    "assessdaten",
    "hb",
)


def consent_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the edit log to the stored consent table and return the updated table."""
    tables = TrialTables(spark, data_dir)
    store = TableStore(spark, resolve_output_folder(spark, output, "consent"))
    return upserts.apply_consent_edits(
        store, tables["consent_manifest"], tables["consent_updates"]
    )


def sequencing_manifest_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivery report into the stored sequencing manifest and return the result."""
    tables = TrialTables(spark, data_dir)
    store = TableStore(spark, resolve_output_folder(spark, output, "sequencing"))
    return upserts.apply_delivery_report(
        store, tables["sequencing_manifest"], tables["delivery_report"]
    )


def visit_instalment_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert assessments in yearly batches and return the latest version of each visit."""
    visits_df = TrialTables(spark, data_dir)["visits"].select(*_VISIT_COLUMNS)
    store = TableStore(spark, resolve_output_folder(spark, output, "visits"))
    return upserts.apply_visit_batches(store, visits_df)
