"""Reports on plates, wells and delivered genomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortgate.operators import genomes
from cohortgate.plans.programme import STUDIES, resolve_study_labels
from cohortgate.sources.tables import TrialTables


def well_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wells assigned to multiple samples and samples assigned to multiple wells."""
    return genomes.find_well_conflicts(
        TrialTables(spark, data_dir)["sequencing_manifest"]
    )


def sequencing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery progress and storage usage per plate."""
    return genomes.summarise_plate_progress(
        TrialTables(spark, data_dir)["sequencing_manifest"]
    )


def latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest germline and latest tumour genome delivery for each patient."""
    return genomes.get_latest_deliveries(
        TrialTables(spark, data_dir)["sequencing_manifest"]
    )


def unconsented_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered genomes that are ineligible for any release, with their storage usage."""
    data = TrialTables(spark, data_dir)
    return genomes.find_unconsented_genomes(
        data["sequencing_manifest"],
        resolve_study_labels(data["consent_manifest"]),
        [study.name for study in STUDIES],
    )
