"""Jobs that transform the Rowan release into the genome interpretation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortgate.operators.tablesets import TableSet
from cohortgate.plans import feed
from cohortgate.plans.programme import FEED_CODES, FEED_CONSENT, ROWAN
from cohortgate.sinks.snapshots import write_snapshot
from cohortgate.sources.tables import TrialTables
from cohortgate.workspace import materialize, resolve_output_folder


def _build_release_tables(spark: SparkSession, data_dir: str) -> TableSet:
    inputs = ROWAN.load(TrialTables(spark, data_dir))
    return ROWAN.tables(inputs, {"roster": materialize(ROWAN.roster(inputs))})


def feed_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's participants with their sex, birth year and consent flags."""
    inputs = ROWAN.load(TrialTables(spark, data_dir))
    forms = ROWAN.released_forms(inputs, materialize(ROWAN.roster(inputs)))
    return feed.participants(forms["registrations"], FEED_CODES, FEED_CONSENT)


def feed_germline_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's germline samples with their saliva collection date."""
    release_tables = _build_release_tables(spark, data_dir)
    return feed.build_germline_samples(
        release_tables["genomes"], release_tables["baselines"], FEED_CODES
    )


def feed_tumour_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's tumour samples with their blood collection date and tumour content."""
    release_tables = _build_release_tables(spark, data_dir)
    return feed.build_tumour_samples(
        release_tables["genomes"], release_tables["baselines"], FEED_CODES
    )


def interpretation_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot: str | None = None,
) -> DataFrame:
    """Write the four feed tables and return the matched germline and tumour samples.

    ``snapshot`` is the path to an existing release snapshot. If omitted, one is built from the
    source tables.
    """
    output_dir = resolve_output_folder(spark, output, "feed")
    if snapshot is None:
        snapshot = f"{output_dir}/release"
        write_snapshot(spark, _build_release_tables(spark, data_dir), snapshot)
    feed_tables = feed.write_feed(
        spark, snapshot, FEED_CODES, FEED_CONSENT, f"{output_dir}/feed"
    )
    return feed_tables["matchedSamples"]
