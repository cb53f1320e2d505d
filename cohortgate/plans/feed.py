"""Build the four-table input feed for a genome interpretation service."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortgate.operators.genomes import pair_samples, split_samples
from cohortgate.operators.joins import left_join
from cohortgate.operators.projection import add_constants, select_rename
from cohortgate.operators.tablesets import TableSet
from cohortgate.sinks.snapshots import read_snapshot, write_snapshot

_SAMPLE_COLUMN_MAP = {
    "trialno": "individualId",
    "sample_well": "sampleId",
    "sample_id": "labSampleId",
}


@dataclass(frozen=True)
class FeedCodes:
    """Constant codes applied to all participants and to all samples of each type."""

    center: str
    programme_phase: str
    germline: Mapping[str, str]
    tumour: Mapping[str, str]


@dataclass(frozen=True, kw_only=True)
class FeedConsent:
    """Consent flags for reporting findings. There are no defaults: each must be set explicitly."""

    primary_finding: bool
    programme: bool
    carrier_status: bool
    secondary_finding: bool


def participants(
    registrations: DataFrame, codes: FeedCodes, consent: FeedConsent
) -> DataFrame:
    participants_df = add_constants(registrations, {"center": codes.center}).selectExpr(
        "trialno AS individualId", "center", "regsex AS sex", "regyob AS yearOfBirth"
    )
    return add_constants(
        participants_df,
        {
            "primaryFindingConsent": consent.primary_finding,
            "programmeConsent": consent.programme,
            "carrierStatusConsent": consent.carrier_status,
            "secondaryFindingConsent": consent.secondary_finding,
        },
    )


def enrich_samples(
    samples: DataFrame, baselines: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Left join renamed baseline fields to samples: one row per baseline form, or nulls if none."""
    baseline_fields = select_rename(
        baselines, {"trialno": "individualId", **column_map}
    )
    return left_join(samples, baseline_fields, "individualId")


def build_germline_samples(
    genomes: DataFrame, baselines: DataFrame, codes: FeedCodes
) -> DataFrame:
    samples = add_constants(
        select_rename(split_samples(genomes)[0], _SAMPLE_COLUMN_MAP),
        {
            "LDPCode": codes.center,
            **codes.germline,
            "programmePhase": codes.programme_phase,
        },
    )
    return enrich_samples(
        samples, baselines, {"sample_sal_date": "clinicSampleDateTime"}
    )


def build_tumour_samples(
    genomes: DataFrame, baselines: DataFrame, codes: FeedCodes
) -> DataFrame:
    samples = add_constants(
        select_rename(split_samples(genomes)[1], _SAMPLE_COLUMN_MAP),
        {"LDPCode": codes.center},
    ).selectExpr("*", "labSampleId AS tumourId")
    return enrich_samples(
        add_constants(
            samples, {"programmePhase": codes.programme_phase, **codes.tumour}
        ),
        baselines,
        {"sample_40_date": "clinicSampleDateTime", "bmt_cllcells": "tumourContent"},
    )


def feed_tables(release: TableSet, codes: FeedCodes, consent: FeedConsent) -> TableSet:
    """Build the feed from a release's ``registrations``, ``baselines`` and ``genomes`` tables."""
    genomes = release["genomes"]
    baselines = release["baselines"]
    return {
        "participant": participants(release["registrations"], codes, consent),
        "germlineSamples": build_germline_samples(genomes, baselines, codes),
        "tumourSamples": build_tumour_samples(genomes, baselines, codes),
        "matchedSamples": pair_samples(genomes, "trialno").toDF(
            "individualId", "germlineSampleId", "tumourSampleId"
        ),
    }


def write_feed(
    spark: SparkSession,
    snapshot_path: str,
    codes: FeedCodes,
    consent: FeedConsent,
    output_path: str,
) -> TableSet:
    """Read the release snapshot at ``snapshot_path`` and write a feed snapshot to ``output_path``."""
    return write_snapshot(
        spark,
        feed_tables(read_snapshot(spark, snapshot_path), codes, consent),
        output_path,
    )
