"""Resolve consent forms to the cohort of participants whose data may be released.

Participants in a linked study are keyed by ``(trial, patno)`` and consent forms by ``(trial,
trialno)``. The link table maps between the two keys.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import as_name_list, quoted
from cohortgate.functions.consent import export_decision, has_consented, is_eligible
from cohortgate.functions.identifiers import is_germline
from cohortgate.operators.bloom import MAX_BYTES, BloomFilter, BloomShape
from cohortgate.operators.joins import (
    JoinKeys,
    estimated_bytes,
    flag_membership,
    keep_members,
    distinct_keys,
    aggregate_by_key,
)
from cohortgate.operators.projection import drop_incomplete
from cohortgate.operators.tablesets import TableSet, union_with_table_name

PARTICIPANT_KEY = ["trial", "patno"]
TRIAL_NUMBER_KEY = ["trial", "trialno"]

# Estimated size of one key value in a broadcast table.
_KEY_BYTES = 16
# Above this false positive rate, the Bloom filter costs more than it saves.
_MAX_PREFILTER_PASS_RATE = 0.5


def filter_trial(df: DataFrame, labels: str | Sequence[str]) -> DataFrame:
    """Return the rows whose ``trial`` exactly matches one of the labels."""
    return df.filter(F.col("trial").isin(as_name_list(labels)))


def map_labels_to_studies(
    consent: DataFrame, label_to_study: Mapping[str, str]
) -> DataFrame:
    """Replace each label shared by two trials with the study it is assigned to."""
    return consent.replace(dict(label_to_study), subset="trial")


def flag_eligible(consent: DataFrame, sequencing: DataFrame) -> DataFrame:
    """Add ``in_genome_manifest`` and, independently of it, the nullable ``export_to_research``."""
    flagged = flag_membership(consent, sequencing, "patientid", "in_genome_manifest")
    return flagged.withColumn("export_to_research", export_decision())


def filter_eligible_forms(consent: DataFrame) -> DataFrame:
    """Return the forms that allow release, excluding those with unknown eligibility."""
    return consent.filter(export_decision())


def get_cohort_keys(consent: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the non-null keys of eligible forms, keeping duplicates for uniqueness checks."""
    return drop_incomplete(
        filter_eligible_forms(consent).selectExpr(*map(quoted, as_name_list(keys)))
    )


def resolve_cohort(consent: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link rows that have a patno and match an eligible form on trial number."""
    return keep_members(
        links.filter("patno IS NOT NULL"),
        filter_eligible_forms(consent),
        TRIAL_NUMBER_KEY,
    )


def describe_cohort(
    consent: DataFrame, links: DataFrame, sequencing: DataFrame
) -> DataFrame:
    """Return one row per cohort member, with their eligible form count and sequencing status."""
    forms = flag_membership(
        filter_eligible_forms(consent), sequencing, "patientid", "sequenced"
    )
    trialno_stats = aggregate_by_key(
        forms,
        TRIAL_NUMBER_KEY,
        F.count("*").alias("n_forms"),
        F.max("sequenced").alias("sequenced"),
    )
    return (
        distinct_keys(links, [*PARTICIPANT_KEY, "trialno"])
        .join(trialno_stats, TRIAL_NUMBER_KEY)
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min("trialno").alias("trialno"),
            F.sum("n_forms").alias("n_forms"),
            F.max("sequenced").alias("sequenced"),
        )
    )


def build_cohort_prefilter(
    cohort: DataFrame, keys: JoinKeys, max_bytes: int = MAX_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that drops most non-member rows from a table, with no false negatives.

    Apply it before an exact join to the cohort. If Spark will broadcast the cohort, there is no
    shuffle and the transform is a no-op. For a larger cohort, a Bloom filter of at most
    ``max_bytes`` is built once to keep withheld rows, often the majority, out of the shuffle.
    """
    cohort_keys = cohort.selectExpr(*map(quoted, as_name_list(keys)))
    broadcast_threshold = cohort.sparkSession._jconf.autoBroadcastJoinThreshold()
    if estimated_bytes(cohort_keys) <= broadcast_threshold:
        return lambda df: df
    shape = BloomShape.for_keys(cohort_keys.count(), max_bytes)
    is_broadcastable = (
        shape.n_keys * len(cohort_keys.columns) * _KEY_BYTES <= broadcast_threshold
    )
    if is_broadcastable or shape.pass_rate > _MAX_PREFILTER_PASS_RATE:
        return lambda df: df
    return BloomFilter.build(cohort_keys, shape).screen


def filter_tables_by_cohort(
    tables: TableSet,
    cohort: DataFrame,
    keys: JoinKeys = PARTICIPANT_KEY,
    unique: bool = False,
) -> dict[str, DataFrame]:
    """Filter every table to cohort members, using one shared prefilter and then exact joins."""
    prefilter = build_cohort_prefilter(cohort, keys)
    return {
        name: keep_members(prefilter(df), cohort, keys, unique)
        for name, df in tables.items()
    }


def filter_tables_by_mixed_keys(
    tables: TableSet,
    cohorts: Mapping[str, DataFrame],
    routes: Mapping[str, str],
    keyless: Collection[str] = (),
    gate: Callable[[DataFrame, DataFrame, str], DataFrame] = keep_members,
) -> dict[str, DataFrame]:
    """Filter each table on its join key in ``routes``, using the cohort for that key.

    Tables in ``keyless`` pass through unfiltered. A table in neither ``routes`` nor ``keyless`` is
    returned empty, so that a new or misread form is never released by accident.
    """
    prefilters = {
        key: build_cohort_prefilter(cohorts[key], key) for key in set(routes.values())
    }

    def filter_table(name: str, df: DataFrame) -> DataFrame:
        if name in keyless:
            return df
        if name in routes:
            key = routes[name]
            return gate(prefilters[key](df), cohorts[key], key)
        return df.filter("false")

    return {name: filter_table(name, df) for name, df in tables.items()}


def count_withheld_rows(
    tables: TableSet, consent: DataFrame, links: DataFrame
) -> DataFrame:
    """Count withheld rows per table and participant, with the first failed check as ``reason``."""
    trialno_eligibility = aggregate_by_key(
        consent, TRIAL_NUMBER_KEY, F.max(is_eligible()).alias("eligible")
    )
    participant_eligibility = aggregate_by_key(
        links.filter("trialno IS NOT NULL").join(
            trialno_eligibility, TRIAL_NUMBER_KEY, "left"
        ),
        PARTICIPANT_KEY,
        F.count("*").alias("n_links"),
        F.max("eligible").alias("eligible"),
    )
    reason = """CASE WHEN patno IS NULL THEN 'no_patno' WHEN n_links IS NULL THEN 'no_link'
        WHEN eligible IS NULL THEN 'no_consent' ELSE 'not_eligible' END AS reason"""
    return (
        union_with_table_name(
            {name: df.select(*PARTICIPANT_KEY) for name, df in tables.items()}
        )
        .groupBy("table_name", *PARTICIPANT_KEY)
        .agg(F.count("*").alias("n_rows"))
        .join(participant_eligibility, PARTICIPANT_KEY, "left")
        .filter("eligible IS NOT TRUE")
        .selectExpr("table_name", *PARTICIPANT_KEY, reason, "n_rows")
    )


def compute_attrition(consent: DataFrame, sequencing: DataFrame) -> DataFrame:
    """Count forms at each funnel stage up to a delivered genome pair, per label and in total."""
    is_delivered = F.col("path").isNotNull()
    delivery_flags = aggregate_by_key(
        sequencing,
        "patientid",
        F.max(is_delivered & is_germline()).alias("germline"),
        F.max(is_delivered & ~is_germline()).alias("tumour"),
    )
    stages = {
        "n_forms": F.lit(True),
        "n_consented": has_consented(),
        "n_eligible": is_eligible(),
        "n_sequenced": is_eligible() & F.expr("germline IS NOT NULL"),
        "n_delivered": is_eligible() & F.expr("germline OR tumour"),
        "n_paired": is_eligible() & F.expr("germline AND tumour"),
    }
    by_label = (
        consent.join(delivery_flags, "patientid", "left")
        .groupBy("trial")
        .agg(*(F.count_if(condition).alias(name) for name, condition in stages.items()))
    )
    # Unlike a rollup, a separate aggregation returns a total row even when there are no forms.
    total = by_label.selectExpr(
        "CAST(NULL AS string)",
        "true",
        *(f"coalesce(sum({name}), 0)" for name in stages),
    )
    return by_label.selectExpr("trial", "false AS is_total", *stages).union(total)
