"""Reconcile the identifiers on consent forms with the biobank and other sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import quoted
from cohortgate.operators.joins import choose_join_strategy, aggregate_by_key
from cohortgate.operators.tablesets import create_literal_df, union_with_table_name

# Bit patterns for each category. The bits are, in order: trial number in the clinical data, patient
# id in the biobank, trial number in the biobank, patient id sequenced. 1000 has no category.
LINKAGE_CATEGORIES = {
    "trialno_suspect": ("0101",),
    "patientid_suspect": ("1010",),
    "no_clinical_data": ("0110", "0111"),
    "all_agree": ("1111",),
    "no_external_record": ("0000",),
    "sequenced_unlinked": ("0001",),
    "biobank_disagrees": ("1001", "1011", "1101"),
    "partial_biobank_match": ("0010", "0011", "0100", "1100", "1110"),
}
LINKAGE_FLAGS = (
    "in_clinical",
    "patientid_in_biobank",
    "trialno_in_biobank",
    "sequenced",
)

_ID_PAIR_COLUMNS = ["patientid", "trialno"]


def classify_linkage(flags: tuple[str, str, str, str] = LINKAGE_FLAGS) -> Column:
    """Map four boolean columns to a linkage category; see ``LINKAGE_CATEGORIES``."""
    pattern_sql = " || ".join(f"IF({quoted(flag)}, '1', '0')" for flag in flags)
    map_entries = ", ".join(
        f"'{pattern}', '{category}'"
        for category, patterns in LINKAGE_CATEGORIES.items()
        for pattern in patterns
    )
    return F.expr(f"try_element_at(map({map_entries}), {pattern_sql})")


def diagnose_forms(
    consent: DataFrame,
    biobank: DataFrame,
    sequencing: DataFrame,
    clinical: Mapping[str, DataFrame],
) -> DataFrame:
    """Flag which sources contain each form's identifiers, and add the linkage ``category``.

    ``clinical`` maps a flag column name, one per study, to a table with that study's ``trialno``.
    """

    def build_presence_flags(key: str, sources: Mapping[str, DataFrame]) -> DataFrame:
        keys_df = union_with_table_name(
            {flag: df.select(key) for flag, df in sources.items()}, "flag"
        )
        return aggregate_by_key(
            keys_df,
            key,
            *(F.max(F.col("flag") == flag).alias(flag) for flag in sources),
        )

    trialno_sources = {**clinical, "trialno_in_biobank": biobank}
    patientid_sources = {"patientid_in_biobank": biobank, "sequenced": sequencing}
    return (
        consent.join(
            build_presence_flags("trialno", trialno_sources), "trialno", "left"
        )
        .join(build_presence_flags("patientid", patientid_sources), "patientid", "left")
        .fillna(False, [*trialno_sources, *patientid_sources])
        .withColumn(
            "in_clinical", F.expr(" OR ".join(map(quoted, clinical)) or "false")
        )
        .select(
            *consent.columns,
            *clinical,
            *LINKAGE_FLAGS,
            classify_linkage().alias("category"),
        )
    )


def lookup_crosswalk(diagnosed_forms: DataFrame, biobank: DataFrame) -> DataFrame:
    """Add the biobank's matches for each identifier to the output of :func:`diagnose_forms`.

    A form with multiple matches yields one row per combination. Forms flagged as having no match
    join to a single null row, so inner joins can be used. This lets Spark also split skewed
    partitions on the biobank side, where a placeholder id may be a hot key. A key that is also
    shared by many forms is split into buckets for the join.
    """
    id_pairs = biobank.select(*_ID_PAIR_COLUMNS).distinct()
    null_row = create_literal_df(
        biobank.sparkSession, [{}], "patientid string, trialno string"
    )
    report = diagnosed_forms
    join = choose_join_strategy(diagnosed_forms, *_ID_PAIR_COLUMNS)
    for key_col, value_col in (_ID_PAIR_COLUMNS, _ID_PAIR_COLUMNS[::-1]):
        lookup_df = id_pairs.filter(f"{key_col} IS NOT NULL").union(null_row)
        lookup_df = lookup_df.selectExpr(
            f"struct({key_col} AS id) AS _id", f"{value_col} {value_col}_biobank"
        )
        join_key = F.expr(f"struct(IF({key_col}_in_biobank, {key_col}, NULL) AS id)")
        report = join(report.withColumn("_id", join_key), lookup_df, "_id").drop("_id")
    return report


def find_crosswalk_mismatches(consent: DataFrame, biobank: DataFrame) -> DataFrame:
    """Return the biobank id pairs that match a consent form on exactly one identifier."""
    id_pairs = aggregate_by_key(
        biobank,
        _ID_PAIR_COLUMNS,
        F.count("*").alias("n_rows"),
        F.min("origin").alias("first_origin"),
    )
    confirmed_pairs = id_pairs.selectExpr(
        *_ID_PAIR_COLUMNS, "n_rows > 0 AS also_confirmed"
    )
    forms = consent.select("consent_id", *_ID_PAIR_COLUMNS).join(
        confirmed_pairs, _ID_PAIR_COLUMNS, "left"
    )
    candidates = id_pairs.withColumnsRenamed(
        {name: f"{name}_biobank" for name in _ID_PAIR_COLUMNS}
    )

    def unpivot_ids(df: DataFrame, suffix: str) -> DataFrame:
        stack_args = ", ".join(f"'{name}', {name}{suffix}" for name in _ID_PAIR_COLUMNS)
        return df.selectExpr("*", f"stack(2, {stack_args}) AS (agrees_on, shared)")

    join_inputs = unpivot_ids(forms, ""), unpivot_ids(candidates, "_biobank")
    return (
        choose_join_strategy(consent, *_ID_PAIR_COLUMNS)(
            *join_inputs, ["agrees_on", "shared"]
        )
        .filter("NOT (patientid <=> patientid_biobank AND trialno <=> trialno_biobank)")
        .selectExpr(
            "consent_id",
            "patientid_biobank",
            "trialno_biobank",
            *_ID_PAIR_COLUMNS,
            "agrees_on",
            "n_rows",
            "first_origin",
            "also_confirmed IS TRUE AS also_confirmed",
        )
    )
