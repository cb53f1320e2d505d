"""Make one study's keys unique by removing duplicates and withholding conflicting records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.operators.cohort import filter_eligible_forms, resolve_cohort
from cohortgate.operators.joins import drop_members, flag_membership, aggregate_by_key
from cohortgate.workspace import materialize


def settle_forms(consent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate eligible forms, returning the remaining forms and those removed with a ``reason``.

    Eligible forms that map one identifier to multiple others are all removed as a ``conflict``.
    Among consistent duplicates, the most complete form is kept, with ties broken by the lowest
    ``consent_id``, and each of the others is removed as a ``repeat``.
    """
    forms = annotated = filter_eligible_forms(consent).select(
        "consent_id", "patientid", "trialno"
    )
    for key, other_key in (("patientid", "trialno"), ("trialno", "patientid")):
        summary = aggregate_by_key(
            forms,
            key,
            F.expr(f"min({other_key}) <> max({other_key}) AS {key}_disputed"),
            F.expr(
                f"min(struct({other_key} IS NULL, consent_id)).consent_id AS {key}_keeper"
            ),
        )
        annotated = annotated.join(summary, key, "left")
    reason = """CASE WHEN patientid_disputed OR trialno_disputed THEN 'conflict'
        WHEN consent_id <> coalesce(trialno_keeper, patientid_keeper) THEN 'repeat' END AS reason"""
    removed = materialize(
        annotated.selectExpr(*forms.columns, reason).filter("reason IS NOT NULL")
    )
    return drop_members(consent, removed, "consent_id", unique=True), removed


def settle_links(links: DataFrame, consent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct links into valid ones and those withheld for a null or conflicting patno.

    A patno is conflicting if more than one eligible trial number maps to it.
    """
    links = links.distinct()
    link_counts = aggregate_by_key(
        resolve_cohort(consent, links), "patno", F.count("*").alias("n")
    )
    flagged = materialize(
        flag_membership(links, link_counts.filter("n > 1"), "patno", "disputed")
    )
    is_valid = F.expr("patno IS NOT NULL AND NOT disputed")
    return flagged.filter(is_valid).drop("disputed"), flagged.filter(~is_valid)
