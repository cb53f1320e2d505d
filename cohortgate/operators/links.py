"""Record linkage from consent form trial numbers to patnos: infer missing links, flag wrong ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import single_value_or_null
from cohortgate.functions.consent import is_eligible
from cohortgate.functions.identifiers import repair_trialno, trialno_suffix
from cohortgate.functions.text import letters_only
from cohortgate.operators.cohort import (
    PARTICIPANT_KEY,
    TRIAL_NUMBER_KEY,
    filter_eligible_forms,
)
from cohortgate.operators.joins import (
    drop_members,
    flag_membership,
    distinct_keys,
    aggregate_by_key,
    hide_partitioning,
)
from cohortgate.operators.projection import add_constants
from cohortgate.operators.tablesets import union_with_table_name


def infer_link_by_suffix(
    consent: DataFrame, links: DataFrame, clinical: DataFrame
) -> DataFrame:
    """Infer the patno of each of one study's unlinked trial numbers from its suffix.

    ``outcome`` is ``linked`` only if ``clinical`` contains that patno and no other trial number on
    a consent form has the same suffix.
    """
    trial_numbers = distinct_keys(consent, "trialno").withColumn(
        "patno", trialno_suffix("trialno")
    )
    patno_stats = aggregate_by_key(
        union_with_table_name(
            {"number": trial_numbers.select("patno"), "form": clinical.select("patno")},
            "kind",
        ),
        "patno",
        F.expr("count_if(kind = 'number') AS n_numbers"),
        F.expr("max(kind = 'form') AS has_forms"),
    )
    outcome_expr = """CASE WHEN patno IS NULL THEN 'malformed' WHEN NOT has_forms THEN 'no_match'
        WHEN n_numbers > 1 THEN 'ambiguous' ELSE 'linked' END"""
    return (
        drop_members(trial_numbers, links, "trialno")
        .join(patno_stats, "patno", "left")
        .withColumn("outcome", F.expr(outcome_expr))
        .selectExpr(
            "trialno", "outcome", "IF(outcome = 'linked', patno, NULL) AS patno"
        )
    )


def with_inferred_links(links: DataFrame, outcomes: DataFrame, trial: str) -> DataFrame:
    """Append links from :func:`infer_link_by_suffix` to a study's links, flagged ``inferred``."""
    inferred_links = outcomes.filter("outcome = 'linked'").drop("outcome")
    return add_constants(links, {"inferred": False}).unionByName(
        add_constants(inferred_links, {"trial": trial, "inferred": True})
    )


def match_by_initials_and_dob(
    consent: DataFrame, links: DataFrame, randomisations: DataFrame
) -> DataFrame:
    """Match forms with an unlinked trial number to participants by initials and date of birth.

    ``patno`` is set if exactly one participant matches, and ``proposed_trialno`` if that
    participant has exactly one trial number.
    """
    match_keys = ["trial", "dob", "initials"]
    candidates = aggregate_by_key(
        randomisations.withColumn("initials", letters_only("initf03")),
        match_keys,
        F.expr("count(DISTINCT patno) AS n_candidates"),
        single_value_or_null("patno").alias("patno"),
    )
    trial_numbers = aggregate_by_key(
        links,
        PARTICIPANT_KEY,
        single_value_or_null("trialno").alias("proposed_trialno"),
    )
    return (
        drop_members(consent, links, TRIAL_NUMBER_KEY)
        .withColumns(
            {"dob": F.col("form_dob"), "initials": letters_only("form_initials")}
        )
        .join(candidates, match_keys, "left")
        .join(trial_numbers, PARTICIPANT_KEY, "left")
        .selectExpr(
            "consent_id",
            "trialno",
            "coalesce(n_candidates, 0) AS n_candidates",
            "patno",
            "proposed_trialno",
        )
    )


def find_repairable_trialnos(consent: DataFrame, links: DataFrame) -> DataFrame:
    """Return the forms whose trial number matches a link only after its format is repaired.

    ``already_claimed`` indicates whether another form in the trial has the repaired number.
    """
    repaired = drop_members(consent, links, TRIAL_NUMBER_KEY).select(
        "consent_id",
        "trial",
        F.col("trialno").alias("as_written"),
        repair_trialno("trialno").alias("trialno"),
        is_eligible().alias("eligible"),
    )
    link_keys = flag_membership(
        distinct_keys(links, TRIAL_NUMBER_KEY),
        consent,
        TRIAL_NUMBER_KEY,
        "already_claimed",
    )
    linked = repaired.join(hide_partitioning(link_keys), TRIAL_NUMBER_KEY)
    return linked.select(*repaired.columns, "already_claimed")


def find_suspect_links(
    consent: DataFrame, links: DataFrame, randomisations: DataFrame
) -> DataFrame:
    """Return the eligible forms linked to a patno with different initials or date of birth.

    A field matches if any of the patno's randomisation forms has the same value; the flag is null
    if it cannot be compared. If neither matches, the release probably includes someone who never
    consented.
    """
    match_fields = {"initials": letters_only("form_initials"), "dob": F.col("form_dob")}
    participants = randomisations.withColumn("initials", letters_only("initf03"))
    non_null_counts = aggregate_by_key(
        participants,
        PARTICIPANT_KEY,
        *(F.count(name).alias(f"n_{name}") for name in match_fields),
    )
    linked_forms = (
        filter_eligible_forms(consent)
        .withColumns(match_fields)
        .join(distinct_keys(links, [*PARTICIPANT_KEY, "trialno"]), TRIAL_NUMBER_KEY)
        .join(non_null_counts, PARTICIPANT_KEY)
    )
    for name in match_fields:
        linked_forms = flag_membership(
            linked_forms, participants, [*PARTICIPANT_KEY, name], f"same_{name}"
        )
    match_exprs = (
        f"IF({name} IS NOT NULL AND n_{name} > 0, same_{name}, NULL) AS same_{name}"
        for name in match_fields
    )
    return linked_forms.selectExpr(
        "consent_id", *TRIAL_NUMBER_KEY, "patno", *match_exprs
    ).filter("NOT (same_initials AND same_dob)")
