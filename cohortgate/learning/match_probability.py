"""Unsupervised match probabilities for record pairs with conflicting identifiers.

This is the mixture model of Fellegi and Sunter ("A theory for record linkage", 1969), fitted by
expectation maximisation. Spark builds the candidate pairs and counts them by agreement pattern.
The fit needs only those counts, and there are a few dozen patterns regardless of the data size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from itertools import product
from math import isclose, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.text import letters_only
from cohortgate.operators.joins import flag_membership, distinct_keys, aggregate_by_key
from cohortgate.operators.near_ids import fuzzy_match_ids
from cohortgate.operators.tablesets import (
    TableSet,
    union_by_name,
    union_with_table_name,
)
from cohortgate.workspace import materialize

# Comparison columns, with the initial m-probability (rate among true matches) of each outcome. The
# initial values only determine which of the two classes is the match. Null means not comparable.
COMPARISONS = {
    "patientid_agreement": {"same": 0.9, "one_slip": 0.08, "different": 0.02},
    "trialno_agreement": {
        "same": 0.85,
        "one_of_few": 0.04,
        "one_of_many": 0.01,
        "different": 0.1,
    },
    "initials_agreement": {"same": 0.9, "different": 0.1},
    "rival_form": {"no": 0.95, "yes": 0.05},
}

AgreementPattern = tuple[str | None, ...]
OutcomeRates = dict[str, dict[str, float]]

_NON_MATCH_PATTERN = ("different", "different", None, None)
_RECORD_KEY = ["source", "other_patientid"]
# A trial number shared by more ids than this within a source gets the weakest agreement level.
_FEW_IDS_THRESHOLD = 3
_MAX_STEPS = 500
_TOLERANCE = 1e-9
_SMOOTHING = 0.5


def _candidates(
    forms_df: DataFrame, trialno_links_df: DataFrame, source_ids_df: DataFrame
) -> DataFrame:
    """Return candidate pairs of form and source patient id, with ``distance`` set if at most 1."""
    exact_df = source_ids_df.filter("has_form").selectExpr(
        *_RECORD_KEY, "other_patientid AS patientid", "0 AS distance"
    )
    unmatched_df = source_ids_df.filter("NOT has_form").select(*_RECORD_KEY)
    fuzzy_df = fuzzy_match_ids(unmatched_df, "other_patientid", forms_df, "patientid")
    fuzzy_df = fuzzy_df.join(unmatched_df, "other_patientid")
    return (
        union_by_name(
            [
                forms_df.join(union_by_name([exact_df, fuzzy_df]), "patientid"),
                forms_df.join(trialno_links_df, "trialno"),
            ]
        )
        .groupBy(*forms_df.columns, *_RECORD_KEY)
        .agg(F.min("distance").alias("distance"))
    )


def compare_records(
    consent_df: DataFrame, sources: TableSet, placeholders: Collection[str] = ()
) -> DataFrame:
    """Compute the agreement pattern of each consent form and its candidate ids in other sources.

    Candidates are the form's own id, ids without a form that are within one typo of it, and every
    id with the same trial number. Trial number agreement is graded by how many ids share the
    number, and ``placeholders`` are treated as null. ``rival_form`` indicates whether the candidate
    exactly matches the id of another form rather than this one.
    """
    forms_df = consent_df.select("consent_id", "patientid", "trialno", "form_initials")
    # The empty DataFrame supplies the trialno column if no source has one.
    records_df = union_by_name(
        [union_with_table_name(sources, "source"), forms_df.select("trialno").limit(0)]
    ).selectExpr("source", "patientid AS other_patientid", "trialno")
    records_df = records_df.withColumn(
        "trialno", F.when(~F.col("trialno").isin(list(placeholders)), F.col("trialno"))
    )
    trialno_links_df = materialize(distinct_keys(records_df, records_df.columns))
    id_counts_df = aggregate_by_key(
        trialno_links_df, ["source", "trialno"], F.count("*").alias("n_ids")
    )
    source_ids_df = aggregate_by_key(
        records_df, _RECORD_KEY, F.expr("count(trialno) > 0 AS numbered")
    )
    form_ids_df = forms_df.selectExpr("patientid AS other_patientid")
    source_ids_df = materialize(
        flag_membership(source_ids_df, form_ids_df, "other_patientid", "has_form")
    )
    pairs_df = _candidates(forms_df, trialno_links_df, source_ids_df).join(
        source_ids_df, _RECORD_KEY
    )
    pairs_df = pairs_df.join(
        trialno_links_df.join(id_counts_df, ["source", "trialno"]),
        trialno_links_df.columns,
        "left",
    )
    initials = F.left(letters_only("other_patientid"), F.lit(2))
    return pairs_df.withColumn(
        "same_initials", letters_only("form_initials") == initials
    ).selectExpr(
        "consent_id",
        "patientid",
        "trialno",
        *_RECORD_KEY,
        """CASE WHEN distance = 0 THEN 'same' WHEN distance = 1 THEN 'one_slip'
            WHEN patientid IS NOT NULL THEN 'different' END AS patientid_agreement""",
        f"""CASE WHEN n_ids = 1 THEN 'same' WHEN n_ids <= {_FEW_IDS_THRESHOLD} THEN 'one_of_few'
            WHEN n_ids > 0 THEN 'one_of_many' WHEN numbered AND trialno IS NOT NULL
            THEN 'different' END AS trialno_agreement""",
        """CASE same_initials WHEN true THEN 'same' WHEN false THEN 'different' END
            AS initials_agreement""",
        "IF(has_form AND patientid IS DISTINCT FROM other_patientid, 'yes', 'no') AS rival_form",
    )


def _compute_likelihood(rates: OutcomeRates, pattern: AgreementPattern) -> float:
    return prod(
        rates[name][outcome]
        for name, outcome in zip(COMPARISONS, pattern)
        if outcome is not None
    )


def _estimate_rates(weights: Mapping[AgreementPattern, float]) -> OutcomeRates:
    rates = {}
    for i, (name, outcomes) in enumerate(COMPARISONS.items()):
        counts = Counter(dict.fromkeys(outcomes, _SMOOTHING))
        for pattern, weight in weights.items():
            if pattern[i] is not None:
                counts[pattern[i]] += weight
        rates[name] = {
            outcome: weight / counts.total() for outcome, weight in counts.items()
        }
    return rates


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter model parameters.

    ``share`` is the prior match probability. ``in_matches`` and ``in_others`` are the outcome rates
    among matches and non-matches (the m- and u-probabilities).
    """

    share: float
    in_matches: OutcomeRates
    in_others: OutcomeRates
    converged: bool = False

    def probability(self, pattern: AgreementPattern) -> float:
        joint_match_prob = self.share * _compute_likelihood(self.in_matches, pattern)
        return joint_match_prob / (
            joint_match_prob
            + (1 - self.share) * _compute_likelihood(self.in_others, pattern)
        )

    def predict(self) -> Column:
        """Return the match probability column for the output of :func:`compare_records`."""
        patterns = product(*((*outcomes, None) for outcomes in COMPARISONS.values()))
        map_entries = ", ".join(
            f"'{'/'.join(outcome or '' for outcome in pattern)}', {self.probability(pattern):.6f}D"
            for pattern in patterns
        )
        return F.expr(
            f"map({map_entries})[array_join(array({', '.join(COMPARISONS)}), '/', '')]"
        )


def count_possible_pairs(consent_df: DataFrame, sources: TableSet) -> int:
    """Return the number of forms times the number of distinct (source, patient id) records."""
    records_df = distinct_keys(
        union_with_table_name(sources, "source"), ["source", "patientid"]
    )
    return consent_df.count() * records_df.count()


def fit_match_model(comparisons_df: DataFrame, n_possible_pairs: int) -> MatchModel:
    """Fit the model to the output of :func:`compare_records`. Check ``converged`` on the result."""
    rows = sorted(comparisons_df.groupBy(*COMPARISONS).count().collect(), key=str)
    counts = {tuple(row[:-1]): row[-1] for row in rows}
    # Blocking keeps only pairs that agree on some identifier. Add the excluded pairs back as
    # non-matches, or the fit would conclude that unrelated records usually share an identifier.
    n_candidates = sum(counts.values())
    counts[_NON_MATCH_PATTERN] = n_possible_pairs - n_candidates
    model = MatchModel(
        (n_candidates + 1) / (n_possible_pairs + 2),
        COMPARISONS,
        _estimate_rates(counts),
    )
    for _ in range(_MAX_STEPS):
        matches = {
            pattern: n * model.probability(pattern) for pattern, n in counts.items()
        }
        non_matches = {pattern: n - matches[pattern] for pattern, n in counts.items()}
        match_prior = (sum(matches.values()) + 1) / (sum(counts.values()) + 2)
        previous_model, model = model, MatchModel(
            match_prior, _estimate_rates(matches), _estimate_rates(non_matches)
        )
        if isclose(match_prior, previous_model.share, rel_tol=_TOLERANCE):
            return replace(model, converged=True)
    return model
