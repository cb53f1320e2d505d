"""Backfill missing consent form identifiers from the biobank's identifier pairs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.operators.joins import distinct_keys, aggregate_by_key

_ID_PAIR_COLUMNS = ["patientid", "trialno"]
_KNOWN_ID_COLUMNS = ["_is_id", "_value"]


def _find_one_to_one_matches(id_pairs: DataFrame) -> DataFrame:
    """Return each identifier with its ``_partner``, which is null unless they map one-to-one."""
    directed_pairs = id_pairs.selectExpr(
        "stack(2, true, patientid, trialno, false, trialno, patientid) AS (_is_id, _value, other)"
    )
    forward = aggregate_by_key(
        directed_pairs,
        _KNOWN_ID_COLUMNS,
        F.expr("IF(count(*) = 1, min(other), NULL) AS other"),
    )
    reverse = forward.selectExpr(
        "NOT _is_id AS _is_id", "_value AS other", "other AS returned"
    )
    return forward.join(reverse, ["_is_id", "other"], "left").selectExpr(
        *_KNOWN_ID_COLUMNS, "IF(returned IS NULL, NULL, other) AS _partner"
    )


def fill_missing_identifiers(
    consent: DataFrame, biobank: DataFrame, placeholders: Collection[str] = ()
) -> DataFrame:
    """Fill in each form's missing patient id or trial number, and add an ``outcome`` column.

    Only one-to-one pairs are used, and existing identifiers are never overwritten. Pairs whose
    trial number is in ``placeholders`` are ignored.
    """
    id_pairs = distinct_keys(
        biobank.filter(~F.col("trialno").isin(list(placeholders))), _ID_PAIR_COLUMNS
    )
    keyed_forms = consent.selectExpr(
        "*", "patientid IS NOT NULL AS _is_id", "coalesce(patientid, trialno) AS _value"
    )
    outcome = """CASE WHEN patientid IS NOT NULL AND trialno IS NOT NULL THEN 'complete'
        WHEN _value IS NULL THEN 'no_identifier' WHEN _paired IS NULL THEN 'no_pairing'
        WHEN _partner IS NULL THEN 'ambiguous'
        WHEN patientid IS NULL THEN 'patientid_filled' ELSE 'trialno_filled' END"""
    return (
        keyed_forms.join(
            _find_one_to_one_matches(id_pairs).withColumn("_paired", F.lit(True)),
            _KNOWN_ID_COLUMNS,
            "left",
        )
        .withColumns(
            {
                "outcome": F.expr(outcome),
                **{key: F.coalesce(key, "_partner") for key in _ID_PAIR_COLUMNS},
            }
        )
        .select(*consent.columns, "outcome")
    )


def filled_identifiers(completed_forms: DataFrame, biobank: DataFrame) -> DataFrame:
    """Return one row per filled identifier and ``origin``, a workbook that contains the pair."""
    filled = completed_forms.filter(F.col("outcome").endswith("_filled"))
    return filled.join(
        distinct_keys(biobank, [*_ID_PAIR_COLUMNS, "origin"]), _ID_PAIR_COLUMNS
    ).select("consent_id", "outcome", *_ID_PAIR_COLUMNS, "origin")
