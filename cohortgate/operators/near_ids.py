"""Fuzzy matching of identifiers within edit distance 1, using a symmetric-delete equi-join.

Two ids are one substitution apart if they are equal after deleting the same position from both,
and one insertion apart if a deletion from one gives the other. Joining on these deletion variants
finds every such pair and yields no candidates more than two edits apart, so the cost scales with
the output size rather than quadratically with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName, as_column
from cohortgate.functions.text import ascii_upper
from cohortgate.operators.joins import drop_members, distinct_keys, measured


def normalise_id(value: ColumnOrName) -> Column:
    """Trim an id and convert it to upper case."""
    return ascii_upper(F.trim(as_column(value)))


def _hash_deletion_variants(ids: DataFrame, column: str) -> DataFrame:
    """Hash every single-character deletion of each normalised id, and the whole id as well."""
    return (
        distinct_keys(ids, column)
        .withColumn("text", normalise_id(column))
        .selectExpr("*", "explode(sequence(0, length(text))) AS before")
        .selectExpr(
            column,
            "xxhash64(left(text, before) || substr(text, before + 2)) AS deletion",
        )
    )


def fuzzy_match_ids(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str
) -> DataFrame:
    """Return the distinct pairs of ids within edit distance 1, with their ``distance``.

    Case and surrounding spaces are ignored. The two columns must have different names, and
    ``left`` should be the side with fewer ids.
    """
    return (
        measured(_hash_deletion_variants(left, left_id))
        .join(_hash_deletion_variants(right, right_id), "deletion")
        .select(left_id, right_id)
        .distinct()
        .withColumn(
            "distance", F.levenshtein(normalise_id(left_id), normalise_id(right_id), 1)
        )
        # levenshtein returns -1 when the distance exceeds the threshold.
        .filter("distance >= 0")
    )


def fuzzy_match_consent_ids(sequencing: DataFrame, consent: DataFrame) -> DataFrame:
    """Match sequenced patient ids that have no consent form to consent ids within one edit."""
    unmatched_ids = drop_members(sequencing.select("patientid"), consent, "patientid")
    return fuzzy_match_ids(
        unmatched_ids.toDF("sequenced_id"),
        "sequenced_id",
        consent.selectExpr("patientid AS consent_patientid"),
        "consent_patientid",
    )
