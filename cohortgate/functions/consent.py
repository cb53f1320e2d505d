"""Eligibility rules that decide whether a consent form allows release."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONSENT_FLAGS = (
    "valid_consent",
    "outstanding_consent_query",
    "patient_deceased",
    "partial_consent",
)

_CONSENTED = "(valid_consent OR patient_deceased)"
_EXPORT_DECISION = f"{_CONSENTED} AND NOT outstanding_consent_query"


def has_consented() -> Column:
    """Return true if consent is valid or the participant is deceased, which counts as consent."""
    return F.expr(_CONSENTED)


def export_decision() -> Column:
    """Return true if the participant has consented and no consent query is outstanding.

    The result is null when it depends on a null flag.
    """
    return F.expr(_EXPORT_DECISION)


def is_eligible() -> Column:
    """Return :func:`export_decision` with null treated as false."""
    return F.expr(f"({_EXPORT_DECISION}) IS TRUE")


def consent_state() -> Column:
    """Classify one version of a form as ``deleted``, ``eligible`` or ``not_eligible``."""
    return F.expr(
        f"CASE WHEN deleted THEN 'deleted' WHEN {_EXPORT_DECISION} THEN 'eligible' "
        "ELSE 'not_eligible' END"
    )
