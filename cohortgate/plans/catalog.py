"""Per-form release specifications for the linked studies: 27, 22 and 4 tables, including genomes.

Each extract has its own field list. Most use the default de-identification rules, with per-study
overrides as required by that study's agreement.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from cohortgate.functions.dates import month_to_date, to_date_only
from cohortgate.operators.projection import Field, null_field, constant_field
from cohortgate.plans.programme import ALDER, BIRCH, EXTRACTS, FERN
from cohortgate.plans.studies import Extract
from cohortgate.sources.case_reports import CASE_REPORTS, STAFF_NAME_FIELD

_TABLE_BY_FORM = {
    form: table for table, forms in CASE_REPORTS.items() for form in forms
}


def _passthrough_field(form: str, name: str) -> Field:
    return Field(name, lambda _: F.col(form)[name])


def _deidentified_field(form: str, name: str, data_type: str) -> Field:
    """Null out free text, convert months to mid-month dates and truncate timestamps to dates."""
    if name.endswith("oth"):
        return null_field(name)
    if name.endswith("daten"):
        return Field(name.removesuffix("n"), lambda _: month_to_date(F.col(form)[name]))
    if data_type == "timestamp_ntz":
        return Field(name, lambda _: to_date_only(F.col(form)[name]))
    return _passthrough_field(form, name)


def _build_form_extract(form: str, unchanged: bool = False) -> Extract:
    """Build a form's extract, de-identified and without the staff name unless ``unchanged``."""
    fields = (
        (
            _passthrough_field(form, name)
            if unchanged
            else _deidentified_field(form, name, data_type)
        )
        for name, data_type in CASE_REPORTS[_TABLE_BY_FORM[form]][form].items()
        if unchanged or name != STAFF_NAME_FIELD
    )
    return Extract(_TABLE_BY_FORM[form], ["patno", *fields], rows=f"{form} IS NOT NULL")


_DEFAULT_EXTRACTS = {
    "trial_links": Extract(
        "trial_links", ["trialno", "patno", constant_field("v5_addition", True)]
    ),
    "randomisations": EXTRACTS["randomisations"].without("trial"),
    "deaths": EXTRACTS["deaths"].without("trial"),
    **{form: _build_form_extract(form) for form in _TABLE_BY_FORM},
}
_BIRCH_EXCLUDED_FORMS = ("othtx12m", "othtx18m", "othtx24m", "othtxdet", "seccanafu")

_ALDER_EXTRACTS = {
    **_DEFAULT_EXTRACTS,
    "seccandeath": _DEFAULT_EXTRACTS["seccandeath"].without("secctypeoth"),
}
_BIRCH_EXTRACTS = {
    **{
        name: extract
        for name, extract in _DEFAULT_EXTRACTS.items()
        if name not in _BIRCH_EXCLUDED_FORMS
    },
    "medhist": _DEFAULT_EXTRACTS["medhist"].blanking("lymassessdate"),
}
# Fern's trial unit removes free text and staff names from its two forms before it sends them.
_FERN_EXTRACTS = {
    "randomisations": _DEFAULT_EXTRACTS["randomisations"].without(
        "racef03", "trialnof03"
    ),
    **{
        form: _build_form_extract(form, unchanged=True)
        for form in ("medhist", "onmedcon")
    },
}

CATALOG = {
    study.name: replace(study, extracts=extracts, excluded=())
    for study, extracts in (
        (ALDER, _ALDER_EXTRACTS),
        (BIRCH, _BIRCH_EXTRACTS),
        (FERN, _FERN_EXTRACTS),
    )
}
# This variant withholds and reports participants with ambiguous keys, without blocking the others.
DEDUPLICATED_CATALOG = {
    name: replace(study, settle_forms=True, settle_links=True)
    for name, study in CATALOG.items()
}
