"""Configuration for the programme's six studies. Replace this module for another programme."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from cohortgate.operators.cohort import (
    filter_trial,
    map_labels_to_studies,
    resolve_cohort,
)
from cohortgate.operators.exposure import FieldPolicy
from cohortgate.operators.projection import (
    null_field,
    date_only_field,
    mid_month_field,
    year_only,
)
from cohortgate.operators.tablesets import TableSet
from cohortgate.operators.visits import MEASURES
from cohortgate.plans.feed import FeedCodes, FeedConsent
from cohortgate.plans.studies import (
    CONSENT,
    LINKS,
    CompositeTrialNumbers,
    Extract,
    GenomesOnlyStudy,
    LinkedStudy,
    PackedTrialNumbers,
    RosterStudy,
)
from cohortgate.sources.case_reports import FREE_TEXT_FIELDS

# Denylists and extract queries maintained by data managers.
POLICY_FOLDER = f"file:{Path(__file__).resolve().with_name('policy').as_posix()}"

VISIT_FIELDS = (
    "visit_id",
    "trial",
    "patno",
    "timepoint",
    date_only_field("entered_on", "entered_at"),
    mid_month_field("assessdate", "assessdaten"),
    mid_month_field("fbcdate", "fbcdaten"),
    *MEASURES,
    "iwcll",
    null_field("comments"),
)
RANDOMISATION_FIELDS = (
    "trial",
    "patno",
    year_only("yobf03", "dob"),
    "sexf03",
    "racef03",
    "trialnof03",
)
DEATH_FIELDS = (
    "trial",
    "patno",
    mid_month_field("deaddate", "deaddaten"),
    "deadcaus",
    null_field("deadcausoth"),
    "deadcausdetail",
    "deaddisstat",
    "othtxdeath",
    "seccand",
)
EXTRACTS = {
    "deaths": Extract("deaths", DEATH_FIELDS),
    "randomisations": Extract("randomisations", RANDOMISATION_FIELDS),
    "visits": Extract("visits", VISIT_FIELDS),
    "trial_links": Extract("trial_links", ("trialno", "patno")),
}
LINKED_FORMS = ("randomisations", "visits", "deaths")

# Fields that SQL extracts must not expose: initials, health numbers, staff names, free text and raw
# file contents. Birth dates may only be released as a year.
IDENTIFYING_FIELDS = FieldPolicy(
    denied=(
        *("initf03", "patinitials", "form_initials", "nhsnof03", "nhsno"),
        *("compby", "regconsultant", "invname"),
        *("comments", "deadcausoth", "mhother", "ct_node_spec", *FREE_TEXT_FIELDS),
        *("body", "workbook"),
    ),
    year_only=("dob", "regdob", "form_dob"),
)

ALDER = LinkedStudy(name="Alder", extracts=EXTRACTS, identifying=IDENTIFYING_FIELDS)
BIRCH = replace(ALDER, name="Birch", excluded=("deaths",))
FERN = replace(
    ALDER, name="Fern", shared_labels=("Fern/Cedar",), genomes_by_patient=True
)

ROSTER_FORMS = ("registrations", "baselines")
BIRTH_YEAR_COLUMNS = {"regdob": "regyob"}
_IDENTIFYING_COLUMNS = ("PatInitials", "NHSNo", "REGConsultant", "CompBy", "INVName")

ROWAN = RosterStudy(
    name="Rowan",
    key="personid",
    forms=ROSTER_FORMS,
    numbers=CompositeTrialNumbers(site="hospitalsite", number="patientno"),
    denylist=_IDENTIFYING_COLUMNS,
    birth_years=BIRTH_YEAR_COLUMNS,
)
POPLAR = RosterStudy(
    name="Poplar",
    key="personid",
    forms=ROSTER_FORMS,
    numbers=PackedTrialNumbers(
        {"registrations": "regtrialno", "baselines": "patientno"}
    ),
    denylist=_IDENTIFYING_COLUMNS,
    birth_years=BIRTH_YEAR_COLUMNS,
    free_text=("comments", "mhother", "ct_node_spec"),
)
CEDAR = RosterStudy(
    name="Cedar",
    key="patno",
    denylist=("PatInitials", "NHSNo", "CompBy"),
    keyless=("drug_lots",),
)
CEDAR_INTERIM = GenomesOnlyStudy(name="Cedar")

LINKED_STUDIES = (ALDER, BIRCH, FERN)
STUDIES = (*LINKED_STUDIES, ROWAN, POPLAR, CEDAR)

# Suffix that the biobank appends to the patient ids of one study.
BIOBANK_ANNOTATION = " (Poplar)"
# Placeholder values that the biobank enters for an unknown trial number.
PLACEHOLDER_NUMBERS = ("000-0000",)

# The fixed codes that the interpretation service expects for this programme.
FEED_CODES = FeedCodes(
    center="RTH",
    programme_phase="CLL",
    germline={"source": "SALIVA", "preparationMethod": "ORAGENE", "product": "DNA"},
    tumour={
        "diseaseType": "HAEMONC",
        "diseaseSubType": "CHRONIC_LYMPHOCYTIC_LEUKAEMIA",
        "tumourType": "PRIMARY",
        "source": "BLOOD",
        "preparationMethod": "EDTA",
        "tissueSource": "NA",
    },
)
FEED_CONSENT = FeedConsent(
    primary_finding=True, programme=True, carrier_status=True, secondary_finding=True
)


def resolve_study_labels(consent_df: DataFrame) -> DataFrame:
    """Replace each shared label in consent rows or edits with the name of the study it maps to."""
    study_by_label = {
        label: study.name for study in STUDIES for label in study.shared_labels
    }
    return map_labels_to_studies(consent_df, study_by_label)


def build_linked_cohort(
    data: TableSet, consent_df: DataFrame | None = None
) -> DataFrame:
    """Return the link rows of all releasable participants, using the stored consent by default."""
    return resolve_cohort(
        resolve_study_labels(data[CONSENT] if consent_df is None else consent_df),
        data[LINKS],
    )


def get_linked_consent(data: TableSet) -> DataFrame:
    """Return the consent forms of the studies that have randomisation, visit and death forms."""
    return filter_trial(
        resolve_study_labels(data[CONSENT]), [study.name for study in LINKED_STUDIES]
    )
