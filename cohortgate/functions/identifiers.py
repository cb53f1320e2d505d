"""Parsing and normalisation of trial numbers, patient ids, sample ids and plate wells."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName, as_column

# A trial number combines a site number and a patient number. In the packed integer form, the last
# four digits are the patient number.
TRIALNO_FORMAT = "%03d-%04d"
PATIENTS_PER_SITE = 10_000

# A sample id is the patient id plus the germline suffix or one of the tumour suffixes.
GERMLINE_MARKER = "_GL"
SAMPLE_SUFFIXES = ("_GL", "_T1", "_T2", "_CLL", "_T1_REPEAT1")

# Delivery versions aligned to genome build 37. All others use build 38.
BUILD_37_VERSIONS = ("V1", "V2", "V3")


def compose_trialno(site: ColumnOrName, number: ColumnOrName) -> Column:
    """Format site 11 and patient 675 as ``011-0675``.

    Longer values are not truncated. Returns null if either part is null.
    """
    site, number = as_column(site), as_column(number)
    is_complete = site.isNotNull() & number.isNotNull()
    return F.when(is_complete, F.format_string(TRIALNO_FORMAT, site, number))


def unpack_trialno(value: ColumnOrName) -> Column:
    """Convert 110675 to ``011-0675``. Returns null if the number is too short to include a site."""
    packed = as_column(value)
    site = F.call_function("div", packed, F.lit(PATIENTS_PER_SITE))
    trialno = F.format_string(TRIALNO_FORMAT, site, packed % PATIENTS_PER_SITE)
    return F.when(packed >= PATIENTS_PER_SITE, trialno)


def normalize_trialno(value: ColumnOrName) -> Column:
    """Convert ``011/0675`` to ``011-0675``."""
    return F.replace(as_column(value), F.lit("/"), F.lit("-"))


def repair_trialno(value: ColumnOrName) -> Column:
    """Zero-pad and hyphenate two numbers, e.g. ``11/675`` to ``011-0675``; otherwise return null."""
    pattern = r"^ *([0-9]{1,9})[^0-9A-Za-z]+([0-9]{1,9}) *\z"
    site, number = (
        F.regexp_extract(as_column(value), pattern, group) for group in (1, 2)
    )
    return compose_trialno(site.try_cast("int"), number.try_cast("int"))


def trialno_suffix(value: ColumnOrName) -> Column:
    """Extract the number after the last hyphen. Returns null unless it is 1 to 18 digits."""
    return F.regexp_extract(as_column(value), r"-([0-9]{1,18})\z", 1).try_cast("bigint")


def digits_to_key(value: ColumnOrName) -> Column:
    """Cast a string key to bigint. Returns null for anything but digits, such as ``tbc``."""
    text = as_column(value)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def strip_annotation(value: ColumnOrName, annotation: str) -> Column:
    """Remove every occurrence of a literal annotation that was typed into an identifier."""
    return F.replace(as_column(value), F.lit(annotation), F.lit(""))


def patient_from_sample(
    value: ColumnOrName, suffixes: Sequence[str] = SAMPLE_SUFFIXES
) -> Column:
    """Strip one known suffix from a sample id to get the patient id. Other ids are unchanged."""
    suffix_pattern = "|".join(re.escape(suffix) for suffix in suffixes)
    return F.regexp_replace(as_column(value), rf"(?:{suffix_pattern})\z", "")


def is_germline(sample_id: ColumnOrName = "sample_id") -> Column:
    """Check whether the id contains the germline marker. All others, including null, are tumour."""
    return as_column(sample_id).contains(GERMLINE_MARKER).eqNullSafe(True)


def repair_platekey(value: ColumnOrName) -> Column:
    """Convert ``LP0000001_DNA_A1`` to ``LP0000001-DNA_A01``. Valid plate keys are unchanged."""
    hyphenated = F.replace(as_column(value), F.lit("_DNA"), F.lit("-DNA"))
    return F.regexp_replace(hyphenated, r"(?<=_[A-H])([0-9])\z", "0$1")


def genome_build(version: ColumnOrName = "delivery_version") -> Column:
    """Map a delivery version to ``b37`` or ``b38``. Null input returns null."""
    version = as_column(version)
    return F.when(version.isin(*BUILD_37_VERSIONS), "b37").when(
        version.isNotNull(), "b38"
    )
