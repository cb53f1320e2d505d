"""Consent version history, and consistency checks across forms and against clinical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.consent import CONSENT_FLAGS, consent_state, is_eligible
from cohortgate.operators.cohort import PARTICIPANT_KEY, TRIAL_NUMBER_KEY
from cohortgate.operators.joins import (
    flag_membership,
    distinct_keys,
    get_latest_per_key,
    aggregate_by_key,
)
from cohortgate.operators.ordering import in_ranges, with_lag, with_running_total
from cohortgate.operators.tablesets import union_by_name
from cohortgate.workspace import materialize

# An update overwrites EDITED_FIELDS; FORM_FIELDS come only from the paper form.
EDITED_FIELDS = ("trial", "patientid", "trialno", *CONSENT_FLAGS)
FORM_FIELDS = ("form_initials", "form_dob")
EDIT_ORDER = ("changed_at", "update_id")


def manifest_to_versions(manifest: DataFrame) -> DataFrame:
    """Convert manifest rows to versions with a null ``changed_at``, which sorts before updates."""
    return manifest.selectExpr(
        "consent_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS update_id",
        "false AS deleted",
        *EDITED_FIELDS,
        *FORM_FIELDS,
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert logged updates to versions with the same schema as :func:`manifest_to_versions`."""
    return updates.selectExpr(
        "consent_id",
        *EDIT_ORDER,
        "deleted",
        *EDITED_FIELDS,
        "CAST(NULL AS string) AS form_initials",
        "CAST(NULL AS date) AS form_dob",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each form's latest version, keeping tombstones so older updates cannot restore it."""
    form_field_aggs = {name: F.max(name) for name in FORM_FIELDS}
    return get_latest_per_key(versions, "consent_id", EDIT_ORDER, **form_field_aggs)


def build_current_consent(latest: DataFrame) -> DataFrame:
    """Build the consent table from the latest non-deleted versions, with ``last_update_id``."""
    return latest.filter("NOT deleted").selectExpr(
        "consent_id", *EDITED_FIELDS, *FORM_FIELDS, "update_id AS last_update_id"
    )


def current_consent(manifest: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply logged inserts, updates and deletes to the manifest, regardless of arrival order."""
    return build_current_consent(
        latest_versions(
            manifest_to_versions(manifest).union(updates_to_versions(updates))
        )
    )


def _get_status_changes(
    manifest: DataFrame, updates: DataFrame, status: Column
) -> DataFrame:
    """Return one row per change in a form's ``status`` expression, with the ``previous`` value."""
    versions = manifest_to_versions(manifest).union(updates_to_versions(updates))
    latest_per_timestamp = get_latest_per_key(
        versions.select("consent_id", *EDIT_ORDER, status.alias("status")),
        ["consent_id", "changed_at"],
        "update_id",
    )
    range_partitioned = in_ranges(
        latest_per_timestamp.drop("update_id"), ["consent_id", "changed_at"]
    )
    with_previous = with_lag(
        range_partitioned, ["consent_id"], "changed_at", "status", "previous"
    )
    return with_previous.filter("status IS DISTINCT FROM previous")


def build_consent_periods(manifest: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the numbered periods during which each form was eligible, not eligible or deleted."""
    changes = _get_status_changes(manifest, updates, consent_state())
    numbered = with_running_total(changes, ["consent_id"], "changed_at", F.lit(1), "n")
    period_boundaries = """inline(array(
        struct(int(n) AS period_no, status AS state, changed_at AS valid_from, NULL AS valid_to),
        struct(int(n - 1) AS period_no, NULL AS state, NULL AS valid_from, changed_at AS valid_to)
    ))"""
    return (
        numbered.selectExpr("consent_id", period_boundaries)
        .filter("period_no > 0")
        .groupBy("consent_id", "period_no")
        .agg(*(F.max(name).alias(name) for name in ("state", "valid_from", "valid_to")))
    )


def _get_eligibility_deltas(
    manifest: DataFrame, updates: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the changes in each participant's eligible form count at each ``moment``."""
    changes = _get_status_changes(
        manifest, updates, F.when(is_eligible(), F.struct(*TRIAL_NUMBER_KEY))
    )
    deltas = changes.selectExpr(
        "changed_at AS moment", "stack(2, status, 1, previous, -1) AS (number, step)"
    )
    return (
        deltas.filter("number IS NOT NULL")
        .groupBy("number.trial", "number.trialno", "moment")
        .agg(F.sum("step").alias("step"))
        .join(distinct_keys(links, [*PARTICIPANT_KEY, "trialno"]), TRIAL_NUMBER_KEY)
        .drop("trialno")
    )


def count_consented_entries(
    forms: DataFrame, manifest: DataFrame, updates: DataFrame, links: DataFrame
) -> DataFrame:
    """Count, per participant, the form rows entered while an eligible consent form was in effect.

    Entries and consent changes are unioned into one timeline, where a running total tracks the
    number of eligible forms. The cost stays linear even for a participant with many of both.
    """
    deltas = materialize(_get_eligibility_deltas(manifest, updates, links))
    change_bounds = aggregate_by_key(
        deltas.filter("moment IS NOT NULL"),
        PARTICIPANT_KEY,
        F.min("moment").alias("first_change"),
        F.max("moment").alias("last_change"),
    )
    keyed_forms = forms.filter("patno IS NOT NULL")
    # Eligibility is constant before the first change and after the last, so collapse those entries.
    entries = keyed_forms.join(change_bounds, PARTICIPANT_KEY, "left").selectExpr(
        *PARTICIPANT_KEY,
        "CASE WHEN entered_at >= first_change THEN least(entered_at, last_change) END AS moment",
        "0L AS step",
        "entered_at",
    )
    timeline = (
        union_by_name([entries, deltas])
        .groupBy(*PARTICIPANT_KEY, "moment")
        .agg(
            F.sum("step").alias("step"),
            F.count("entered_at").alias("n_rows"),
            F.min("entered_at").alias("entered_at"),
        )
    )
    range_partitioned = in_ranges(timeline, [*PARTICIPANT_KEY, "moment"])
    return (
        with_running_total(
            range_partitioned, PARTICIPANT_KEY, "moment", F.col("step"), "n_forms"
        )
        .filter("n_rows > 0")
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(IF(n_forms > 0, n_rows, 0)) AS n_covered"),
            F.expr("min(IF(n_forms > 0, NULL, entered_at)) AS first_uncovered_at"),
        )
    )


def find_consent_conflicts(consent: DataFrame) -> DataFrame:
    """Find trial numbers and patient ids that have both eligible and ineligible forms."""
    return (
        consent.withColumn("eligible", is_eligible())
        .unpivot(
            ["trial", "consent_id", "eligible"],
            ["trialno", "patientid"],
            "key_name",
            "key_value",
        )
        .filter("trial IS NOT NULL AND key_value IS NOT NULL")
        .groupBy("trial", "key_name", "key_value")
        .agg(
            F.expr("count_if(eligible) AS n_eligible"),
            F.expr("count_if(NOT eligible) AS n_other"),
            F.expr("min(consent_id) FILTER (WHERE NOT eligible) AS first_other_id"),
        )
        .filter("n_eligible > 0 AND n_other > 0")
    )


def find_deceased_flag_mismatches(
    consent: DataFrame, links: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Find linked forms whose deceased flag disagrees with the death forms.

    ``decides_release`` marks the forms whose eligibility depends on that flag alone.
    """
    flagged_links = flag_membership(
        links.filter("patno IS NOT NULL"), deaths, PARTICIPANT_KEY, "died"
    )
    death_flags = aggregate_by_key(
        flagged_links, TRIAL_NUMBER_KEY, F.max("died").alias("died")
    )
    return (
        consent.join(death_flags, TRIAL_NUMBER_KEY)
        .filter("died <> (patient_deceased IS TRUE)")
        .selectExpr(
            "consent_id",
            "trialno",
            "IF(died, 'flag_not_set', 'no_death_form') AS finding",
            "valid_consent IS NOT TRUE AND outstanding_consent_query IS FALSE AS decides_release",
        )
    )
