"""Streaming jobs that process consent edits, including late, duplicate and out-of-order ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortgate.functions.consent import consent_state, is_eligible
from cohortgate.operators.cohort import PARTICIPANT_KEY, TRIAL_NUMBER_KEY
from cohortgate.operators.consent import EDIT_ORDER, manifest_to_versions
from cohortgate.operators.joins import distinct_keys, get_latest_per_key
from cohortgate.operators.tablesets import union_by_name
from cohortgate.sinks.store import Transaction, TableStore
from cohortgate.streaming.batches import (
    Trigger,
    append_if_absent,
    start_foreach_batch,
    build_range_filter,
)
from cohortgate.workspace import run_concurrently

ALERT_DAYS = 30

_EDIT_KEY = ("changed_on", "update_id", "patno")
_ENTRY_KEY = ("entered_on", "entered_at", "visit_id")
_ALERTS_SCHEMA = """update_id bigint, visit_id bigint, entered_at timestamp_ntz, consent_id bigint,
    changed_at timestamp_ntz, trial string, patno bigint"""


def _to_consent_decisions(versions: DataFrame) -> DataFrame:
    return versions.select(
        "consent_id",
        *EDIT_ORDER,
        "trialno",
        consent_state().alias("state"),
        F.expr("bigint(update_id IS NOT NULL) AS n_updates"),
        (F.isnull("update_id") & is_eligible()).alias("began_eligible"),
    )


def _get_latest_decisions(decisions: DataFrame) -> DataFrame:
    return get_latest_per_key(
        decisions,
        "consent_id",
        EDIT_ORDER,
        n_updates=F.sum("n_updates"),
        began_eligible=F.max("began_eligible"),
    )


def track_consent(
    edits: DataFrame, manifest: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain the latest release decision for each consent form, seeded from the manifest."""
    store = TableStore(edits.sparkSession, path)
    if not store.version:
        with store.change("manifest") as txn:
            txn.append(
                "decisions", _to_consent_decisions(manifest_to_versions(manifest))
            )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_edits = append_if_absent(txn, "edits", batch, ["update_id"])
        txn.merge("decisions", new_edits, _get_latest_decisions)

    return start_foreach_batch(
        _to_consent_decisions(edits), path, process_batch, trigger
    )


def read_consent_states(spark: SparkSession, path: str) -> DataFrame:
    """Read the consent states written by :func:`track_consent`.

    A form is ``revoked`` if it was initially eligible and no longer is.
    """
    return (
        TableStore(spark, path)
        .read_merged("decisions", _get_latest_decisions)
        .selectExpr(
            "consent_id",
            "trialno",
            "state",
            "changed_at",
            "n_updates",
            "began_eligible AND state <> 'eligible' AS revoked",
        )
    )


def _join_entries_within_window(
    edits: DataFrame, entries: DataFrame, days: int
) -> DataFrame:
    """Range-join edits to entries by participant and time bucket to reduce participant skew."""

    def time_bucket(column: str) -> str:
        return f"floor(unix_date(date({column})) / {days})"

    bucketed_edits = edits.selectExpr(
        "*",
        f"explode(array({time_bucket('changed_at')}, {time_bucket('changed_at')} + 1)) AS stretch",
    )
    return (
        entries.selectExpr("*", f"{time_bucket('entered_at')} AS stretch")
        .join(bucketed_edits, [*PARTICIPANT_KEY, "stretch"])
        .filter(f"entered_at BETWEEN changed_at AND changed_at + INTERVAL {days} DAYS")
        .select(
            "update_id",
            "visit_id",
            "entered_at",
            "consent_id",
            "changed_at",
            *PARTICIPANT_KEY,
        )
    )


def _find_new_alerts(
    store: TableStore, edits: DataFrame, entries: DataFrame, days: int
) -> DataFrame:
    """Join new edits to all entries and new entries to stored edits, emitting each pair once."""
    if not store.version:
        return _join_entries_within_window(edits, entries, days)
    lookback = (f"entered_on - {days}", "entered_on")
    lookahead = ("changed_on", f"changed_on + {days}")
    stored_edits, stored_entries = run_concurrently(
        store.spark,
        lambda: store.read("edits").filter(
            build_range_filter(entries, "changed_on", *lookback)
        ),
        lambda: store.read("entries").filter(
            build_range_filter(edits, "entered_on", *lookahead)
        ),
    )
    new_edit_alerts = _join_entries_within_window(
        edits, stored_entries.union(entries), days
    )
    return new_edit_alerts.union(
        _join_entries_within_window(stored_edits, entries, days)
    )


def monitor_withdrawals(
    edits: DataFrame,
    visits: DataFrame,
    links: DataFrame,
    path: str,
    days: int = ALERT_DAYS,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Raise an alert for each form entered up to ``days`` after an edit left consent ineligible.

    Edits and forms may arrive in any order and may be duplicated.
    """
    ineligible_edits = edits.filter(consent_state() == "not_eligible").selectExpr(
        """struct(update_id, consent_id, changed_at, date(changed_at) AS changed_on, trial, trialno)
            AS edit"""
    )
    visit_entries = visits.filter("patno IS NOT NULL").selectExpr(
        "struct(visit_id, entered_at, date(entered_at) entered_on, trial, patno) entry"
    )
    participants = distinct_keys(links, [*PARTICIPANT_KEY, "trialno"])

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        linked_edits = (
            batch.filter("edit IS NOT NULL")
            .select("edit.*")
            .join(participants, TRIAL_NUMBER_KEY)
        )
        entries = batch.filter("entry IS NOT NULL").select("entry.*")
        new_edits, new_entries = run_concurrently(
            txn.store.spark,
            lambda: append_if_absent(txn, "edits", linked_edits, _EDIT_KEY),
            lambda: append_if_absent(txn, "entries", entries, _ENTRY_KEY),
        )
        txn.append("alerts", _find_new_alerts(txn.store, new_edits, new_entries, days))
        txn.fold("alerts")

    return start_foreach_batch(
        union_by_name([ineligible_edits, visit_entries]), path, process_batch, trigger
    )


def withdrawal_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts written by :func:`monitor_withdrawals`."""
    return TableStore(spark, path).read("alerts", _ALERTS_SCHEMA)
