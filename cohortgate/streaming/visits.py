"""Streaming jobs that release assessment forms and monitor their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortgate.functions.dates import is_month_text
from cohortgate.functions.text import sanitize_folder_name
from cohortgate.operators.cohort import PARTICIPANT_KEY, build_cohort_prefilter
from cohortgate.operators.joins import keep_members
from cohortgate.operators.projection import (
    date_only_field,
    mid_month_field,
    project_allowlist,
)
from cohortgate.sinks.store import Transaction, TableStore
from cohortgate.streaming.batches import (
    Trigger,
    append_if_absent,
    start_foreach_batch,
    override_state_partitions,
    build_range_filter,
)
from cohortgate.workspace import run_concurrently

GATED_INPUT_COLUMNS = (
    "visit_id",
    "entered_at",
    "trial",
    "patno",
    "timepoint",
    "assessdaten",
    "hb",
    "wbc",
)
QUALITY_INPUT_COLUMNS = ("trial", "entered_at", "patno", "hb", "assessdaten")

_ENTRY_DATE_COLUMN = "entered_on"
_VERSION_KEY = (_ENTRY_DATE_COLUMN, "entered_at", "visit_id")
_TRIAL_PARTITION_COLUMN = "trial_folder"
_QUALITY_PARTITIONS = 4
_RELEASED_FIELDS = [
    *(
        mid_month_field("assessdate", name) if name == "assessdaten" else name
        for name in GATED_INPUT_COLUMNS
    ),
    date_only_field(_ENTRY_DATE_COLUMN, "entered_at"),
]
_RELEASED_SCHEMA = """visit_id bigint, entered_at timestamp_ntz, trial string, patno bigint,
    timepoint string, assessdate date, hb double, wbc double"""
_QUALITY_SCHEMA = """trial string, entry_month date, n_rows bigint, n_null_patno bigint,
    n_null_hb bigint, n_bad_month bigint"""


def release_visits(
    visits: DataFrame, cohort: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append each version of a cohort member's form to the ``visits`` table exactly once.

    The table is partitioned by trial. Forms with a null ``patno`` go to ``quarantine``. Every batch
    reads ``cohort``, so it should be a materialized table with one row per member.
    """
    prefilter = build_cohort_prefilter(cohort, PARTICIPANT_KEY)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        cohort_visits = keep_members(
            prefilter(batch), cohort, PARTICIPANT_KEY, unique=True
        )
        cohort_visits = cohort_visits.withColumn(
            _TRIAL_PARTITION_COLUMN, sanitize_folder_name("trial")
        )
        null_key_visits = batch.filter("patno IS NULL")
        range_filter = (
            build_range_filter(batch, _ENTRY_DATE_COLUMN) if txn.store.version else None
        )
        run_concurrently(
            txn.store.spark,
            lambda: append_if_absent(
                txn,
                "visits",
                cohort_visits,
                _VERSION_KEY,
                [_TRIAL_PARTITION_COLUMN],
                range_filter,
            ),
            lambda: append_if_absent(
                txn, "quarantine", null_key_visits, _VERSION_KEY, within=range_filter
            ),
        )

    return start_foreach_batch(
        project_allowlist(visits, _RELEASED_FIELDS), path, process_batch, trigger
    )


def read_released_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read the forms released by :func:`release_visits`."""
    return (
        TableStore(spark, path)
        .read("visits", _RELEASED_SCHEMA)
        .drop(_TRIAL_PARTITION_COLUMN, _ENTRY_DATE_COLUMN)
    )


def monitor_entry_quality(
    visits: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Count null keys, null values and invalid months per trial and entry month.

    The state is only one row per trial and month, so it can be retained indefinitely and written
    in complete output mode.
    """
    counts = visits.groupBy(
        "trial", F.trunc("entered_at", "month").alias("entry_month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(patno IS NULL) AS n_null_patno"),
        F.expr("count_if(hb IS NULL) AS n_null_hb"),
        F.count_if(~is_month_text("assessdaten")).alias("n_bad_month"),
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.replace("quality", batch)

    with override_state_partitions(visits.sparkSession, _QUALITY_PARTITIONS):
        return start_foreach_batch(counts, path, process_batch, trigger, "complete")


def entry_quality(spark: SparkSession, path: str) -> DataFrame:
    """Read the data quality counts written by :func:`monitor_entry_quality`."""
    return TableStore(spark, path).read("quality", _QUALITY_SCHEMA)
