"""Assessment forms: deduplication, per-participant pivots, coverage and release diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortgate.functions.dates import month_to_date
from cohortgate.operators.cohort import PARTICIPANT_KEY
from cohortgate.operators.joins import get_latest_per_key
from cohortgate.operators.tablesets import union_by_name

SCHEDULED_TIMEPOINTS = ("3c", "end", "3m", "12m", "18m", "24m")
MEASURES = ("weight", "hb", "plts", "wbc", "alclympcyt", "mrdpct")


def get_latest_visits(visits: DataFrame) -> DataFrame:
    """Return the most recently entered version of each form."""
    return get_latest_per_key(visits, "visit_id", "entered_at")


def pivot_by_timepoint(
    visits: DataFrame,
    value_cols: Sequence[str],
    timepoints: Sequence[str] = SCHEDULED_TIMEPOINTS,
) -> DataFrame:
    """Pivot to one row per participant, taking each timepoint's values from its latest entry."""
    scheduled = visits.filter(
        F.col("timepoint").isin(*timepoints) & F.col("patno").isNotNull()
    )
    entry = F.struct("entered_at", "visit_id", *value_cols)
    latest = scheduled.groupBy(*PARTICIPANT_KEY).agg(
        *(
            F.max(F.when(F.col("timepoint") == name, entry)).alias(name)
            for name in timepoints
        )
    )
    return latest.selectExpr(
        *PARTICIPANT_KEY,
        *(
            f"`{name}`.{column} AS `{column}{name}`"
            for name in timepoints
            for column in value_cols
        ),
    )


def _summarise_follow_up(visits: DataFrame) -> DataFrame:
    """Return each participant's first and last assessment month and longest gap in months."""
    months = visits.select(
        *PARTICIPANT_KEY, month_to_date("assessdaten").alias("assessed")
    )
    month_index = F.expr("12 * year(assessed) + month(assessed)")
    # After deduplication a participant has at most one row per month, which bounds the window size.
    gap = month_index - F.lag(month_index).over(
        Window.partitionBy(*PARTICIPANT_KEY).orderBy("assessed")
    )
    return (
        months.distinct()
        .withColumn("gap", gap)
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min("assessed").alias("first_assessed"),
            F.max("assessed").alias("last_assessed"),
            F.max("gap").alias("longest_gap_months"),
        )
    )


def compute_form_coverage(
    cohort: DataFrame, randomisations: DataFrame, visits: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Summarise each cohort member's available forms, follow-up span and longest follow-up gap."""
    follow_up = _summarise_follow_up(visits)
    metric_dfs = [
        cohort.selectExpr(*PARTICIPANT_KEY, "true AS member"),
        randomisations.selectExpr(*PARTICIPANT_KEY, "true AS randomised"),
        deaths.selectExpr(*PARTICIPANT_KEY, "true AS died"),
        visits.groupBy(*PARTICIPANT_KEY).agg(
            F.count_distinct("visit_id").alias("n_visits")
        ),
        follow_up,
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.max("member").alias("member"),
            F.expr("count(randomised) > 0 AS has_randomisation"),
            F.expr("count(died) > 0 AS has_death"),
            F.expr("coalesce(max(n_visits), 0) AS n_visits"),
            *(
                F.max(name).alias(name)
                for name in follow_up.drop(*PARTICIPANT_KEY).columns
            ),
        )
        .filter("member")
        .drop("member")
    )


def diff_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return forms added, removed or corrected between two releases, each unique on ``visit_id``."""
    version_sql = "struct(entered_at, trial, patno)"
    change_type_sql = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
        ELSE 'corrected' END AS change"""
    return (
        old_df.selectExpr("visit_id", f"{version_sql} AS old")
        .join(
            new_df.selectExpr("visit_id", f"{version_sql} AS new"), "visit_id", "full"
        )
        .filter("old.entered_at IS DISTINCT FROM new.entered_at")
        .selectExpr(
            "visit_id",
            *(f"coalesce(new, old).{name} AS {name}" for name in PARTICIPANT_KEY),
            change_type_sql,
            "old.entered_at AS old_entered_at",
            "new.entered_at AS new_entered_at",
        )
    )
