"""Uniqueness and completeness checks for the join keys that a release relies on."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import as_name_list, get_existing_columns, quoted
from cohortgate.operators.cohort import (
    filter_eligible_forms,
    filter_trial,
    resolve_cohort,
)
from cohortgate.operators.joins import JoinKeys
from cohortgate.operators.tablesets import (
    TableSet,
    create_literal_df,
    union_by_name,
    union_with_table_name,
)


def find_duplicate_keys(
    df: DataFrame, keys: JoinKeys, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find duplicate non-null values, checking each key column independently."""
    keys = [quoted(key) for key in as_name_list(keys)]
    return (
        df.selectExpr(*group_cols, *(f"string({key}) AS {key}" for key in keys))
        .unpivot(list(group_cols), keys, "key_name", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy(*group_cols, "key_name", "key_value")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def find_duplicate_cohort_keys(consent: DataFrame, links: DataFrame) -> DataFrame:
    """Find duplicate trial numbers, patient ids and patnos within each trial's cohort."""
    form_duplicates = find_duplicate_keys(
        filter_eligible_forms(consent), ["trialno", "patientid"], ["trial"]
    )
    return form_duplicates.union(
        find_duplicate_keys(resolve_cohort(consent, links), "patno", ["trial"])
    )


def check_required_key(
    tables: TableSet,
    key: str,
    trials: Sequence[str],
    nullable_in: Collection[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Report, per trial and table, whether the key exists, its null count and an ``ok`` flag.

    Only tables in ``nullable_in`` may have null keys. If a table has no ``trial`` column, all its
    rows count towards every trial. For pre-aggregated tables, ``weight`` names the column that
    holds the number of source rows each row represents.
    """
    spark = next(iter(tables.values())).sparkSession
    has_key = {name: bool(get_existing_columns(df, key)) for name, df in tables.items()}
    trial_table_pairs = create_literal_df(
        spark,
        [
            {"trial": t, "table_name": name, "has_key": has_key[name]}
            for t in trials
            for name in tables
        ],
        "trial string, table_name string, has_key boolean",
    )

    def flag_null_keys(name: str, df: DataFrame) -> DataFrame:
        if not get_existing_columns(df, "trial"):
            df = df.withColumn("trial", F.explode(F.lit(list(trials))))
        return filter_trial(df, trials).selectExpr(
            "trial",
            f"{weight if weight in df.columns else '1L'} AS n",
            f"{quoted(key) if has_key[name] else 'NULL'} IS NULL AS keyless",
        )

    passes_null_check = F.expr("n_null = 0") | F.col("table_name").isin(
        list(nullable_in)
    )
    return (
        union_by_name(
            [
                trial_table_pairs,
                union_with_table_name(
                    {name: flag_null_keys(name, df) for name, df in tables.items()}
                ),
            ]
        )
        .groupBy("trial", "table_name")
        .agg(
            F.max("has_key").alias("has_key"),
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr("IF(max(has_key), sum(IF(keyless, n, 0)), NULL) AS n_null"),
        )
        .withColumn("ok", F.col("has_key") & passes_null_check)
    )
