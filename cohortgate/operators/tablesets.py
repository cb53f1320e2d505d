"""Operations on a table set: a mapping of names to DataFrames with differing schemas."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.functions.columns import get_existing_columns, quoted

TableSet = Mapping[str, DataFrame]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to stack")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the plan shallow and its analysis fast with dozens of tables.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def union_with_table_name(tables: TableSet, label_col: str = "table_name") -> DataFrame:
    """Apply :func:`union_by_name`, adding each row's source table name as the first column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or counts, without starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def select_existing_columns(
    tables: TableSet, column_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Select the given columns that exist in each table, omitting tables with none of them."""
    columns_by_table = {
        name: get_existing_columns(df, column_names) for name, df in tables.items()
    }
    return {
        name: tables[name].selectExpr(*map(quoted, columns))
        for name, columns in columns_by_table.items()
        if columns
    }


def union_manifests(tables: TableSet, column_names: Sequence[str]) -> DataFrame:
    """Union the given columns across all tables, without deduplicating."""
    return union_by_name(select_existing_columns(tables, column_names).values())


def collect_distinct_keys(releases: Mapping[str, TableSet], field: str) -> DataFrame:
    """Return the distinct non-empty values of ``field`` across all tables of all releases.

    The ``releases`` column lists the releases containing the value, and ``n_rows`` counts its rows.
    """
    keys_df = union_by_name(
        df.select(
            F.lit(release).alias("release"),
            F.col(quoted(field)).cast("string").alias("key"),
        )
        for release, tables in releases.items()
        for df in select_existing_columns(tables, [field]).values()
    )
    return (
        keys_df.filter("key <> ''")
        .groupBy(F.col("key").alias(field))
        .agg(
            F.sort_array(F.collect_set("release")).alias("releases"),
            F.count("*").alias("n_rows"),
        )
    )
