"""Data profiling of input tables. Each profile scans a table once, regardless of column count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import finite_or_null, get_existing_columns, quoted
from cohortgate.functions.dates import is_month_text
from cohortgate.functions.text import MISSING_MARKERS, text_shape
from cohortgate.operators.tablesets import (
    TableSet,
    create_literal_df,
    union_by_name,
    union_with_table_name,
)

# 2^14 registers estimate a distinct count with a standard error below 1 percent.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _aggregate_per_column(
    df: DataFrame,
    agg_exprs: Mapping[str, str],
    by: Sequence[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Return one row per column from one aggregation. ``agg_exprs`` maps columns to their SQL."""
    structs = ", ".join(f"struct({aggregates})" for aggregates in agg_exprs.values())
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({structs}) AS measured"))
        .selectExpr(*by, "posexplode(measured)")
        .select(*by, F.lit(list(agg_exprs))[F.col("pos")].alias(label), "col.*")
    )


def _unpivot_values(
    tables: TableSet,
    columns: Mapping[str, Sequence[str]],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the listed columns of each table into one row per non-null ``value``."""
    unpivoted = {
        name: tables[name].unpivot(
            list(id_columns), list(map(quoted, value_columns)), "column_name", "value"
        )
        for name, value_columns in columns.items()
    }
    return union_with_table_name(unpivoted).filter("value IS NOT NULL")


def table_dims(
    tables: TableSet, by: Sequence[str] = (), distinct: bool = False
) -> DataFrame:
    """Count each table's rows and columns, and optionally its distinct rows (needs a shuffle)."""

    def compute_dims(df: DataFrame) -> DataFrame:
        n_columns = F.lit(len(df.columns)).alias("ncols")
        if not distinct:
            return df.groupBy(*by).agg(F.count("*").alias("nrows"), n_columns)
        row_counts = df.groupBy(*map(quoted, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        return row_counts.groupBy(*by).agg(
            F.expr("coalesce(sum(_copies), 0) AS nrows"),
            n_columns,
            F.count("*").alias("n_distinct_rows"),
        )

    return union_with_table_name(
        {name: compute_dims(df) for name, df in tables.items()}
    )


def null_profile(tables: TableSet) -> DataFrame:
    """Count the missing values in every column: nulls and missing-value marker strings."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

    def build_agg_sql(column: str, dtype: str) -> str:
        marker_clause = (
            f" OR {quoted(column)} IN ({markers})" if dtype == "string" else ""
        )
        return f"count_if({quoted(column)} IS NULL{marker_clause}) AS n_missing, count(*) AS n_rows"

    return union_with_table_name(
        {
            name: _aggregate_per_column(
                df,
                {column: build_agg_sql(column, dtype) for column, dtype in df.dtypes},
            )
            for name, df in tables.items()
        }
    )


def profile_completeness(tables: TableSet) -> DataFrame:
    """Return every column's row and non-null counts, plus the latest value of date columns."""

    def build_agg_sql(column: str, dtype: str) -> str:
        max_date = f"max({column})" if dtype == "date" else "date(NULL)"
        return (
            f"count(*) AS n_rows, count({column}) AS n_values, {max_date} AS last_date"
        )

    return union_with_table_name(
        {
            name: _aggregate_per_column(
                df, {col: build_agg_sql(quoted(col), dtype) for col, dtype in df.dtypes}
            )
            for name, df in tables.items()
        }
    )


def profile_cardinality(tables: TableSet) -> DataFrame:
    """Return the ordinal position, null count and exact distinct count of every column."""

    def build_agg_sql(position: int, column: str) -> str:
        return f"""{position} AS column_no, count(*) AS n_rows,
            count_if({column} IS NULL) AS n_missing, count(DISTINCT {column}) AS n_distinct"""

    return union_with_table_name(
        {
            name: _aggregate_per_column(
                df,
                {
                    column: build_agg_sql(n, quoted(column))
                    for n, column in enumerate(df.columns, 1)
                },
            )
            for name, df in tables.items()
        }
    )


def estimate_distinct_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return non-null and approximate distinct counts per column. Only HLL sketches are shuffled."""

    def build_agg_sql(column: str) -> str:
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return f"count({column}) AS n_values, hll_sketch_estimate({sketch}) AS approx_distinct"

    return _aggregate_per_column(
        df,
        {
            column: build_agg_sql(quoted(column))
            for column in df.columns
            if column not in by
        },
        by,
    )


def estimate_quantiles(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of the finite values of each measure."""

    def build_agg_sql(column: str) -> str:
        return f"""count({column}) AS n_values,
            percentile_approx({column}, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY}) AS q"""

    finite_df = df.select(*by, *(finite_or_null(name).alias(name) for name in measures))
    return (
        _aggregate_per_column(
            finite_df,
            {name: build_agg_sql(quoted(name)) for name in measures},
            by,
            "measure",
        )
        .filter("n_values > 0")
        .selectExpr("* EXCEPT (q)", "q[0] AS p01", "q[1] AS p50", "q[2] AS p99")
    )


def estimate_key_overlap(tables: TableSet, key: str) -> DataFrame:
    """For each pair of tables, estimate the distinct keys in each, their union and intersection."""
    table_names = sorted(tables)
    hashed_keys = union_by_name(
        tables[name]
        .filter(f"{quoted(key)} IS NOT NULL")
        .selectExpr(f"{n} AS source", f"xxhash64({quoted(key)}) AS key")
        for n, name in enumerate(table_names)
    )
    sketches = hashed_keys.selectExpr(
        *(
            f"theta_sketch_agg(key, {SKETCH_BITS + 1}) FILTER (WHERE source = {n}) AS s{n}"
            for n in range(len(table_names))
        )
    )
    comparisons = (
        F.struct(
            F.lit(table_names[a]).alias("table_a"),
            F.lit(table_names[b]).alias("table_b"),
            F.expr(f"theta_sketch_estimate(s{a}) AS n_a"),
            F.expr(f"theta_sketch_estimate(s{b}) AS n_b"),
            F.expr(
                f"theta_sketch_estimate(theta_union(s{a}, s{b}, {SKETCH_BITS + 1})) AS n_either"
            ),
            F.expr(f"theta_sketch_estimate(theta_intersection(s{a}, s{b})) AS n_both"),
        )
        for a, b in combinations(range(len(table_names)), 2)
    )
    return sketches.select(F.inline(F.array(*comparisons)))


def find_invalid_months(
    tables: TableSet, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return invalid month values per trial, with counts of the rows and participants affected."""
    return (
        _unpivot_values(tables, columns, ["trial", "patno"])
        .filter(~is_month_text("value"))
        .groupBy("table_name", "column_name", "trial", "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("patno").alias("n_participants"),
        )
    )


def profile_identifier_formats(
    tables: TableSet, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the format patterns in each identifier column, with counts and an example value."""
    return (
        _unpivot_values(tables, columns)
        .groupBy("table_name", "column_name", "value")
        .count()
        .groupBy("table_name", "column_name", text_shape("value").alias("shape"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            F.min("value").alias("example"),
        )
    )


def count_denylist_hits(tables: TableSet, denylist: Sequence[str]) -> DataFrame:
    """For each denylisted column, list the tables that contain it and count its non-null values."""
    spark = next(iter(tables.values())).sparkSession
    denylist_df = create_literal_df(
        spark,
        [{"field_name": name, "n_values": 0} for name in denylist],
        "table_name string, field_name string, n_values bigint",
    )
    hits = []
    for table, df in tables.items():
        count_exprs = {
            name: f"count({quoted(column)}) AS n_values"
            for name in denylist
            for column in get_existing_columns(df, name)
        }
        if count_exprs:
            hits.append(
                union_with_table_name(
                    {table: _aggregate_per_column(df, count_exprs, label="field_name")}
                )
            )
    return (
        union_by_name([denylist_df, *hits])
        .groupBy("field_name")
        .agg(
            F.expr("sort_array(collect_set(table_name)) AS table_names"),
            F.sum("n_values").alias("n_values"),
            F.expr("count(table_name) > 0 AS found"),
        )
    )
