"""Column projection and de-identification for releases, using allow-lists and deny-lists."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate import files
from cohortgate.functions.columns import (
    all_not_null,
    as_column,
    get_existing_columns,
    quoted,
)
from cohortgate.functions.dates import birth_year, month_to_date, to_date_only
from cohortgate.operators.tablesets import TableSet


class UnknownFieldError(ValueError):
    """A deny-listed field is not in any table. Ignoring a typo would leak the intended field."""


@dataclass(frozen=True)
class Field:
    """An output column: its name and a function that derives its value from the source table."""

    name: str
    value: Callable[[DataFrame], Column]


def kept(name: str, source: str | None = None) -> Field:
    """Return a pass-through field, renamed from ``source`` if that is given."""
    return Field(name, lambda _: as_column(source or name))


def mid_month_field(name: str, source: str) -> Field:
    """Return a field that converts a month string to a mid-month date."""
    return Field(name, lambda _: month_to_date(source))


def year_only(name: str, source: str) -> Field:
    """Return a field that reduces a date of birth to its year."""
    return Field(name, lambda _: birth_year(source))


def date_only_field(name: str, source: str) -> Field:
    """Return a field that truncates a timestamp to its date."""
    return Field(name, lambda _: to_date_only(source))


def null_field(name: str) -> Field:
    """Return an all-null field. The column does not have to exist in the source table."""
    return Field(name, lambda df: _typed_null(df, name))


def constant_field(name: str, value: Any) -> Field:
    """Return a field with the same literal value in every row."""
    return Field(name, lambda _: F.lit(value))


def _typed_null(df: DataFrame, name: str) -> Column:
    matches = get_existing_columns(df, name)
    return F.lit(None).cast(df.schema[matches[0]].dataType if matches else "string")


def project_allowlist(
    df: DataFrame, fields: Sequence[Field | str] | None = None
) -> DataFrame:
    """Select ``fields`` in order, or all columns if ``None``. Strings select a column unchanged."""
    if fields is None:
        return df
    return df.select(
        *(
            (
                quoted(field)
                if isinstance(field, str)
                else field.value(df).alias(field.name)
            )
            for field in fields
        )
    )


def select_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``column_map`` and rename them to their mapped names."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in column_map.items())
    )


def redact_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set the given columns to null and leave all others unchanged."""
    return df.withColumns({name: _typed_null(df, name) for name in columns})


def add_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the given columns (all columns by default)."""
    return df.filter(all_not_null(columns or df.columns))


def truncate_birth_dates_to_year(
    df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Replace each birth date column in ``column_map``, if present, with a renamed year column."""
    year_names = {source.lower(): name for source, name in column_map.items()}
    return project_allowlist(
        df,
        [
            (
                year_only(year_names[column.lower()], column)
                if column.lower() in year_names
                else column
            )
            for column in df.columns
        ],
    )


def read_denylist(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read one field name per line from a text file, skipping blank lines and ``#`` comments."""
    lines = (line.strip() for line in files.read_text(spark, path).splitlines())
    return tuple(line for line in lines if line and not line.startswith("#"))


def check_denylist(tables: TableSet, denylist: Sequence[str]) -> None:
    """Raise :class:`UnknownFieldError` unless every listed field exists in at least one table."""
    unknown = [
        name
        for name in denylist
        if not any(get_existing_columns(df, name) for df in tables.values())
    ]
    if unknown:
        raise UnknownFieldError(
            f"fields to be removed are in no table: {', '.join(unknown)}"
        )


def drop_denylist(tables: TableSet, denylist: Sequence[str]) -> dict[str, DataFrame]:
    """Validate the deny-list, then drop its fields (case-insensitively) from every table."""
    check_denylist(tables, denylist)
    return {
        name: df.drop(*get_existing_columns(df, denylist))
        for name, df in tables.items()
    }


def deidentify(
    tables: TableSet, denylist: Sequence[str], birth_year_map: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Drop the deny-listed fields and reduce birth dates to years in every table.

    This does not anonymise the data: free text and patient ids are left unchanged.
    """
    check_denylist(tables, list(birth_year_map))
    return {
        name: truncate_birth_dates_to_year(df, birth_year_map)
        for name, df in drop_denylist(tables, denylist).items()
    }
