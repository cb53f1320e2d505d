"""Column helpers that handle the mixed case, dots and spaces in source column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name in backticks so that a dot is not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    return F.col(quoted(value)) if isinstance(value, str) else value


def as_name_list(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def get_existing_columns(df: DataFrame, names: str | Iterable[str]) -> list[str]:
    """Return the listed columns found in ``df``, in its casing. Like Spark, this ignores case."""
    name_map = {column.lower(): column for column in df.columns}
    return [
        name_map[name.lower()]
        for name in as_name_list(names)
        if name.lower() in name_map
    ]


def all_not_null(names: str | Iterable[str]) -> Column:
    """Return true where none of the columns is null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in as_name_list(names))
    )


def single_value_or_null(name: str) -> Column:
    """Aggregate a group to its only distinct non-null value, or null if it has several."""
    column = quoted(name)
    return F.expr(f"CASE WHEN min({column}) = max({column}) THEN min({column}) END")


def finite_or_null(name: str) -> Column:
    """Replace infinite and NaN values with null."""
    return F.expr(
        f"CASE WHEN abs({quoted(name)}) < double('Infinity') THEN {quoted(name)} END"
    )
