"""Run extract queries that data managers maintain as a folder of Spark SQL files."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from cohortgate import files
from cohortgate.functions.columns import quoted
from cohortgate.functions.dates import register_sql_functions
from cohortgate.operators.lineage import as_source
from cohortgate.operators.tablesets import TableSet

RowFilter = Callable[[DataFrame], DataFrame]

_FINAL_SEMICOLON = re.compile(r";\s*(--.*\n\s*)*\Z")


def run_extracts(
    spark: SparkSession,
    folder: str,
    tables: TableSet,
    exclude: Collection[str] = (),
    row_filter: RowFilter = lambda df: df,
) -> dict[str, DataFrame]:
    """Evaluate each ``<name>.sql`` in a folder, except those in ``exclude``, as the table ``name``.

    A query may call ``month_to_date`` and reference ``tables`` by name, with ``row_filter``
    applied. The tables are scoped to that query, so two studies can run in one session. Use
    :func:`cohortgate.operators.lineage.trace` to trace the results back to their source tables.
    """
    register_sql_functions(spark)
    extract_names = [
        file[:-4] for file in files.list_names(spark, folder) if file.endswith(".sql")
    ]
    return {
        name: _run_query(
            spark, files.read_text(spark, f"{folder}/{name}.sql"), tables, row_filter
        )
        for name in extract_names
        if name not in exclude
    }


def _run_query(
    spark: SparkSession, query: str, tables: TableSet, row_filter: RowFilter
) -> DataFrame:
    query = _FINAL_SEMICOLON.sub("", query + "\n")
    referenced_tables = {
        f"t{i}": name for i, name in enumerate(tables) if name.lower() in query.lower()
    }
    if not referenced_tables:
        return spark.sql(query)
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
        for placeholder, name in referenced_tables.items()
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)",
        **{
            placeholder: as_source(name, row_filter(tables[name]))
            for placeholder, name in referenced_tables.items()
        },
    )


def generate_starter_extract(name: str, df: DataFrame) -> str:
    """Generate a query selecting every column, to be edited down to what may be released."""
    return (
        "SELECT\n    "
        + ",\n    ".join(map(quoted, df.columns))
        + f"\nFROM {quoted(name)}\n"
    )


def write_starter_extracts(
    spark: SparkSession, tables: TableSet, folder: str
) -> list[str]:
    """Write each missing ``<table>.sql`` and return those table names. Existing files are kept."""
    existing_files = files.list_names(spark, folder)
    missing_tables = [name for name in tables if f"{name}.sql" not in existing_files]
    for name in missing_tables:
        query = generate_starter_extract(name, tables[name])
        files.write_text(spark, f"{folder}/{name}.sql", query, checksum=False)
    return missing_tables
