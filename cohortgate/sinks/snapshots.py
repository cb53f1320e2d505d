"""Typed snapshots for passing tables between jobs, stored as one Parquet folder per table."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cohortgate import files
from cohortgate.operators.tablesets import TableSet
from cohortgate.workspace import map_concurrently


def write_snapshot(
    spark: SparkSession, tables: TableSet, path: str
) -> dict[str, DataFrame]:
    """Write a table set atomically, and return the tables as read back from ``path``."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    staging_path = files.make_staging_path(path)
    files.make_folder(spark, staging_path)
    map_concurrently(
        spark,
        lambda name: tables[name].write.parquet(
            f"{staging_path}/{files.encode_folder_name(name)}"
        ),
        tables,
    )
    files.move(spark, staging_path, path)
    return {
        name: spark.read.schema(df.schema).parquet(
            f"{path}/{files.encode_folder_name(name)}"
        )
        for name, df in tables.items()
    }


def read_snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read every table in a snapshot with its stored schema."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    tables = map_concurrently(
        spark,
        lambda name: spark.read.parquet(f"{path}/{name}"),
        files.list_names(spark, path),
    )
    return {unquote(name): df for name, df in tables.items()}
