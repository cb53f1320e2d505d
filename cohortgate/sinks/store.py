"""Versioned Parquet tables updated in named batches, each applied exactly once.

A batch writes only new folders and then commits one small version file, which lists the folders
that make up each table and the retired (logically deleted) files in them. Readers use the latest
version file, so a failed run leaves the last committed version readable. A store supports one
writer at a time, which never deletes data written by an earlier run.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortgate import files
from cohortgate.functions.columns import quoted
from cohortgate.operators.joins import drop_members, keep_members
from cohortgate.operators.tablesets import create_literal_df

# Number of similarly sized table folders that are compacted into one.
FOLD_PARTS = 16

# Column holding each row's data file, as ``<folder>/<file>`` relative to its table.
SOURCE_FILE_COLUMN = "_stored_in_file"

_PART_COLUMN = "stored_part"

CombineFn = Callable[[DataFrame], DataFrame]


def source_file_filter(file_names: Collection[str]) -> Column:
    """Build a filter on ``SOURCE_FILE_COLUMN``. Spark uses it to prune other files unopened."""
    return F.expr(
        f"{SOURCE_FILE_COLUMN} IN ({', '.join(map(repr, file_names))})"
        if file_names
        else "false"
    )


class TableStore:
    """The tables under one folder, as of their latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = files.count_numbered_files(spark, f"{path}/versions")
        self.own_folders: set[str] = set()
        self._state = {"batches": [], "tables": {}}
        if self.version:
            self._state = files.read_json(spark, f"{path}/versions/{self.version}")

    @property
    def batches(self) -> list[str]:
        """The names of the batches applied so far, in order."""
        return self._state["batches"]

    @property
    def table_names(self) -> list[str]:
        return list(self._state["tables"])

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a stored table. If ``schema`` is given, a missing table reads as empty."""
        if name not in self._state["tables"] and schema:
            return create_literal_df(self.spark, [], schema).limit(0)
        return self.read_described(name, self._state["tables"][name]).drop(
            SOURCE_FILE_COLUMN
        )

    def read_merged(
        self, name: str, combine_fn: CombineFn, schema: str | None = None
    ) -> DataFrame:
        """Read a table written by :meth:`Transaction.merge`. A compacted table needs no shuffle."""
        df = self.read(name, schema)
        parts = self._state["tables"].get(name, {}).get("parts", ())
        return df if len(parts) == 1 else combine_fn(df)

    def read_described(self, name: str, metadata: dict) -> DataFrame:
        """Read a table from its version file entry, including ``SOURCE_FILE_COLUMN``."""
        folder = self.table_folder(name)
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.schema(schema).option("basePath", folder)
        scan_df = reader.parquet(*(f"{folder}/{part}" for part in metadata["parts"]))
        data_file = F.substring_index(
            scan_df.metadataColumn("_metadata")["file_path"], "/", -2
        )
        df = scan_df.withColumn(SOURCE_FILE_COLUMN, data_file).selectExpr(
            *map(quoted, schema.names), SOURCE_FILE_COLUMN
        )
        return (
            df.filter(~source_file_filter(metadata["retired"]))
            if metadata.get("retired")
            else df
        )

    def table_folder(self, name: str) -> str:
        return f"{self.path}/tables/{files.encode_folder_name(name)}"

    def superseded(self) -> list[str]:
        """List the existing folders and files that the latest version no longer uses."""
        superseded_paths = []
        for name, metadata in self._state["tables"].items():
            folder = self.table_folder(name)
            unused_parts = set(files.list_names(self.spark, folder)) - set(
                metadata["parts"]
            )
            paths = (
                f"{folder}/{entry}"
                for entry in (*unused_parts, *metadata.get("retired", ()))
            )
            superseded_paths += [
                path for path in paths if files.exists(self.spark, path)
            ]
        return sorted(superseded_paths)

    def remove_own_superseded(self) -> list[str]:
        """Delete the superseded paths this writer created, and return the remaining ones."""
        for path in self.superseded():
            if self.own_folders & {path, posixpath.dirname(path)}:
                files.delete_owned_path(self.spark, path)
        return self.superseded()

    @contextmanager
    def change(
        self, batch_name: str, forget: str | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction for one batch. Its writes commit atomically if the block succeeds.

        ``forget`` names an earlier batch that cannot be replayed, and so is dropped from the list
        of applied batches.
        """
        if batch_name in self.batches:
            raise ValueError(f"batch {batch_name} is already applied to {self.path}")
        transaction = Transaction(self, deepcopy(self._state["tables"]))
        yield transaction
        batches = [name for name in (*self.batches, batch_name) if name != forget]
        state = {"batches": batches, "tables": transaction.tables}
        files.write_json(self.spark, f"{self.path}/versions/{self.version + 1}", state)
        self.version, self._state = self.version + 1, state


class Transaction:
    """The uncommitted writes of one batch."""

    def __init__(self, store: TableStore, tables: dict):
        self.store = store
        self.tables = tables

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table and return them as stored. New columns are null in older rows."""
        part = f"{_PART_COLUMN}={files.make_unique_name(f'v{self.store.version + 1}')}"
        folder = f"{self.store.table_folder(name)}/{part}"
        df.write.partitionBy(*partition_by).parquet(folder)
        self.store.own_folders.add(folder)
        metadata = self.tables.setdefault(
            name, {"parts": [], "schema": StructType().jsonValue()}
        )
        existing_columns = {
            field["name"].lower() for field in metadata["schema"]["fields"]
        }
        metadata["schema"]["fields"] += [
            field.jsonValue()
            for field in df.schema
            if field.name.lower() not in existing_columns
        ]
        metadata["parts"].append(part)
        part_metadata = {"parts": [part], "schema": df.schema.jsonValue()}
        return self.store.read_described(name, part_metadata).drop(SOURCE_FILE_COLUMN)

    def read(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only ``parts``, with uncommitted writes and ``SOURCE_FILE_COLUMN``."""
        metadata = self.tables[name]
        return self.store.read_described(
            name, {**metadata, "parts": parts or metadata["parts"]}
        )

    def rewrite(
        self, name: str, data_files: Collection[str], transform_fn: CombineFn
    ) -> DataFrame:
        """Retire the given files of an unpartitioned table and append their transformed rows.

        No other file is opened. Retired files that have since been deleted are dropped from the
        table metadata.
        """
        metadata = self.tables[name]
        folder = self.store.table_folder(name)
        written_df = self.append(
            name,
            transform_fn(
                self.read(name)
                .filter(source_file_filter(data_files))
                .drop(SOURCE_FILE_COLUMN)
            ),
        )
        retired_files = metadata.get("retired", ())
        remaining_files = (
            file
            for file in retired_files
            if files.exists(self.store.spark, f"{folder}/{file}")
        )
        metadata["retired"] = [*remaining_files, *data_files]
        return written_df

    def remove(self, name: str, keys: DataFrame) -> None:
        """Delete the rows that match a row of ``keys``, rewriting only the affected files.

        The affected files are found by scanning the key columns.
        """
        matched_files_df = (
            keep_members(self.read(name), keys, keys.columns)
            .select(SOURCE_FILE_COLUMN)
            .distinct()
        )
        if data_files := [
            row[SOURCE_FILE_COLUMN] for row in matched_files_df.collect()
        ]:
            self.rewrite(
                name, data_files, lambda df: drop_members(df, keys, keys.columns)
            )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as stored."""
        self.tables.pop(name, None)
        return self.append(name, df, partition_by)

    def merge(
        self, name: str, df: DataFrame, combine_fn: CombineFn, compact: bool = False
    ) -> DataFrame:
        """Merge rows into a table for :meth:`TableStore.read_merged`, and return the rows written.

        ``combine_fn`` must reduce rows to one per key, preserve the columns, and give the same
        result incrementally as in a single pass. A batch then only needs to write its own rows.
        With ``compact``, the whole table is rewritten with one row per key instead.
        """
        if compact and name in self.tables:
            return self.replace(name, combine_fn(df.unionByName(self.store.read(name))))
        written_df = self.append(name, combine_fn(df))
        self.fold(name, combine_fn)
        return written_df

    def fold(
        self,
        name: str,
        combine_fn: CombineFn = lambda df: df,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Run tiered compaction. Call after each append to limit a table's folder count.

        Recent folders are compacted into one every ``FOLD_PARTS`` calls, with one more level
        included for each higher power of ``FOLD_PARTS`` that divides the call count. Both the
        folder count and the rewrites per row grow logarithmically with the number of batches.
        """
        metadata = self.tables[name]
        metadata["appends"] = metadata.get("appends", 0) + 1
        n_older_parts = (FOLD_PARTS - 1) * _count_compaction_levels(metadata["appends"])
        if n_older_parts:
            recent_parts = [metadata["parts"].pop() for _ in range(n_older_parts + 1)]
            self.append(
                name,
                combine_fn(self.read(name, recent_parts).drop(SOURCE_FILE_COLUMN)),
                partition_by,
            )


def _count_compaction_levels(n_appends: int) -> int:
    return (
        0
        if n_appends % FOLD_PARTS
        else 1 + _count_compaction_levels(n_appends // FOLD_PARTS)
    )
