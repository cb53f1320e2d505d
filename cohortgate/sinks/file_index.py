"""An index from participant keys to data files, so that a purge opens only the affected files.

The index is itself a table in the store, updated in the same transaction as the tables it covers.
Each part folder of a table is indexed once, reading only its key columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortgate.operators.joins import keep_members
from cohortgate.operators.tablesets import create_literal_df, union_with_table_name
from cohortgate.sinks.store import SOURCE_FILE_COLUMN, Transaction

INDEX_TABLE = "file_index"


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance and sort rows so that each key is written to one file, or a few if it is skewed."""
    return df.hint("rebalance", *keys).sortWithinPartitions(*keys)


def index_new_parts(
    txn: Transaction, table_names: Sequence[str], keys: Sequence[str]
) -> None:
    """Append ``table_name``, ``data_file`` and key entries for part folders not yet indexed."""
    new_entries = {}
    for name in table_names:
        table = txn.tables[name]
        new_parts = [
            part for part in table["parts"] if part not in table.get("indexed", ())
        ]
        if new_parts:
            new_entries[name] = txn.read(name, new_parts).selectExpr(
                f"{SOURCE_FILE_COLUMN} AS data_file", *keys
            )
        table["indexed"] = list(table["parts"])
    if new_entries:
        txn.append(
            INDEX_TABLE,
            cluster_by_keys(
                union_with_table_name(new_entries).distinct(), ["data_file"]
            ),
        )


def find_files_for_participants(
    txn: Transaction, participants: DataFrame
) -> dict[str, list[str]]:
    """Return the data files containing ``participants``, by table. Only the names are collected."""
    entries = keep_members(
        txn.read(INDEX_TABLE), participants, participants.columns, unique=True
    )
    files_by_table = defaultdict(list)
    for name, data_file in (
        entries.select("table_name", "data_file").distinct().collect()
    ):
        files_by_table[name].append(data_file)
    return dict(files_by_table)


def remove_index_entries(
    txn: Transaction, removed_files: Mapping[str, Sequence[str]]
) -> None:
    """Delete the index entries of data files that were removed from their tables."""
    rows = [
        {"data_file": name}
        for file_names in removed_files.values()
        for name in file_names
    ]
    txn.remove(
        INDEX_TABLE, create_literal_df(txn.store.spark, rows, "data_file string")
    )
