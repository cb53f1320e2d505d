"""Ingest received files into stored tables from an inbox folder, plate files or a large export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate.functions.identifiers import patient_from_sample
from cohortgate.operators.tablesets import TableSet, union_by_name
from cohortgate.plans.upserts import store_forms
from cohortgate.sinks.snapshots import write_snapshot
from cohortgate.sinks.store import Transaction, TableStore
from cohortgate.sources import inbox, plates, workbooks
from cohortgate.sources.delimited import DelimitedText
from cohortgate.sources.folder_tasks import STILL_CHANGING, UNOPENED
from cohortgate.sources.forms import MAX_COLUMNS, get_accepted_records
from cohortgate.workspace import (
    discard,
    materialize,
    materialize_counted,
    map_concurrently,
)

REGISTER = "register"
BIOBANK_PAIRS = "biobank_pairs"

_PROBLEM_EXPR = f"""CASE WHEN kind = '{inbox.UNKNOWN}' THEN 'of no known kind'
    WHEN n_bytes = 0 THEN 'empty'
    WHEN coalesce(n_records, 0) = 0 THEN coalesce(problem, 'no usable records') END AS problem"""
_FILE_STATE_EXPR = f"""CASE WHEN entry IS NULL THEN 'new' WHEN n_bytes IS NULL THEN 'gone'
    WHEN entry.n_bytes <> n_bytes OR entry.modified <> modified THEN 'changed'
    WHEN entry.problem IN ('{UNOPENED}', '{STILL_CHANGING}') THEN 'retry' END AS state"""


def _diff_against_registry(listing_df: DataFrame, store: TableStore) -> DataFrame:
    """Return files that differ between a listing and the registry, with ``entry`` and ``state``."""
    # Older registries have no modification time column; the union adds it as null.
    registry_df = union_by_name(
        [store.read(REGISTER, "n_records long, problem string"), listing_df.limit(0)]
    )
    entries_df = registry_df.select("file_path", F.struct("*").alias("entry"))
    diff_df = listing_df.join(entries_df, "file_path", "full").selectExpr(
        "*", _FILE_STATE_EXPR
    )
    return diff_df.filter("state IS NOT NULL")


def _find_new_or_changed_files(listing_df: DataFrame, store: TableStore) -> DataFrame:
    """Return the listed files that need loading. ``seen`` flags those already in the registry."""
    pending_df = _diff_against_registry(listing_df, store).filter("n_bytes IS NOT NULL")
    return pending_df.selectExpr("* EXCEPT (entry, state)", "entry IS NOT NULL AS seen")


def get_ingestion_backlog(store: TableStore, folder: str) -> DataFrame:
    """Compare an inbox with the ingested files, without opening any file or modifying the store.

    :func:`ingest_inbox` would load the files whose ``state`` is ``new``, ``changed`` or ``retry``,
    replacing the ``n_loaded`` rows previously loaded from them. Rows from ``gone`` files are kept.
    """
    return _diff_against_registry(
        inbox.list_inbox(store.spark, folder), store
    ).selectExpr(
        "file_path",
        "coalesce(kind, entry.kind) AS kind",
        "state",
        "n_bytes",
        "coalesce(entry.n_records, 0) AS n_loaded",
    )


def _delete_file_records(txn: Transaction, changed_files_df: DataFrame) -> None:
    """Delete the rows loaded from the given files from every table, including the registry."""

    def delete_from_table(name: str) -> None:
        txn.remove(
            name,
            changed_files_df.toDF("origin" if name == BIOBANK_PAIRS else "file_path"),
        )

    map_concurrently(txn.store.spark, delete_from_table, txn.store.table_names)


def _register_files(
    txn: Transaction, listing_df: DataFrame, outcomes_df: DataFrame
) -> None:
    """Add files to the registry, given one ``file_path`` row per record and per ``problem``."""
    file_stats_df = outcomes_df.groupBy("file_path").agg(
        F.expr("count_if(problem IS NULL) AS n_records"),
        F.max("problem").alias("problem"),
    )
    entries_df = listing_df.join(file_stats_df, "file_path", "left").selectExpr(
        "file_path",
        "kind",
        "form_name",
        "n_bytes",
        "coalesce(n_records, 0) AS n_records",
        "modified",
        _PROBLEM_EXPR,
    )
    entries_df = txn.append(REGISTER, entries_df)
    txn.append("unusable_files", entries_df.select("file_path", "problem").dropna())


def ingest_inbox(
    store: TableStore,
    folder: str,
    biobank_annotation: str,
    any_preamble: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Load new and changed files in a single transaction and return the file registry.

    Writes ``plate_rows``, ``biobank_pairs``, ``consent_rows`` and one table per form, with the
    source file on every row. A file that yields no rows does not fail the load: it is registered as
    usual and listed in ``unusable_files`` with its problem. If a file's size or modification time
    has changed, for example because it was first seen mid-copy, its earlier rows are replaced to
    avoid duplicates. No other files are opened, and rows from files removed from the inbox are kept.
    """
    listing_df = inbox.list_inbox(store.spark, folder)
    pending_df, n_pending = materialize_counted(
        _find_new_or_changed_files(listing_df, store)
    )
    if store.version and not n_pending:
        return store.read(REGISTER)
    batch = inbox.InboxBatch(pending_df, folder)

    def load_files(kind: str) -> DataFrame:
        if kind == "form":
            records = store_forms(txn, batch.form_records(), max_columns)
            return get_accepted_records(records).select("file_path")
        files_df = batch.received(kind)
        if kind == "plate":
            preamble_lines = None if any_preamble else plates.PREAMBLE_LINES
            parsed_df = plates.parse_plate_samples(
                files_df, ["file_path"], preamble_lines
            )
            return txn.append("plate_rows", parsed_df).select("file_path")
        sheets_df = workbooks.scan_workbooks(files_df)
        if kind == "biobank":
            parsed_df, unusable_df = workbooks.parse_biobank_pairings(
                sheets_df, biobank_annotation
            )
            stored_df = txn.append(BIOBANK_PAIRS, parsed_df).selectExpr(
                "origin AS file_path"
            )
        else:
            parsed_df, unusable_df = workbooks.parse_checked_consent_forms(sheets_df)
            stored_df = txn.append("consent_rows", parsed_df).select("file_path")
        return union_by_name([stored_df, unusable_df])

    with store.change(f"intake-{store.version + 1}") as txn:
        changed_files_df = pending_df.filter("seen").select("file_path")
        if store.version and not changed_files_df.isEmpty():
            _delete_file_records(txn, changed_files_df)
        outcome_dfs = map_concurrently(store.spark, load_files, inbox.LAYOUT).values()
        _register_files(
            txn, pending_df, union_by_name([*outcome_dfs, batch.problems()])
        )
    batch.discard()
    return store.read(REGISTER)


def load_plates(files_df: DataFrame, path: str) -> TableSet:
    """Parse and store plate files, given as ``file_path`` and ``body``, skipping any preamble.

    ``plate_rows`` has the columns required by :func:`cohortgate.operators.genomes.join_deliveries`,
    plus the line numbers of each row and its header. ``odd_plates`` lists the files that need
    manual review.
    """
    plates_df = materialize(plates.read_plates(files_df, ["file_path"]))
    wells_df = plates.explode_filled_wells(plates_df).select(
        "file_path",
        "line_no",
        "header_line",
        "sample_id",
        "sample_well",
        patient_from_sample("sample_id").alias("patientid"),
    )
    tables = {"plate_rows": wells_df, "odd_plates": plates.odd_plates(plates_df)}
    snapshot = write_snapshot(files_df.sparkSession, tables, path)
    discard(plates_df)
    return snapshot


def load_delimited(
    spark: SparkSession,
    source: str,
    path: str,
    schema: str | None = None,
    sep: str = "|",
    quarantine: bool = False,
    encoding: str = "utf-8",
) -> TableSet:
    """Atomically load a delimited file of any size into the typed table ``records``.

    Types are inferred if no schema is given. A malformed record fails the load or, with
    ``quarantine``, is written to the ``misfits`` table with its line and problem.
    """
    reader = DelimitedText(spark, source, sep, encoding)
    resolved_schema = reader.schema(schema, infer_types=True)
    tables = {"records": reader.table(resolved_schema, strict=not quarantine)}
    if quarantine:
        tables["misfits"] = reader.misfits(resolved_schema)
    snapshot = write_snapshot(spark, tables, path)
    reader.records.discard()
    return snapshot
