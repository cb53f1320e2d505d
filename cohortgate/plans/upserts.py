"""Idempotent, incremental batch upserts into stored tables.

Each batch writes only its own rows, except the last of a run, which compacts to one row per key.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import quoted
from cohortgate.operators import consent, genomes
from cohortgate.operators.joins import drop_members, get_latest_per_key
from cohortgate.sinks.store import Transaction, TableStore
from cohortgate.sources.forms import (
    MAX_COLUMNS,
    build_form_tables,
    cluster_form_records,
    get_rejected_records,
)
from cohortgate.workspace import map_concurrently, run_concurrently

FORM_TABLE_PREFIX = "form-"

_VISIT_VERSION_KEY = ["visit_id", "entered_at"]


class IncrementalBatch(NamedTuple):
    """The ``rows`` matching the SQL predicate ``period``. ``name`` includes their content hash."""

    name: str
    period: str
    rows: DataFrame


def _content_digest(df: DataFrame) -> Column:
    """Build an order-independent aggregate hash of all rows, including duplicates."""
    # xxhash64 skips nulls, so null flags are needed to tell which of two columns holds a value.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, df.columns))
    return F.expr(
        f"concat_ws(':', count(*), sum(CAST(xxhash64({hash_args}) AS DECIMAL(28))))"
    )


def split_into_yearly_batches(
    df: DataFrame, timestamp_column: str, applied_batches: Collection[str] = ()
) -> list[IncrementalBatch]:
    """Split a table into one batch per year, skipping those named in ``applied_batches``.

    Each batch is a range filter, so predicate pushdown skips the Parquet row groups of other years.
    """
    batches = []
    for year, digest in sorted(
        df.groupBy(F.year(timestamp_column)).agg(_content_digest(df)).collect()
    ):
        start, end = (
            f"make_timestamp_ntz({bound}, 1, 1, 0, 0, 0)" for bound in (year, year + 1)
        )
        period = f"{timestamp_column} >= {start} AND {timestamp_column} < {end}"
        batches.append(IncrementalBatch(f"{year}:{digest}", period, df.filter(period)))
    return [batch for batch in batches if batch.name not in applied_batches]


def _seed_table(store: TableStore, name: str, rows: DataFrame) -> None:
    if name not in store.table_names:
        with store.change(f"copy of {name}") as txn:
            txn.append(name, rows)


def apply_consent_edits(
    store: TableStore, manifest: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert edits into a stored copy of the manifest by arrival year; return the current forms."""
    _seed_table(store, "consent", consent.manifest_to_versions(manifest))
    pending = split_into_yearly_batches(updates, "arrived_at", store.batches)
    for batch in pending:
        with store.change(batch.name) as txn:
            versions = consent.updates_to_versions(batch.rows)
            txn.merge(
                "consent", versions, consent.latest_versions, batch is pending[-1]
            )
    return consent.build_current_consent(
        store.read_merged("consent", consent.latest_versions)
    )


def apply_delivery_report(
    store: TableStore, manifest: DataFrame, report: DataFrame
) -> DataFrame:
    """Upsert a delivery report into a stored copy of the sequencing manifest and return the result.

    Rows with a null key or an unknown well are quarantined in the ``set_aside`` table.
    """
    _seed_table(store, "sequencing", manifest)
    batch_name = f"report:{report.agg(_content_digest(report)).first()[0]}"
    if batch_name not in store.batches:
        existing = store.read("sequencing").select(*genomes.MANIFEST_FIELDS)
        with store.change(batch_name) as txn:
            run_concurrently(
                store.spark,
                lambda: txn.replace(
                    "sequencing", genomes.upsert_deliveries(existing, report)
                ),
                lambda: txn.append(
                    "set_aside", genomes.unusable_report_lines(existing, report)
                ),
            )
    return store.read("sequencing")


def _get_latest_visits(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(
        rows,
        "visit_id",
        "entered_at",
        first_entered_at=F.min("first_entered_at"),
        n_versions=F.sum("n_versions"),
    )


def merge_visit_batch(
    store: TableStore, batch: IncrementalBatch, compact: bool = False
) -> None:
    """Merge only a year's new visit versions, so the year can be reprocessed with late data."""
    if batch.name in store.batches:
        return
    new_versions = batch.rows.distinct()
    if "versions" in store.table_names:
        existing = store.read("versions").filter(batch.period)
        new_versions = drop_members(
            new_versions, existing, _VISIT_VERSION_KEY, unique=True
        )
    with store.change(batch.name) as txn:
        versions = txn.append("versions", new_versions).selectExpr(
            "*", "entered_at AS first_entered_at", "1L AS n_versions"
        )
        txn.merge("visits", versions, _get_latest_visits, compact)


def apply_visit_batches(store: TableStore, visits: DataFrame) -> DataFrame:
    """Merge new and changed years; return each visit's latest version and version count."""
    pending = split_into_yearly_batches(visits, "entered_at", store.batches)
    for batch in pending:
        merge_visit_batch(store, batch, compact=batch is pending[-1])
    schema = (
        f"{visits.schema.toDDL()}, first_entered_at timestamp_ntz, n_versions bigint"
    )
    return store.read_merged("visits", _get_latest_visits, schema)


def store_forms(
    txn: Transaction, records: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Append records to ``records``, ``quarantine`` and the form tables; return them as stored."""
    records = txn.append("records", records)
    forms = build_form_tables(records, max_columns=max_columns)
    tables = {FORM_TABLE_PREFIX + name: df for name, df in forms.items()}
    tables["quarantine"] = get_rejected_records(records)
    map_concurrently(
        txn.store.spark, lambda name: txn.append(name, tables[name]), tables
    )
    return records


def load_form_files(
    store: TableStore, received_files: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Ingest the form files that are not yet loaded, and return all stored records.

    Besides ``records``, this writes one table per form, with each row's source file and record,
    a ``quarantine`` table of rejected records and the list of ``loaded_files``.
    """
    if store.version:
        received_files = drop_members(
            received_files, store.read("loaded_files"), "file_path", unique=True
        )
        if received_files.isEmpty():
            return store.read("records")
    with store.change(f"load-{store.version + 1}") as txn:
        run_concurrently(
            store.spark,
            lambda: store_forms(txn, cluster_form_records(received_files), max_columns),
            lambda: txn.append("loaded_files", received_files.select("file_path")),
        )
    return store.read("records")
