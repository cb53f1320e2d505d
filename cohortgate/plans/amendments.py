"""Keep a stored release in sync with consent by appending new members and purging withdrawals.

The release is a :class:`TableStore` with a ``members`` table alongside the released tables, so an
amendment updates all of them atomically. Rows are clustered by participant, and an index maps each
participant to their data files. The cost of a purge therefore scales with the size of the affected
files rather than the size of the release.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate import files
from cohortgate.operators.cohort import PARTICIPANT_KEY, filter_tables_by_cohort
from cohortgate.operators.joins import drop_members, flag_membership, distinct_keys
from cohortgate.operators.projection import add_constants
from cohortgate.operators.tablesets import (
    TableSet,
    union_by_name,
    union_with_table_name,
)
from cohortgate.plans.release import (
    ReleaseRun,
    release_path,
    get_study_folder,
    find_incomplete_release_date,
)
from cohortgate.plans.studies import Study
from cohortgate.sinks import file_index
from cohortgate.sinks.resumable import AlreadyCompleteError, is_complete
from cohortgate.sinks.store import Transaction, TableStore, source_file_filter
from cohortgate.sources.released import scan_release
from cohortgate.workspace import materialize_counted, map_concurrently

MEMBERS, REMOVAL_LOG = "members", "removal_log"
# Table of the members added after the initial release.
ADDITIONS = "additions"

Markers = Mapping[str, str]

_STORE_VERSION_FILE = "stored_version"


class StoredReleaseMismatchError(ValueError):
    """The stored release's tables or columns do not match those being released."""


class PurgeMismatchError(RuntimeError):
    """A purge left a withdrawn participant's row in place or removed a remaining member's row."""


class PurgeUnfinishedWarning(UserWarning):
    """Files from earlier runs may still contain withdrawn rows until an operator deletes them."""


def _participant_table_names(table_names: Sequence[str]) -> list[str]:
    """Return the tables from which a withdrawn participant must be deleted."""
    return sorted(set(table_names) - {REMOVAL_LOG, file_index.INDEX_TABLE})


def _released_table_names(store: TableStore) -> list[str]:
    return [
        name
        for name in _participant_table_names(store.table_names)
        if name not in (MEMBERS, ADDITIONS)
    ]


def _validate_stored_schema(
    store: TableStore, tables: TableSet, markers: Markers
) -> None:
    """Raise if a stored table is missing from ``tables`` or has different columns.

    Such a store would release data outside the allow-lists, or omit the rows of new members.
    """
    for name in _released_table_names(store):
        if name not in tables:
            raise StoredReleaseMismatchError(
                f"{store.path} holds {name}, which is not offered"
            )
        expected_cols = {
            *tables[name].columns,
            *([markers[name]] if name in markers else []),
        }
        if mismatched_cols := sorted(expected_cols ^ set(store.read(name).columns)):
            raise StoredReleaseMismatchError(
                f"{store.path}: {name} differs in columns {mismatched_cols}"
            )


def _append_tables(store: TableStore, batch_prefix: str, tables: TableSet) -> None:
    with store.change(f"{batch_prefix}-{store.version + 1}") as txn:
        map_concurrently(
            store.spark,
            lambda name: txn.append(
                name, file_index.cluster_by_keys(tables[name], PARTICIPANT_KEY)
            ),
            tables,
        )
        file_index.index_new_parts(txn, list(tables), PARTICIPANT_KEY)


def _backfill_new_tables(store: TableStore, tables: TableSet, markers: Markers) -> None:
    """Backfill existing members' rows for tables that are new to the release."""
    backfill = filter_tables_by_cohort(tables, store.read(MEMBERS), unique=True)
    added_members = store.read(ADDITIONS, store.read(MEMBERS).schema.toDDL())
    for name in backfill.keys() & markers.keys():
        backfill[name] = flag_membership(
            backfill[name], added_members, PARTICIPANT_KEY, markers[name]
        )
    _append_tables(store, "filling", backfill)


def append_new_members(
    store: TableStore,
    tables: TableSet,
    cohort: DataFrame,
    markers: Markers | None = None,
) -> int:
    """Append the rows of cohort members not yet in the release, and return the new member count.

    Existing files are not modified. ``markers`` maps a table name to a flag column to add, which is
    false in the initial release and true in later additions. Tables that are new to the release are
    first backfilled for existing members. Raises :class:`StoredReleaseMismatchError` if a stored
    table has different columns or is missing from ``tables``.
    """
    markers = markers or {}
    is_incremental = MEMBERS in store.table_names
    new_members = distinct_keys(cohort, PARTICIPANT_KEY)
    if is_incremental:
        _validate_stored_schema(store, tables, markers)
        if new_tables := {
            name: df for name, df in tables.items() if name not in store.table_names
        }:
            _backfill_new_tables(store, new_tables, markers)
        new_members = drop_members(
            new_members, store.read(MEMBERS), PARTICIPANT_KEY, unique=True
        )
    new_members, n_new_members = materialize_counted(new_members)
    if is_incremental and not n_new_members:
        return 0
    batch = {
        **filter_tables_by_cohort(tables, new_members, unique=True),
        MEMBERS: new_members,
    }
    for name, marker in markers.items():
        batch[name] = add_constants(batch[name], {marker: is_incremental})
    _append_tables(
        store,
        "addition",
        {**batch, ADDITIONS: new_members} if is_incremental else batch,
    )
    return n_new_members


def _build_removal_log(
    before: TableSet, after: TableSet, withdrawn: DataFrame
) -> tuple[DataFrame, int]:
    """Return removed row counts per withdrawn participant, and how many people fail validation."""

    def union_keys(tables: TableSet, flag_col: str) -> DataFrame:
        return union_with_table_name(
            {
                name: df.selectExpr(*PARTICIPANT_KEY, f"true AS {flag_col}")
                for name, df in tables.items()
            }
        )

    def count_rows_by_table(flag_col: str):
        table_counts = (
            F.count_if(F.col(flag_col) & (F.col("table_name") == name))
            for name in before
        )
        return F.array(*table_counts).alias(flag_col)

    counts_df = (
        union_by_name([union_keys(before, "had"), union_keys(after, "has"), withdrawn])
        .groupBy(*PARTICIPANT_KEY)
        .agg(count_rows_by_table("had"), count_rows_by_table("has"))
    )
    checked_df, n_mismatches = materialize_counted(
        flag_membership(counts_df, withdrawn, PARTICIPANT_KEY, "withdrawn")
        .selectExpr("*", "IF(withdrawn, array_max(has) > 0, has <> had) AS wrong")
        .filter("withdrawn OR wrong"),
        "wrong",
    )
    removed_counts = (
        F.col("had")[i].alias(f"n_{name}") for i, name in enumerate(before)
    )
    return checked_df.select(*PARTICIPANT_KEY, *removed_counts), n_mismatches


def _clean_up_superseded_files(store: TableStore) -> None:
    remaining = store.remove_own_superseded()
    if remaining:
        manifest_path = (
            f"{store.path}/to_destroy/{files.make_unique_name(f'v{store.version}')}.txt"
        )
        files.write_text(
            store.spark, manifest_path, "".join(f"{path}\n" for path in remaining)
        )
        message = (
            f"the purge is unfinished until all that {manifest_path} lists is destroyed"
        )
        warnings.warn(message, PurgeUnfinishedWarning, stacklevel=3)


def _rewrite_affected_files(txn: Transaction, withdrawn: DataFrame) -> DataFrame:
    """Rewrite files containing withdrawn participants, validate row counts and log the removals."""
    store = txn.store
    table_names = _participant_table_names(txn.store.table_names)
    file_index.index_new_parts(txn, table_names, PARTICIPANT_KEY)
    affected_files = file_index.find_files_for_participants(txn, withdrawn)
    before = {
        name: txn.read(name).filter(source_file_filter(affected_files.get(name, ())))
        for name in _released_table_names(store)
    }

    def rewrite_table(name: str) -> DataFrame:
        drop_withdrawn = partial(
            drop_members, members=withdrawn, keys=PARTICIPANT_KEY, unique=True
        )
        return txn.rewrite(name, affected_files[name], drop_withdrawn)

    rewritten = map_concurrently(store.spark, rewrite_table, affected_files)
    after = {
        name: rewritten.get(name, original_df) for name, original_df in before.items()
    }
    removal_log, n_mismatches = _build_removal_log(before, after, withdrawn)
    if n_mismatches:
        raise PurgeMismatchError(
            f"{n_mismatches} participants have wrong row counts in {store.path}"
        )
    file_index.remove_index_entries(txn, affected_files)
    file_index.index_new_parts(txn, table_names, PARTICIPANT_KEY)
    return txn.append(REMOVAL_LOG, removal_log)


def find_files_to_purge(store: TableStore, cohort: DataFrame) -> DataFrame:
    """Return each ``table_name`` and ``data_file`` that a purge would rewrite, by participant."""
    if file_index.INDEX_TABLE not in store.table_names:
        with store.change("indexing") as txn:
            file_index.index_new_parts(
                txn, _participant_table_names(store.table_names), PARTICIPANT_KEY
            )
    return drop_members(store.read(file_index.INDEX_TABLE), cohort, PARTICIPANT_KEY)


def purge_withdrawn(store: TableStore, cohort: DataFrame) -> DataFrame:
    """Delete members who are no longer in the cohort, and return removed row counts per member.

    Only files containing a withdrawn member are read and rewritten, and their row counts are
    validated against the originals before the commit. Superseded files written by this run are then
    deleted. The library does not delete files from earlier runs: until they are gone, every purge
    lists them under ``to_destroy`` and emits a :class:`PurgeUnfinishedWarning`.
    """
    withdrawn, n_withdrawn = materialize_counted(
        drop_members(store.read(MEMBERS), cohort, PARTICIPANT_KEY)
    )
    zero_counts = {
        f"n_{name}": F.lit(0).cast("bigint") for name in _released_table_names(store)
    }
    removal_log = withdrawn.withColumns(zero_counts)
    if n_withdrawn:
        with store.change(f"purge-{store.version + 1}") as txn:
            removal_log = _rewrite_affected_files(txn, withdrawn)
    _clean_up_superseded_files(store)
    return removal_log


def _read_store_version(store: TableStore, path: str) -> int | None:
    """Return the store version pinned in a dated folder, or ``None`` if there is none yet."""
    version_path = f"{path}/{_STORE_VERSION_FILE}"
    return (
        files.read_json(store.spark, version_path)
        if files.exists(store.spark, version_path)
        else None
    )


def _find_resumable_date(
    store: TableStore, studies: Sequence[Study], output: str
) -> date | None:
    """Return the release date of an interrupted run for the current store version, if any."""
    for study in studies:
        release_date = find_incomplete_release_date(
            store.spark, get_study_folder(output, study)
        )
        if (
            release_date
            and _read_store_version(store, release_path(output, study, release_date))
            == store.version
        ):
            return release_date
    return None


def _pin_store_version(store: TableStore, path: str) -> None:
    version = _read_store_version(store, path)
    if version is None and is_complete(store.spark, path):
        raise AlreadyCompleteError(path)
    if version is None:
        files.write_json(store.spark, f"{path}/{_STORE_VERSION_FILE}", store.version)
    elif version != store.version:
        raise FileExistsError(
            f"{path} was begun before the last amendment: choose another date"
        )


def _publish_study(store: TableStore, study: Study, path: str) -> None:
    spark = store.spark
    if is_complete(spark, path):
        return
    run = ReleaseRun(spark, path, study.single_files)
    tables = {
        name: study.own_rows(store.read(name)) for name in _released_table_names(store)
    }
    write_results = map_concurrently(
        spark, lambda name: run.write_table(name, tables[name]), tables
    )
    written_ids = union_by_name(
        df.select("patno") for df in scan_release(spark, f"{path}/tables").values()
    )
    member_ids = study.own_rows(store.read(MEMBERS)).selectExpr(
        "string(patno) AS patno"
    )
    if not drop_members(
        written_ids.distinct(), member_ids, "patno", unique=True
    ).isEmpty():
        raise PurgeMismatchError(
            f"{path} holds rows of people who are not in the cohort"
        )
    run.seal(write_results)


def publish_amended(
    store: TableStore,
    tables: TableSet,
    cohort: DataFrame,
    studies: Sequence[Study],
    output: str,
    release_date: date | None = None,
    markers: Markers | None = None,
) -> dict[str, str]:
    """Sync a stored release with the cohort, and publish a dated text release for each study.

    Stored members of other trials are left unchanged. A folder is marked complete once its row
    counts are validated and it is confirmed to contain only members. Unless consent has changed, a
    rerun resumes incomplete folders, even on a later day if ``release_date`` is omitted. Returns
    the output paths keyed by study name.
    """
    studies_by_name = {study.name: study for study in studies}
    in_studies = F.col("trial").isin(list(studies_by_name))
    cohort = cohort.filter(in_studies).select(*PARTICIPANT_KEY)
    append_new_members(store, tables, cohort, markers)
    purge_withdrawn(store, cohort.union(store.read(MEMBERS).filter(~in_studies)))
    publish_date = (
        release_date or _find_resumable_date(store, studies, output) or date.today()
    )
    paths = {study.name: release_path(output, study, publish_date) for study in studies}
    for path in paths.values():
        _pin_store_version(store, path)
    map_concurrently(
        store.spark,
        lambda name: _publish_study(store, studies_by_name[name], paths[name]),
        paths,
    )
    return paths
