"""Export a release for researchers as one text file per table, plus a packing list.

The dated folder contains only::

    <table>.txt          tab-separated text with a single header row
    _packing_list.txt    per-file statistics, computed from the written files
    _COMPLETE            completion marker, written last

Files are written and verified in a separate staging folder, so researchers never see a part file or
an unverified table, and an interrupted run resumes with the unfinished tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortgate import files
from cohortgate.operators.tablesets import (
    TableSet,
    create_literal_df,
    union_by_name,
    union_with_table_name,
)
from cohortgate.plans.release import (
    ExportMismatchError,
    ReleaseRun,
    get_study_folder,
    find_incomplete_release_date,
)
from cohortgate.plans.studies import Study
from cohortgate.sinks.resumable import (
    COMPLETE_MARKER,
    AlreadyCompleteError,
    Receipt,
    is_complete,
)
from cohortgate.workspace import map_concurrently

PACKING_LIST_FILE = "_packing_list.txt"

_STAGING_DIR = "_preparing"
_PACKING_LIST_SCHEMA = """file_name string, header string, n_rows bigint, n_participants bigint, min_fields int,
    max_fields int, n_bytes bigint"""


def build_packing_list(
    spark: SparkSession, folder: str, key: str = "patno"
) -> DataFrame:
    """Compute statistics for each TSV file in a folder, in a single scan that splits large files.

    ``n_rows`` counts the lines after the ``header``. ``n_participants`` counts the distinct values
    of the ``key`` column, and is null if the file has no such column. ``min_fields`` and
    ``max_fields`` cover all lines, including the header.
    """
    file_names = files.list_names(spark, folder)
    headers = {
        name: files.read_first_line(spark, f"{folder}/{name}") or ""
        for name in file_names
    }

    def read_line_stats(name: str) -> DataFrame:
        columns = headers[name].split("\t")
        key_index = next(
            (i for i, column in enumerate(columns) if column.lower() == key.lower()), -1
        )
        fields = F.split("value", "\t")
        return spark.read.text(
            files.escape_glob(f"{folder}/{name}"), lineSep="\n"
        ).select(
            F.lit(name).alias("file_name"),
            F.col("_metadata.file_size").alias("n_bytes"),
            F.size(fields).alias("n_fields"),
            F.get(fields, key_index).alias("participant"),
            (F.get(fields, key_index) == columns[key_index])
            .cast("int")
            .alias("n_in_header"),
        )

    is_participant_expr = "int(participant <> '') * int(n > n_in_header)"
    header_col = F.map_from_arrays(F.lit(file_names), F.lit(list(headers.values())))[
        F.col("file_name")
    ]
    return (
        union_by_name(map(read_line_stats, file_names))
        .groupBy("file_name", "n_bytes", "participant", "n_in_header")
        .agg(
            *map(
                F.expr,
                ("count(*) AS n", "min(n_fields) AS least", "max(n_fields) AS most"),
            )
        )
        .groupBy("file_name", header_col.alias("header"))
        .agg(
            F.expr("sum(n) - 1 AS n_rows"),
            F.expr(f"sum({is_participant_expr}) AS n_participants"),
            F.min("least").alias("min_fields"),
            F.max("most").alias("max_fields"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )


def _verify(entries: list[dict], receipts: Mapping[str, Receipt], folder: str) -> None:
    actual = {
        e["file_name"]: (e["n_rows"], e["min_fields"], e["max_fields"]) for e in entries
    }
    expected = {
        f"{files.encode_folder_name(name)}.txt": (
            receipt["nrows"],
            receipt["ncols"],
            receipt["ncols"],
        )
        for name, receipt in receipts.items()
    }
    if mismatched := sorted({name for name, _ in actual.items() ^ expected.items()}):
        raise ExportMismatchError(
            f"{folder}: lines or fields are not as written in {mismatched}"
        )


def _format_tsv_line(values: Iterable[object]) -> str:
    fields = (
        "" if value is None else str(value).replace("\t", " ") for value in values
    )
    return "\t".join(fields) + "\n"


def _stage_files(
    spark: SparkSession, tables: TableSet, staging_path: str, key: str
) -> None:
    """Write and verify the files, then store the packing list in the staging completion marker."""
    run = ReleaseRun(spark, staging_path, single_files=True)
    folder = f"{staging_path}/tables"
    receipts = map_concurrently(
        spark, lambda name: run.write_table(name, tables[name]), tables
    )
    packing_list_df = build_packing_list(spark, folder, key)
    entries = [row.asDict() for row in sorted(packing_list_df.collect())]
    _verify(entries, receipts, folder)
    if not files.exists(spark, f"{folder}/{PACKING_LIST_FILE}"):
        text = "".join(
            map(
                _format_tsv_line,
                (packing_list_df.columns, *(entry.values() for entry in entries)),
            )
        )
        files.write_text(spark, f"{folder}/{PACKING_LIST_FILE}", text, checksum=False)
    run.mark_complete(entries)


def _find_incomplete_handover_date(spark: SparkSession, output: str) -> date | None:
    """Return the date of the latest handover to ``output`` if it is incomplete, else None."""
    return find_incomplete_release_date(
        spark, f"{output}/{_STAGING_DIR}", sealed_in=output
    )


def _read_packing_list(spark: SparkSession, staging_path: str) -> DataFrame:
    return create_literal_df(
        spark,
        files.read_json(spark, f"{staging_path}/{COMPLETE_MARKER}"),
        _PACKING_LIST_SCHEMA,
    )


def hand_over(
    tables: TableSet, output: str, release_date: date | None = None, key: str = "patno"
) -> DataFrame:
    """Write cohort-filtered tables to ``<output>/<date>``, one file each; return the packing list.

    If no date is given, an interrupted handover resumes under its original date and a new one uses
    today's. Raises :class:`AlreadyCompleteError` if the handover is already complete.
    """
    spark = next(iter(tables.values())).sparkSession
    date_str = (
        release_date or _find_incomplete_handover_date(spark, output) or date.today()
    ).isoformat()
    staging_path = f"{output}/{_STAGING_DIR}/{date_str}"
    path = f"{output}/{date_str}"
    if is_complete(spark, path):
        raise AlreadyCompleteError(path)
    if not is_complete(spark, staging_path):
        if files.exists(spark, path):
            raise FileExistsError(path)
        _stage_files(spark, tables, staging_path, key)
    if files.exists(spark, f"{staging_path}/tables"):
        files.move(spark, f"{staging_path}/tables", path)
    if not files.exists(spark, f"{path}/{PACKING_LIST_FILE}"):
        raise FileNotFoundError(f"{path} was handed over and has since been removed")
    files.write_text(spark, f"{path}/{COMPLETE_MARKER}", "", checksum=False)
    return _read_packing_list(spark, staging_path)


def hand_over_studies(
    studies: Sequence[Study],
    tables: TableSet,
    output: str,
    release_date: date | None = None,
) -> DataFrame:
    """Run :func:`hand_over` on each study's rows, using the same date for all studies.

    Returns the combined packing lists with a ``trial`` column. When an interrupted run resumes,
    completed studies are skipped.
    """
    spark = next(iter(tables.values())).sparkSession
    folders = {study.name: get_study_folder(output, study) for study in studies}
    incomplete_dates = filter(
        None,
        (_find_incomplete_handover_date(spark, folder) for folder in folders.values()),
    )
    run_date = release_date or max(incomplete_dates, default=date.today())
    tables_by_study = {
        study.name: {name: study.own_rows(df) for name, df in tables.items()}
        for study in studies
    }
    pending = [
        name
        for name, folder in folders.items()
        if not is_complete(spark, f"{folder}/{run_date}")
    ]
    if not pending:
        raise AlreadyCompleteError(f"{output}/*/{run_date}")
    map_concurrently(
        spark,
        lambda name: hand_over(tables_by_study[name], folders[name], run_date),
        pending,
    )
    packing_lists = {
        name: _read_packing_list(spark, f"{path}/{_STAGING_DIR}/{run_date}")
        for name, path in folders.items()
    }
    return union_with_table_name(packing_lists, "trial")
