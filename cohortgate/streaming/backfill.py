"""Backfill a streaming job from stored tables: full history first, then only new rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortgate import files
from cohortgate.streaming.batches import MAX_BATCH_BYTES, read_parquet_stream
from cohortgate.workspace import map_concurrently

NUM_BATCHES = 3

_FILE_KEY = ["_file", "_size", "_modified"]
_SOURCE_FILES_SCHEMA = "_file string, _size long, _modified timestamp, _rows long"


def _with_file_metadata(table: DataFrame) -> DataFrame:
    return table.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_size AS _size",
        "_metadata.file_modification_time AS _modified",
        "_metadata.row_index AS _row",
    )


def _assign_batches(
    table: DataFrame, new_files: DataFrame, max_bytes: float
) -> DataFrame:
    """Split the rows of ``new_files`` into consecutive batches.

    The unpartitioned windows process only one row per file.
    """
    running_window = Window.orderBy("_modified", "_file")
    global_window = Window.partitionBy()
    n_batches = F.greatest(
        F.lit(NUM_BATCHES), F.ceil(F.sum("_size").over(global_window) / max_bytes)
    )
    file_offsets = new_files.select(
        "_file",
        (F.sum("_rows").over(running_window) - F.col("_rows")).alias("_before"),
        (F.sum("_rows").over(global_window) / n_batches).alias("_each"),
    )
    rows = _with_file_metadata(table).join(file_offsets, "_file")
    return rows.selectExpr(
        *table.columns, "floor((_before + _row) / _each) AS instalment"
    )


def _stage_new_rows(
    table: DataFrame, pending_dir: str, landing_dir: str, max_bytes: float
) -> None:
    """Stage the rows that no previous run has staged, along with a listing of the source files."""
    spark = table.sparkSession
    n_runs = files.count_numbered_files(spark, pending_dir)
    staging_dir = files.make_staging_path(f"{pending_dir}/{n_runs + 1}")
    current_files = (
        _with_file_metadata(table)
        .groupBy(*_FILE_KEY)
        .agg((F.max("_row") + 1).alias("_rows"))
    )
    previous_files = current_files.limit(0)
    if n_runs:
        previous_files = spark.read.schema(_SOURCE_FILES_SCHEMA).parquet(
            f"{pending_dir}/{n_runs}/files"
        )
        if current_files.join(previous_files, _FILE_KEY, "left_anti").isEmpty():
            return
    current_files.write.parquet(f"{staging_dir}/files")
    current_files = spark.read.schema(_SOURCE_FILES_SCHEMA).parquet(
        f"{staging_dir}/files"
    )
    if (
        n_runs
        and not previous_files.join(current_files, _FILE_KEY, "left_anti").isEmpty()
    ):
        # A source file was rewritten, so fall back to a row-level diff to find the new rows.
        staged_paths = [
            landing_dir,
            *(f"{pending_dir}/{run}/rows" for run in range(1, n_runs + 1)),
        ]
        staged_rows = spark.read.schema(table.schema).parquet(
            *staged_paths, recursiveFileLookup=True
        )
        rows = table.exceptAll(staged_rows).withColumn("instalment", F.lit(0))
    else:
        rows = _assign_batches(
            table, current_files.join(previous_files, _FILE_KEY, "left_anti"), max_bytes
        )
    rows.write.partitionBy("instalment").parquet(f"{staging_dir}/rows")
    files.move(spark, staging_dir, f"{pending_dir}/{n_runs + 1}")


def backfill(
    tables: Sequence[DataFrame],
    folder: str,
    start_query: Callable[..., StreamingQuery],
    max_bytes: float = MAX_BATCH_BYTES,
) -> None:
    """Feed unprocessed rows to a streaming job in batches, running the job after each batch.

    The tables must be Parquet file scans, and ``start_query`` receives one stream per table.
    Batches follow arrival order, so each covers only a narrow range of history. Each run terminates
    and the next resumes from its checkpoint, so an interrupted backfill continues where it stopped.

    The rows are split into ``NUM_BATCHES`` batches, or more to keep each within ``max_bytes``. For
    a job that reloads its state on every start, pass infinity to avoid the extra restarts.
    """
    spark = tables[0].sparkSession
    moves_by_batch: dict[int, list[tuple[str, str]]] = {0: []}

    def prepare_stream(index: int) -> DataFrame:
        pending_dir = f"{folder}/waiting/{index}"
        landing_dir = f"{folder}/landing/{index}"
        files.make_folder(spark, landing_dir)
        _stage_new_rows(tables[index], pending_dir, landing_dir, max_bytes)
        for run in files.list_names(spark, pending_dir):
            for partition in files.list_names(spark, f"{pending_dir}/{run}/rows"):
                batch_no = int(partition.removeprefix("instalment="))
                move = (
                    f"{pending_dir}/{run}/rows/{partition}",
                    f"{landing_dir}/{run}-{batch_no}",
                )
                moves_by_batch.setdefault(batch_no, []).append(move)
        return read_parquet_stream(spark, landing_dir, tables[index].schema)

    streams = map_concurrently(spark, prepare_stream, range(len(tables)))
    for batch_no in sorted(moves_by_batch):
        for source, target in moves_by_batch[batch_no]:
            files.move(spark, source, target)
        start_query(*streams.values()).awaitTermination()
