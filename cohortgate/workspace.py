"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortgate import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_intermediate_folders: dict[str, str] = {}
_intermediate_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortgate-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, path: str | None, label: str) -> str:
    """Return ``path`` if set, or a new path in the shared folder that is kept after the run."""
    return path or f"{get_shared_folder(spark)}/{files.make_unique_name(label)}"


def _get_intermediate_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _intermediate_folders:
        _intermediate_folders[shared_folder] = files.make_temporary_folder(
            spark, shared_folder
        )
    return _intermediate_folders[shared_folder]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads from it.

    Downstream plans scan the files, so they get accurate size statistics and column pruning. The
    table lasts at most until the application ends.
    """
    spark = df.sparkSession
    path = f"{_get_intermediate_folder(spark)}/{files.make_unique_name('table')}"
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _intermediate_tables[materialized_df] = path
    return materialized_df


def discard(*tables: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed, ignoring other DataFrames."""
    for table in tables:
        if path := _intermediate_tables.pop(table, None):
            files.delete_owned_path(table.sparkSession, path)


def materialize_counted(df: DataFrame, per_row: str = "1") -> tuple[DataFrame, int]:
    """Materialize ``df`` and sum the numeric or boolean SQL expression ``per_row`` in one pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"coalesce(sum(bigint({per_row})), 0) AS n"))
    )
    return materialized_df, observation.get["n"]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably. Unlike :func:`materialize`, this keeps partitions and order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run an independent Spark action per item concurrently, so small jobs use idle executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run different actions with :func:`map_concurrently`, returning results in argument order."""
    return list(
        map_concurrently(
            spark, lambda index: actions[index](), range(len(actions))
        ).values()
    )
