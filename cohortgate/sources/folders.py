"""Distributed listing and reading of arbitrarily large folders.

Spark's file sources collect every path on the driver, skip empty files and names that start with
``_`` or ``.``, and cannot open a name containing a colon. Here a listing is a regular DataFrame:
it can be joined against an earlier listing so that only the required files are opened, either
whole or in splits.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cohortgate import files
from cohortgate.operators.tablesets import create_literal_df, union_by_name
from cohortgate.sources import folder_tasks
from cohortgate.workspace import materialize, materialize_counted

cloudpickle.register_pickle_by_value(folder_tasks)

# Target bytes per task, and the estimated cost in bytes of opening a file.
TASK_BYTES, OPENING_BYTES = 64 * 2**20, 2**15
# Directory sizes are skewed, so schedule several tasks per core.
_TASKS_PER_CORE = 2
_LISTING_SCHEMA = from_arrow_schema(folder_tasks.ENTRY)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning the relative ``file_path``, ``n_bytes`` and ``modified``.

    The tree is traversed breadth-first. Each level's directories are distributed across tasks and
    the result is materialized. Metadata lookups for very large directories are also distributed.
    No files are opened and no paths are collected to the driver.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    root = folder_tasks.folder_at(*files.parse_path(spark, folder))
    list_fn = partial(folder_tasks.list_directories, root)
    max_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    directories = create_literal_df(spark, [{"file_path": ""}], "file_path string")
    n_directories = 1
    levels = []
    while n_directories:
        partitioned = directories.repartition(min(n_directories, max_tasks))
        level, n_directories = materialize_counted(
            partitioned.mapInArrow(list_fn, _LISTING_SCHEMA), "is_folder"
        )
        directories = level.where("is_folder").select("file_path")
        levels.append(level)
    listing = union_by_name(levels).where("NOT is_folder")
    missing_metadata = listing.where("n_bytes IS NULL")
    if not missing_metadata.isEmpty():
        partitioned = missing_metadata.repartition(max_tasks, "file_path")
        with_metadata = partitioned.mapInArrow(
            partial(folder_tasks.measure_files, root), _LISTING_SCHEMA
        )
        listing = listing.where("n_bytes IS NOT NULL").union(materialize(with_metadata))
    return listing.drop("is_folder")


def list_single_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return a one-row listing for a file, with the same schema as :func:`list_files`."""
    n_bytes, modified_micros = folder_tasks.folder_at(
        *files.parse_path(spark, folder)
    ).measure(name)
    row = {"file_path": name, "n_bytes": n_bytes, "micros": modified_micros}
    listing = create_literal_df(
        spark, [row], "file_path string, n_bytes long, micros long"
    )
    return listing.selectExpr(
        "file_path", "n_bytes", "timestamp_micros(micros) AS modified"
    )


def _plan_read_tasks(listing: DataFrame) -> tuple[int, int]:
    """Return the number of tasks and the bytes per task for reading the listed files."""
    total_bytes = listing.selectExpr(
        f"coalesce(sum(n_bytes + {OPENING_BYTES}), 0)"
    ).first()[0]
    n_cores = min(
        listing.sparkSession.sparkContext.defaultParallelism,
        total_bytes // OPENING_BYTES,
    )
    n_tasks = max(total_bytes // TASK_BYTES + 1, n_cores)
    return n_tasks, total_bytes // n_tasks + 1


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read the listed files into ``file_path``, ``modified``, and ``content`` or ``problem``.

    The files are reopened each time the result is evaluated, and each must fit in a task's memory.
    """
    root = folder_tasks.folder_at(*files.parse_path(listing.sparkSession, folder))
    read_fn, (n_tasks, _) = partial(folder_tasks.read_files, root), _plan_read_tasks(
        listing
    )
    return (
        listing.select("file_path", "n_bytes", "modified")
        .repartition(n_tasks, "file_path")
        .sortWithinPartitions("file_path")
        .mapInArrow(read_fn, from_arrow_schema(folder_tasks.CONTENT))
    )


def read_lines(listing: DataFrame, folder: str) -> DataFrame:
    """Read each ``line`` of each listed ``file``, along with the ``start`` offset of its split.

    Files of any size and name are divided into splits of at most
    ``spark.sql.files.maxPartitionBytes``, which are distributed across tasks as DataFrame rows.
    A split's lines are contiguous and ordered. If its file is missing, inaccessible or has changed
    since it was listed, a blank line with that ``problem`` follows, and the file's other lines
    must not be trusted.
    """
    spark = listing.sparkSession
    n_tasks, bytes_per_task = _plan_read_tasks(listing)
    split_bytes = min(bytes_per_task, spark._jconf.filesMaxPartitionBytes())
    splits = listing.where("n_bytes > 0").selectExpr(
        "file_path",
        "n_bytes",
        "unix_seconds(modified) AS second",
        f"explode(sequence(0L, n_bytes - 1, {split_bytes}L)) AS start",
    )
    read_fn = partial(
        folder_tasks.read_lines,
        folder_tasks.folder_at(*files.parse_path(spark, folder)),
    )
    return (
        splits.selectExpr("*", f"least(start + {split_bytes}, n_bytes) AS stop")
        .repartition(n_tasks)
        .mapInArrow(read_fn, from_arrow_schema(folder_tasks.LINE))
        .selectExpr("file", "start", "problem", "string(line) AS line")
    )
