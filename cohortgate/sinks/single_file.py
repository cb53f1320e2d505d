"""Write a table of any size as one text file, without routing it through one task or the driver.

Tasks write part files in parallel as usual, and the parts are then concatenated in the file system.
HDFS relinks their blocks; on a mounted file system, tasks copy each part to its byte offset in the
output file in parallel. The file is renamed once it is complete, and the parts are deleted.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from cohortgate import files

Result = TypeVar("Result")

# Approximate number of bytes copied per task.
TASK_BYTES = 256 * 2**20

# Header file name, chosen to sort before Spark's part file names.
_HEAD = "head"


def _copy_parts_to_offsets(
    spark: SparkSession, folder: str, sizes: Mapping[str, int], name: str
) -> None:
    """Copy each part to its byte offset in the output file. Task retries are idempotent."""
    root = files.parse_path(spark, folder)[2]
    total_bytes = sum(sizes.values())
    target = f"{root}/{name}"
    with open(target, "xb") as output_file:
        output_file.truncate(total_bytes)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open(f"{root}/{row['part']}", "rb") as part_file, open(
                target, "r+b"
            ) as output_file:
                output_file.seek(row["offset"])
                shutil.copyfileobj(part_file, output_file)
                output_file.flush()
                os.fsync(output_file.fileno())
                yield pa.record_batch([[part_file.tell()]], ["n_bytes"])

    offsets = list(accumulate(sizes.values(), initial=0))[:-1]
    offsets_df = spark.createDataFrame(
        pa.table({"part": list(sizes), "offset": offsets})
    )
    n_tasks = min(len(sizes), total_bytes // TASK_BYTES + 1)
    copied_bytes = (
        offsets_df.repartition(n_tasks)
        .mapInArrow(copy_parts, "n_bytes long")
        .groupBy()
        .sum()
        .first()[0]
    )
    if copied_bytes != total_bytes:
        raise OSError(
            f"{folder}: {copied_bytes} bytes were joined instead of {total_bytes}"
        )


def write_single_file(
    spark: SparkSession, path: str, header: str, write_parts: Callable[[str], Result]
) -> Result:
    """Write ``header`` to ``path``, followed by the files from ``write_parts`` in name order.

    ``write_parts`` is called with a new staging folder. The write is atomic and never overwrites
    an existing file. Object stores support neither concatenation nor in-place writes, so on those
    this fails before anything is written.
    """
    supports_concat = files.can_concatenate(spark, path)
    if not supports_concat and files.parse_path(spark, path)[0] != "file":
        raise OSError(f"{path}: a single file needs HDFS or a mounted file system")
    if files.exists(spark, path):
        raise FileExistsError(path)
    folder = files.make_staging_path(path)
    name = "_whole"
    result = write_parts(folder)
    files.write_text(spark, f"{folder}/{_HEAD}", header)
    sizes = {
        part: size for part, size in files.get_file_sizes(spark, folder).items() if size
    }
    if supports_concat:
        files.concatenate(
            spark, [f"{folder}/{part}" for part in sizes], f"{folder}/{name}"
        )
    else:
        _copy_parts_to_offsets(spark, folder, sizes, name)
    files.move(spark, f"{folder}/{name}", path)
    files.delete_owned_path(spark, folder)
    return result
