"""Write a Parquet table that is globally sorted when its files are read in name order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName
from cohortgate.operators.tablesets import create_literal_df

# Spark pads part numbers to five digits, so beyond this limit file names would sort out of order.
MAX_FILES = 100_000


def write_sorted(
    df: DataFrame,
    path: str,
    sort_columns: Sequence[ColumnOrName],
    n_files: int | None = None,
) -> DataFrame:
    """Write the rows in sorted order, then read them back with a global row number, ``row_no``.

    Each task sorts and writes one range partition. The row number is derived from the row's index
    in its file and the row counts of the preceding files, which avoids a single-partition stage.
    """
    spark = df.sparkSession
    if n_files and n_files > MAX_FILES:
        raise ValueError(
            f"the names of more than {MAX_FILES} files would not sort in order"
        )
    if (n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))) > MAX_FILES:
        n_files = MAX_FILES
    partitioned = (
        df.repartitionByRange(n_files, *sort_columns)
        if n_files
        else df.repartitionByRange(*sort_columns)
    )
    partitioned.sortWithinPartitions(*sort_columns).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)

    written = spark.read.schema(df.schema).parquet(path)
    indexed = written.selectExpr(
        "*", "_metadata.file_name _file", "_metadata.row_index _index"
    )
    # One row per file, so at most MAX_FILES are collected and broadcast.
    row_counts = dict(sorted(indexed.groupBy("_file").count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=1))
    offsets_df = create_literal_df(
        spark,
        [{"_file": name, "_first": offset} for name, offset in offsets],
        "_file string, _first long",
    )
    return indexed.join(F.broadcast(offsets_df), "_file").selectExpr(
        "_first + _index AS row_no", "* EXCEPT (_file, _index, _first)"
    )
