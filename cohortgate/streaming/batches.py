"""Apply micro-batches to stored tables with exactly-once semantics.

Edits and forms arrive up to a year late and none may be dropped, so state cannot be evicted with a
watermark. Job state is therefore kept on disk rather than in executor memory, and each micro-batch
is reduced before it is shuffled or stored. When a key roughly follows arrival order, history is
stored as a Parquet table sorted by that key, and each batch reads only the key ranges it overlaps.
Other jobs use :mod:`cohortgate.streaming.keyed`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from operator import or_
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, DateType, StructType

from cohortgate.operators.joins import drop_members
from cohortgate.sinks.store import Transaction, TableStore

Trigger = Mapping[str, Any] | None

MAX_BATCH_BYTES = 64 * 2**30
# A batch that covers more range buckets than this falls back to a single min-to-max range.
_MAX_RANGE_BUCKETS = 48

_setting_lock = Lock()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files under a folder, splitting any backlog into size-limited batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(folder, recursiveFileLookup=True)


@contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the session config. Queries started in the block keep the overrides."""
    with _setting_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def override_state_partitions(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Permanently set the number of state store partitions for a query started in the block.

    The default is one per shuffle partition, which may be thousands more than a small state needs.
    """
    return starting_with(spark, {"spark.sql.shuffle.partitions": n_partitions})


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[Transaction, DataFrame], Any],
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch in a single store transaction.

    Spark may replay the last batch after a restart; batches that are already committed are detected
    by batch ID and skipped. By default the query processes the available data and terminates.
    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``.
    """
    store = TableStore(stream.sparkSession, path)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed = next(
            (name for name in reversed(store.batches) if name.startswith("batch-")),
            None,
        )
        if last_committed and batch_id <= int(last_committed.removeprefix("batch-")):
            # Stateful operators upstream commit their state only if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with store.change(f"batch-{batch_id}", forget=last_committed) as txn:
            process_batch(txn, batch)

    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _range_bucket_expr(value_expr: str, data_type: DataType) -> str:
    """Return a SQL expression that buckets dates by quarter and IDs into fixed-width ranges."""
    return (
        f"trunc({value_expr}, 'quarter')"
        if data_type == DateType()
        else f"{value_expr} DIV 65536"
    )


def build_range_filter(
    df: DataFrame, column: str, lower_expr: str = "", upper_expr: str = ""
) -> Column:
    """Build a predicate that restricts a stored ``column`` to the value ranges found in ``df``.

    ``lower_expr`` and ``upper_expr`` are optional SQL expressions over ``df`` that define a range
    per row. The bounds are pushed down to the Parquet scan, and a late row adds only its own range
    to the read. The column must be a date or a number, because Spark does not push down filters on
    ``timestamp_ntz`` columns to Parquet.
    """
    lower_expr = lower_expr or column
    upper_expr = upper_expr or column
    data_type = df.selectExpr(lower_expr).schema[0].dataType
    bounds = F.expr(f"string(min({lower_expr}))"), F.expr(f"string(max({upper_expr}))")
    ranges = (
        df.groupBy(F.expr(_range_bucket_expr(lower_expr, data_type)))
        .agg(*bounds)
        .take(_MAX_RANGE_BUCKETS + 1)
    )
    if len(ranges) > _MAX_RANGE_BUCKETS:
        ranges = df.agg(*bounds).collect()
    predicates = (
        F.col(column).between(*(F.lit(bound).cast(data_type) for bound in row[-2:]))
        for row in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def append_if_absent(
    txn: Transaction,
    table_name: str,
    rows: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    within: Column | None = None,
) -> DataFrame:
    """Deduplicate ``rows``, append those whose keys are not yet in the table, and return them.

    Rows with equal keys must be exact duplicates. The first key should roughly follow arrival
    order. ``within`` is an optional precomputed :func:`build_range_filter` predicate on that key.
    """

    def sort_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*partition_by, keys[0])

    new_rows = rows.dropDuplicates(list(keys))
    if table_name in txn.store.table_names:
        existing_rows = txn.store.read(table_name).filter(
            build_range_filter(rows, keys[0]) if within is None else within
        )
        new_rows = drop_members(new_rows, existing_rows, keys, unique=True)
    appended_rows = txn.append(table_name, sort_partitions(new_rows), partition_by)
    txn.fold(table_name, sort_partitions, partition_by)
    return appended_rows
