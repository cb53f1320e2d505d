"""RocksDB-backed keyed state, for jobs whose batches update keys from anywhere in their history.

The state is a streaming aggregation in update mode. Tasks partially aggregate their rows before the
shuffle, each key stores only a few values however often it recurs, and a batch reads and logs only
the keys it updates.

An aggregation alone cannot expose a key's previous value or propagate a value to another key. A job
therefore writes its results to a :class:`StateFeedback` stream, which the same aggregation consumes
in the next batch. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortgate import files
from cohortgate.sinks.store import Transaction
from cohortgate.streaming.batches import Trigger, start_foreach_batch, starting_with
from cohortgate.workspace import discard, materialize_counted

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the batch's changelog on commit; full snapshots are taken in the background.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's store preallocates megabytes of disk on every start, even if empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


class StateFeedback:
    """A stream of rows that a job feeds back into its own state, with at-least-once delivery.

    Rows may be duplicated after a restart, so use only idempotent aggregates such as min or max.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._folder = f"{path}/feedback"
        files.make_folder(spark, self._folder)
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def send(self, df: DataFrame) -> None:
        """Append rows to the feedback stream. Columns missing from ``df`` are read as null."""
        df.write.mode("append").parquet(self._folder)


def start_stateful_aggregation(
    state: DataFrame,
    condition: str,
    path: str,
    process_batch: Callable[[Transaction, DataFrame], Any],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Run a RocksDB-backed aggregation, passing matching updated rows to ``process_batch``.

    ``condition`` is the SQL predicate that updated rows must match. By default this processes all
    available data, including feedback, and returns the stopped query. With a ``processingTime``
    trigger the query keeps running. Triggers that snapshot their input at startup are rejected,
    because each batch must see the previous batch's feedback.
    """
    if trigger and set(trigger) != {"processingTime"}:
        raise ValueError(
            "a job with keyed state takes a processingTime trigger, or none"
        )

    def process_matching_rows(txn: Transaction, updates: DataFrame) -> None:
        rows, n_rows = materialize_counted(updates.filter(condition))
        if n_rows:
            process_batch(txn, rows)
        discard(rows)

    with starting_with(state.sparkSession, ROCKSDB_SETTINGS):
        effective_trigger = trigger or {"processingTime": "0 seconds"}
        query = start_foreach_batch(
            state, path, process_matching_rows, effective_trigger, "update"
        )
    if not trigger:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query
