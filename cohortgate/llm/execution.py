"""Helpers for distributing rows and models to the corpus operators' Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortgate.functions.columns import ColumnOrName
from cohortgate.llm.arrays import (
    SLICE_BYTES,
    Batches,
    rows_to_batches,
    batches_to_rows,
    iter_text_chunks,
)

Built = TypeVar("Built")

MIN_DOC_ID = -(2**63)
# Both the executor and its Python worker buffer a few batches outside Spark-managed memory.
BATCH_BYTES = 2**23
RANGE_BYTES = 2**27


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the :func:`sanitize_text` result, to avoid column conflicts."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size. It is not restored, as a plan may run much later."""
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS. An idle worker would otherwise hold its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build a column function that applies ``kernel`` to sanitized texts in ``max_bytes`` chunks.

    Any extra columns are sliced to the same rows and passed to the kernel.
    """
    _limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, max_bytes)
        results = [
            kernel(*(column[chunk] for column in (texts, *extra_columns)))
            for chunk in chunks
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return lambda text, *extra_columns: apply_in_chunks(
        sanitize_text(text), *extra_columns
    )


def map_batches(
    df: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a capped batch size, for DataFrames with large rows."""
    _limit_arrow_batch_size(df.sparkSession)

    def map_and_release_memory(batches: Batches) -> Batches:
        yield from step(batches)
        _release_memory()

    return df.mapInArrow(map_and_release_memory, schema)


def map_partition_rows(
    df: DataFrame,
    step: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    size: int = 4096,
) -> DataFrame:
    """Apply ``step`` to each partition's rows and emit the results in batches of ``size``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(
        df,
        lambda batches: rows_to_batches(
            step(batches_to_rows(batches)), arrow_schema, size
        ),
        schema,
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a function that tasks call to get ``factory(*args)``, built once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size, such as model weights.
    """
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["parts"])
        return cache["built"]

    return get_or_create


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_sort_key() -> Column:
    """``doc_id`` as a number that is never null: a row without an id comes first."""
    return F.coalesce("doc_id", F.lit(MIN_DOC_ID))


def _estimate_num_ranges(docs: DataFrame) -> int:
    """Return the shuffle partition count, or more if plan statistics show large source tables."""
    leaves = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    known_bytes = sum(
        size for size in sizes if size < docs.sparkSession._jconf.defaultSizeInBytes()
    )
    return max(get_shuffle_partitions(docs.sparkSession), known_bytes // RANGE_BYTES)


def compute_id_ranges(docs: DataFrame) -> tuple[Column, int]:
    """Split the ids into ascending, roughly equal ranges of up to about ``RANGE_BYTES`` of input.

    Returns a struct column and the number of ranges. The struct holds each row's range ``number``
    and whether the row has that range's ``lowest`` id. Only ids are scanned to compute the bounds,
    which are then constants, so a retried task sees the same ranges.
    """
    ids = docs.select(id_sort_key().alias("id"))
    partitioned_ids = ids.repartitionByRange(_estimate_num_ranges(docs), "id")
    min_id_rows = (
        partitioned_ids.groupBy(F.spark_partition_id())
        .agg(F.min("id").alias("id"))
        .collect()
    )
    lower_bounds = np.sort([row.id for row in min_id_rows] or [MIN_DOC_ID])

    @F.arrow_udf("number int, lowest boolean")
    def assign_range(column: pa.Array) -> pa.Array:
        values = column.to_numpy()
        range_indices = np.searchsorted(lower_bounds[1:], values, "right").astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [range_indices, lower_bounds[range_indices] == values], ["number", "lowest"]
        )

    return assign_range(id_sort_key()), len(lower_bounds)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it ends, for steps that materialize results."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
