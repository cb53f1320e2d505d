"""Skew-resistant window computations that do not require all of a key's rows in one task.

A window partitioned by a hot key runs in a single task. Here the rows are first range-partitioned
into sorted ranges of roughly equal size, so that a hot key spans many of them. The window then
runs within each range, and a small aggregate carries its state over from one range to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName
from cohortgate.workspace import reliable_checkpoint

RANGE_COLUMN = "_range"


def in_ranges(
    df: DataFrame, order: Sequence[ColumnOrName], ranges: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df``, recording each row's partition id in ``_range``.

    The boundaries are sampled, so the result is checkpointed to keep them stable across later uses
    and task retries. Spark chooses the number of partitions unless ``ranges`` is given.
    """
    partitioned = (
        df.repartitionByRange(ranges, *order)
        if ranges
        else df.repartitionByRange(*order)
    )
    return reliable_checkpoint(
        partitioned.sortWithinPartitions(*order).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )


def _with_range_carryover(
    ranged_df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Add the struct ``_carried``: each value aggregated over the key's rows in earlier ranges."""
    prior_ranges = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_aggs = F.struct(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    prior_aggs = F.struct(
        *(
            agg_func(F.col("_own")[name]).over(prior_ranges).alias(name)
            for name in values
        )
    )
    carryover_df = (
        ranged_df.groupBy(*keys, RANGE_COLUMN)
        .agg(range_aggs.alias("_own"))
        .select(
            *keys,
            RANGE_COLUMN,
            F.when(F.count("*").over(prior_ranges) > 0, prior_aggs).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    # Only a range's first key can start in an earlier range, so at most one row per range is broadcast.
    return ranged_df.join(F.broadcast(carryover_df), [*keys, RANGE_COLUMN], "left")


def with_lag(
    ranged_df: DataFrame, keys: Sequence[str], order: str, column: str, name: str
) -> DataFrame:
    """Add the value of ``column`` from the key's previous row as ``name``, equivalent to ``lag``.

    ``ranged_df`` must come from :func:`in_ranges` by ``keys`` and ``order``, which together must
    uniquely identify a row.
    """
    row = F.struct(F.col(order).alias("place"), F.col(column).alias("value"))
    range_window = Window.partitionBy(*keys, RANGE_COLUMN).orderBy(order)
    previous_value = F.coalesce(F.lag(row).over(range_window), "_carried.row")["value"]
    with_carryover = _with_range_carryover(ranged_df, keys, {"row": row}, F.max)
    return with_carryover.withColumn(name, previous_value).drop("_carried")


def with_running_totals(
    ranged_df: DataFrame, keys: Sequence[str], order: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each amount's cumulative sum per key, including the current row; see :func:`with_lag`."""
    range_window = Window.partitionBy(*keys, RANGE_COLUMN).orderBy(order)
    totals = {
        name: F.sum(amount).over(range_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, amount in amounts.items()
    }
    return (
        _with_range_carryover(ranged_df, keys, amounts, F.sum)
        .withColumns(totals)
        .drop("_carried")
    )


def with_running_total(
    ranged_df: DataFrame, keys: Sequence[str], order: str, amount: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of a single amount; see :func:`with_running_totals`."""
    return with_running_totals(ranged_df, keys, order, {name: amount})
