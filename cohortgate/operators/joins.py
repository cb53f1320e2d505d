"""Skew-resistant joins and per-key aggregations.

Adaptive query execution (AQE) splits a skewed join partition, but only on the side whose unmatched
rows are kept (either side of an inner join), and only if both sides come directly from a shuffle.
These helpers preserve that plan shape. AQE detects skew by input size, so it misses a key that is
frequent on both sides and produces a huge output; :func:`join_in_lots` salts those keys. Null keys
never match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import all_not_null, as_name_list, quoted
from cohortgate.workspace import materialize, materialize_counted

JoinKeys = str | Sequence[str]
Join = Callable[[DataFrame, DataFrame, JoinKeys], DataFrame]

BROADCAST_BYTES = 64 * 2**20
PAIRS_PER_TASK = 1_000_000
# Up to this many matches per row, the join fan-out costs little more than the row itself.
FEW_PARTNERS = 32

_MORE_THAN_ALL_PARTITIONS = 10_000_000
_MOST_LOT_TASKS = 100_000


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``df`` from the planner without moving any rows.

    Spark does not split a hot key in a join that reuses the previous operator's partitioning, or
    whose partitioning the next operator reuses. Call this between two operators on the same key.
    """
    return df.coalesce(_MORE_THAN_ALL_PARTITIONS)


def measured(lookup: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a flat lookup table and hint a broadcast join if small, else a sort-merge join.

    Use this for joins to exploded rows. Spark's size estimates ignore the effect of ``explode``,
    so without a hint it might broadcast the exploded side.
    """
    string_columns = (
        quoted(name) for name, dtype in lookup.dtypes if dtype == "string"
    )
    size_exprs = [
        str(16 * len(lookup.columns)),
        *(f"coalesce(octet_length({c}), 0)" for c in string_columns),
    ]
    materialized, n_bytes = materialize_counted(lookup, " + ".join(size_exprs))
    return (
        F.broadcast(materialized)
        if n_bytes <= max_bytes
        else materialized.hint("merge")
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Usually far too high for joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def aggregate_by_key(df: DataFrame, keys: JoinKeys, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per non-null key, for use as the lookup side of a join."""
    grouped = df.filter(all_not_null(keys)).groupBy(*map(quoted, as_name_list(keys)))
    return hide_partitioning(grouped.agg(*aggregates))


def distinct_keys(df: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the distinct non-null keys of ``df``, for use as the lookup side of a join."""
    non_null_keys = df.filter(all_not_null(keys)).selectExpr(
        *map(quoted, as_name_list(keys))
    )
    return hide_partitioning(non_null_keys.distinct())


def _filter_by_membership(
    rows: DataFrame, members: DataFrame, keys: JoinKeys, how: str, unique: bool
) -> DataFrame:
    filtered = rows.join(
        members if unique else distinct_keys(members, keys), as_name_list(keys), how
    )
    return filtered.selectExpr(*map(quoted, rows.columns))


def keep_members(
    rows: DataFrame, members: DataFrame, keys: JoinKeys, unique: bool = False
) -> DataFrame:
    """Semi-join: return the rows whose key occurs in ``members``, without duplicating any.

    Set ``unique`` if the keys of ``members`` are already unique, to skip the deduplication shuffle.
    """
    return _filter_by_membership(rows, members, keys, "left_semi", unique)


def drop_members(
    rows: DataFrame, members: DataFrame, keys: JoinKeys, unique: bool = False
) -> DataFrame:
    """Anti-join: return rows whose key is null or not in ``members``; see :func:`keep_members`."""
    return _filter_by_membership(rows, members, keys, "left_anti", unique)


def flag_membership(
    rows: DataFrame, members: DataFrame, keys: JoinKeys, name: str
) -> DataFrame:
    """Add a non-null boolean column ``name`` indicating whether the row's key is in ``members``."""
    member_keys = distinct_keys(members, keys).selectExpr("*", "true AS _found")
    return rows.join(member_keys, as_name_list(keys), "left").selectExpr(
        *map(quoted, rows.columns), f"_found IS NOT NULL AS {quoted(name)}"
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], pairs_per_task: int
) -> tuple[DataFrame, int]:
    """Return the keys with too many row pairs for one task, and the total number of tiles.

    Each key has a salt bucket count for either side. A tile is one left and one right bucket.
    """
    right_counts = aggregate_by_key(right, keys, F.count("*").alias("_right")).filter(
        f"_right > {FEW_PARTNERS}"
    )
    left_counts = aggregate_by_key(
        keep_members(left, right_counts, keys), keys, F.count("*").alias("_left")
    )
    # Use square tiles where both sides allow it, to minimise row replication.
    bucket_counts = left_counts.join(right_counts, keys).selectExpr(
        *map(quoted, keys),
        f"ceil(double(_left) * _right / {pairs_per_task}) AS _tiles",
        f"least(ceil(_left / sqrt({pairs_per_task})), _tiles) AS _left_lots",
        "ceil(_tiles / _left_lots) AS _right_lots",
        "_left",
    )
    hot_keys = bucket_counts.filter(f"_tiles > 1 AND _left > {FEW_PARTNERS}").drop(
        "_tiles", "_left"
    )
    return materialize_counted(hot_keys, "_left_lots * _right_lots")


def _salt_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], side: str, other: str
) -> DataFrame:
    """Assign each hot-key row a salt for ``side`` and replicate it for every salt of ``other``."""
    # Salting by stored file position spreads even duplicate rows and is deterministic on retries.
    materialized = materialize(rows.join(hot_keys, keys))
    row_position = "xxhash64(_metadata.file_path) % 1000003 + _metadata.row_index"
    salted = materialized.withColumn(
        f"_{side}_lot", F.expr(f"pmod({row_position}, _{side}_lots)")
    )
    other_salts = F.expr(f"explode(sequence(0, _{other}_lots - 1))")
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = salted.repartition(n_partitions, *map(quoted, keys), f"_{side}_lot")
    return repartitioned.withColumn(f"_{other}_lot", other_salts).drop(
        "_left_lots", "_right_lots"
    )


def join_in_lots(left: DataFrame, right: DataFrame, keys: JoinKeys) -> DataFrame:
    """Run a salted inner join that limits each task to about ``PAIRS_PER_TASK`` pairs per key.

    Keys are counted on both sides. The rows of each key that is frequent on both are split into
    salt buckets, and each pair of a left and a right bucket (a tile) is joined separately.
    """
    keys = as_name_list(keys)
    hot_keys, n_tiles = _find_hot_keys(left, right, keys, PAIRS_PER_TASK)
    if not n_tiles:
        return left.join(right, keys)
    salted_keys = [*keys, "_left_lot", "_right_lot"]
    # An explicit partition count stops AQE from coalescing the small tiles back together.
    repartition_args = min(n_tiles, _MOST_LOT_TASKS), *map(quoted, salted_keys)
    salted_left = _salt_hot_keys(left, hot_keys, keys, "left", "right").repartition(
        *repartition_args
    )
    salted_right = _salt_hot_keys(right, hot_keys, keys, "right", "left").repartition(
        *repartition_args
    )
    salted_matches = (
        salted_left.hint("merge")
        .join(salted_right, salted_keys)
        .drop(*salted_keys[-2:])
    )
    unsalted_matches = left.join(
        hide_partitioning(drop_members(right, hot_keys, keys, unique=True)), keys
    )
    return unsalted_matches.union(salted_matches)


def plain_join(left: DataFrame, right: DataFrame, keys: JoinKeys) -> DataFrame:
    return left.join(right, as_name_list(keys))


def choose_join_strategy(df: DataFrame, *keys: JoinKeys) -> Join:
    """Choose the inner join function for joining ``df`` to any other table on any of ``keys``.

    Scans ``df`` once and returns :func:`join_in_lots` only if it has a frequent key.
    """
    key_hashes = (
        F.when(
            all_not_null(join_key),
            F.xxhash64(F.lit(index), *map(quoted, as_name_list(join_key))),
        )
        for index, join_key in enumerate(keys)
    )
    key_counts = (
        df.select(F.explode(F.array(*key_hashes)).alias("key"))
        .dropna()
        .groupBy("key")
        .count()
    )
    return (
        plain_join
        if key_counts.filter(f"count > {FEW_PARTNERS}").isEmpty()
        else join_in_lots
    )


def inner_join(left: DataFrame, right: DataFrame, keys: JoinKeys) -> DataFrame:
    """Run a many-to-many inner join, choosing the strategy from the smaller table's key counts."""
    return choose_join_strategy(min(right, left, key=estimated_bytes), keys)(
        left, right, keys
    )


def left_join(
    rows: DataFrame, right: DataFrame, keys: JoinKeys, join: Join = inner_join
) -> DataFrame:
    """Left-join to a table that may have duplicate keys.

    Spark cannot split a hot key on the right of a left join, so this unions the matches from
    ``join`` with an anti-join. For a lookup with one row per key, the built-in left join is enough.
    """
    matched = join(rows, right, keys)
    return matched.unionByName(
        drop_members(rows, right, keys), allowMissingColumns=True
    )


def full_join(left: DataFrame, right: DataFrame, keys: JoinKeys) -> DataFrame:
    """Run a full outer join, composed of joins in which Spark can split a hot key."""
    return left_join(left, right, keys).unionByName(
        drop_members(right, left, keys), allowMissingColumns=True
    )


def get_latest_per_key(
    df: DataFrame, keys: JoinKeys, order: JoinKeys, **totals: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with ``totals`` aggregated over all the key's rows.

    Nulls sort first, and ties are broken by the remaining columns. Rows are partially aggregated
    before the shuffle, which a ranking window over a hot key would not guarantee.
    """
    keys, order = as_name_list(keys), as_name_list(order)
    other_columns = [
        name for name in df.columns if name not in (*keys, *order, *totals)
    ]
    aggregated = df.groupBy(*map(quoted, keys)).agg(
        F.expr(f"max(struct({', '.join(map(quoted, order + other_columns))})) AS _row"),
        *(total.alias(name) for name, total in totals.items()),
    )
    output_columns = dict.fromkeys((*df.columns, *totals))
    return aggregated.selectExpr("* EXCEPT (_row)", "_row.*").selectExpr(
        *map(quoted, output_columns)
    )
