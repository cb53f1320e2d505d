"""Compute subtree totals for a tree of any depth by rolling up fixed-height bands.

Exploding each node's values to all its ancestors is quadratic in the depth, and propagating them
one level at a time takes one iteration per level. Instead, the tree is split into bands of
``height`` levels, each attached to a *band root* in the last level of the band above. A node's
values are exploded only to the ancestors in its own band. Values below a band root are propagated
through that root, whose total is computed first. The band roots form a tree ``height`` times
shallower, which is rolled up recursively. No node is replicated more than ``height + 1`` times, and
the number of iterations is the base-``height`` logarithm of the depth.

The tree is represented as *walks* from the root: ``steps`` has the columns ``walk``, ``depth``
(zero-based), ``node`` and ``parent``. Every node must appear in at least one walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortgate.workspace import materialize

BAND_HEIGHT = 32


def with_band_paths(steps: DataFrame, height: int) -> DataFrame:
    """Add each step's ``path`` from the top of its band to its node, and its ``band_root``.

    The first band also includes depth 0 and has no band root.
    """
    band = F.expr(f"greatest(depth - 1, 0) DIV {height}")
    band_window = Window.partitionBy("walk", band).orderBy("depth")
    return steps.select(
        "*",
        F.collect_list("node").over(band_window).alias("path"),
        F.first("parent").over(band_window).alias("band_root"),
    )


def compute_subtree_totals(
    nodes: DataFrame,
    steps: DataFrame,
    value_cols: list[str],
    max_depth: int,
    height: int,
) -> DataFrame:
    """Sum ``value_cols`` over the subtree of each ``node``, including the node itself.

    ``steps`` is the output of :func:`with_band_paths`, with depths up to ``max_depth``. ``nodes``
    has one row per node in ``steps``, with its ``path``, ``band_root`` and value columns.
    """
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    if max_depth > height:
        by_root = nodes.filter("band_root IS NOT NULL").groupBy(
            F.col("band_root").alias("node")
        )
        descendant_totals = _rollup_across_bands(
            by_root.agg(*sum_exprs), steps, value_cols, max_depth, height
        )
        root_totals = nodes.select("node", "path").join(descendant_totals, "node")
        nodes = nodes.select(*root_totals.columns).union(root_totals)
    return (
        nodes.select(F.explode("path").alias("node"), *value_cols)
        .groupBy("node")
        .agg(*sum_exprs)
    )


def _rollup_across_bands(
    band_sums: DataFrame,
    steps: DataFrame,
    value_cols: list[str],
    max_depth: int,
    height: int,
) -> DataFrame:
    """Roll up the per-band sums into a total over all descendants of each band root."""
    root_steps = steps.filter(f"depth > 0 AND depth % {height} = 0").selectExpr(
        "walk", f"depth DIV {height} - 1 AS depth", "node", "band_root AS parent"
    )
    root_steps = materialize(with_band_paths(root_steps, height))
    roots = root_steps.select("node", "path", "band_root").distinct()
    roots = roots.join(band_sums, "node", "left").fillna(0, value_cols)
    return materialize(
        compute_subtree_totals(
            roots, root_steps, value_cols, max_depth // height - 1, height
        )
    )
