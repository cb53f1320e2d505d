"""Connected components, shortest paths and matching on edges between string nodes ``a`` and ``b``.

Identifier graphs are mostly tiny components, with some long chains and a few huge hubs. Small
components are distributed across tasks and solved in memory in one pass, regardless of chain
length. Components with more than ``task_edges`` edges are never loaded into a single task: they
are solved exactly with iterative joins, in a number of iterations logarithmic in the chain length.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.operators import graph_tasks
from cohortgate.operators.joins import drop_members, keep_members, aggregate_by_key
from cohortgate.operators.tablesets import union_by_name
from cohortgate.workspace import (
    discard,
    materialize,
    materialize_counted,
    run_concurrently,
)

cloudpickle.register_pickle_by_value(graph_tasks)

# Maximum number of edges a task holds in memory at once: about 100 MB of Python objects.
TASK_EDGES = 200_000
# Contraction stops when an iteration removes less than this fraction of the edges.
_LEAST_PROGRESS = 0.02


def _symmetrise_edges(edges: DataFrame, *extra_exprs: str) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", *extra_exprs)


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving nodes without a root unchanged."""
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Return ``(node, root)`` for every string or numeric node, with one root per component.

    Each iteration contracts every node into the lowest-hashing of itself and its neighbours, which
    shrinks any graph, including chains, by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). This repeats until the rest fits in one task.
    """
    root_mappings = []
    edges, n_edges = materialize_counted(edges.select("a", "b"))
    while n_edges > task_edges:
        hashed_nodes = [
            f"struct(xxhash64({len(root_mappings)}, {endpoint}) AS draw, {endpoint} AS node)"
            for endpoint in ("node", "neighbour")
        ]
        min_hash_node = F.expr(f"min(least({', '.join(hashed_nodes)})).node AS root")
        root_mappings.append(
            materialize(
                aggregate_by_key(_symmetrise_edges(edges), "node", min_hash_node)
            )
        )
        stale_edges = edges
        contracted = relabel(
            relabel(edges, "a", root_mappings[-1]), "b", root_mappings[-1]
        )
        edges, n_edges = materialize_counted(
            contracted.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        discard(stale_edges)
    roots = edges.coalesce(1).mapInArrow(
        graph_tasks.find_roots, edges.toDF("node", "root").schema
    )
    for mapping in reversed(root_mappings):
        roots = relabel(mapping, "root", roots)
    return roots


def with_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Add each edge's ``component``. Apart from self-loops, ``a`` and ``b`` must be disjoint.

    Every ``a`` is first labelled with one of its neighbours. This resolves most components in one
    join, so only the edges to its other neighbours need a connected components search.
    """
    initial_labels = aggregate_by_key(edges, "a", F.max("b").alias("component"))
    labelled = materialize(edges.join(initial_labels, "a"))
    cross_edges = (
        labelled.filter("b <> component").selectExpr("component AS a", "b").distinct()
    )
    return materialize(
        relabel(labelled, "component", connected_components(cross_edges, task_edges))
    )


def _split_by_component_size(
    edges: DataFrame, task_edges: int, wanted: str = "true"
) -> tuple[DataFrame, DataFrame | None]:
    """Split edges into small and large components, adding the component size as ``n_edges``.

    The second result is ``None`` if there are no large components. Components in which no edge
    satisfies the SQL predicate ``wanted`` are dropped.
    """
    labelled = with_components(edges, task_edges)
    sizes = labelled.groupBy("component").agg(
        F.count("*").alias("n_edges"), F.expr(f"max({wanted}) AS wanted")
    )
    is_large = f"n_edges > {task_edges}"
    sizes, n_large = materialize_counted(
        sizes.filter("wanted").drop("wanted"), is_large
    )
    sized = labelled.join(sizes, "component")
    return sized.filter(f"NOT {is_large}"), (
        materialize(sized.filter(is_large)) if n_large else None
    )


def _nearest(*distance_dfs: DataFrame) -> DataFrame:
    min_distance = F.expr("min(struct(hops, source)) AS best")
    return aggregate_by_key(union_by_name(distance_dfs), "node", min_distance).select(
        "node", "best.*"
    )


def _propagate_distances(distances: DataFrame, steps: DataFrame) -> DataFrame:
    return steps.join(distances, "node").selectExpr(
        "neighbour AS node", "hops + length AS hops", "source"
    )


def _compute_small_component_distances(edges: DataFrame) -> DataFrame:
    return (
        edges.select("component", "a", "b", "length", "hops", "source")
        .repartition("component")
        .sortWithinPartitions("component")
        .mapInArrow(
            graph_tasks.spread_from_sources, "node string, hops int, source bigint"
        )
    )


def _find_contractible_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return an independent set of nodes of degree <= 2, with their edges ``one`` and ``other``."""
    directed_edges = _symmetrise_edges(edges, "length")
    edge = F.struct("neighbour", "length")
    low_degree_nodes = aggregate_by_key(
        directed_edges,
        "node",
        F.count("*").alias("n"),
        F.min(edge).alias("one"),
        F.max(edge).alias("other"),
    ).filter("n <= 2")
    # Select a node only if it ranks first, by degree then hash, among its low-degree neighbours.
    candidates = low_degree_nodes.selectExpr(
        "explode(array(node, one.neighbour, other.neighbour)) AS claimed",
        f"struct(n, xxhash64({seed}, node) AS draw, node, one, other) AS claim",
    )
    best_candidates = aggregate_by_key(
        candidates, "claimed", F.min("claim").alias("claim")
    )
    return best_candidates.filter("claimed = claim.node").select("claim.*")


def _compute_large_component_distances(edges: DataFrame, task_edges: int) -> DataFrame:
    """Contract chains and trees, compute distances on the rest, then restore nodes in reverse order.

    A contracted node propagates its distance to its neighbours and is replaced by a shortcut edge
    between them. Each iteration removes a third of every chain (Miller and Reif, "Parallel tree
    contraction", 1985).
    """
    sources = _symmetrise_edges(edges, "0 AS hops", "source").filter(
        "source IS NOT NULL"
    )
    distances, contractions = _nearest(sources), []
    edges, n_edges = materialize_counted(
        edges.filter("a <> b").selectExpr("a", "b", "1 AS length")
    )
    while n_edges > task_edges:
        stale = edges, distances
        contractible = materialize(_find_contractible_nodes(edges, len(contractions)))
        contractions.append(
            contractible.selectExpr("node", "inline(array_distinct(array(one, other)))")
        )
        for endpoint in ("a", "b"):
            edges = drop_members(
                edges,
                contractible.selectExpr(f"node AS {endpoint}"),
                endpoint,
                unique=True,
            )
        shortcuts = contractible.filter("n = 2").selectExpr(
            "one.neighbour", "other.neighbour", "one.length + other.length"
        )
        shortest_edges = (
            edges.union(shortcuts)
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.min("length").alias("length"))
        )
        propagated = _nearest(
            distances, _propagate_distances(distances, contractions[-1])
        )
        n_before = n_edges
        distances, (edges, n_edges) = run_concurrently(
            edges.sparkSession,
            partial(materialize, propagated),
            partial(materialize_counted, shortest_edges),
        )
        discard(*stale)
        if n_before - n_edges < _LEAST_PROGRESS * n_before:
            break
    if n_edges <= task_edges:
        seeds = keep_members(distances, _symmetrise_edges(edges), "node")
        seeds = seeds.selectExpr(
            "node AS a", "node AS b", "0 AS length", "hops", "source"
        )
        remaining_edges = union_by_name([edges, seeds]).withColumn(
            "component", F.lit("")
        )
        distances = materialize(
            _nearest(distances, _compute_small_component_distances(remaining_edges))
        )
    else:
        distances = _relax_distances(_symmetrise_edges(edges, "length"), distances)
    for removed_edges in reversed(contractions):
        incoming_edges = removed_edges.selectExpr(
            "neighbour AS node", "node AS neighbour", "length"
        )
        stale = distances
        distances = materialize(
            _nearest(distances, _propagate_distances(distances, incoming_edges))
        )
        discard(stale)
    return distances


def _relax_distances(steps: DataFrame, distances: DataFrame) -> DataFrame:
    """Relax edges until no distance improves. The contracted graph is dense, so it converges fast."""
    frontier, n_improved = distances, 1
    while n_improved:
        stale = distances, frontier
        relaxed = materialize(
            _nearest(distances, _propagate_distances(frontier, steps))
        )
        frontier, n_improved = materialize_counted(
            relaxed.join(distances, relaxed.columns, "left_anti")
        )
        distances = relaxed
        discard(*stale)
    return distances


def compute_source_distances(
    edges: DataFrame, task_edges: int = TASK_EDGES
) -> DataFrame:
    """Return ``(node, hops, source)`` for every node reachable from an edge with a ``source``.

    Both endpoints of such an edge are at 0 hops. Ties are broken by the smallest source.
    """
    small, large = _split_by_component_size(
        edges, task_edges, wanted="source IS NOT NULL"
    )
    distances = _compute_small_component_distances(
        small.selectExpr("*", "1 AS length", "0 AS hops")
    )
    return (
        distances
        if large is None
        else distances.union(_compute_large_component_distances(large, task_edges))
    )


def _find_guaranteed_matches(edges: DataFrame) -> DataFrame:
    """Return the locally dominant edges, and every second edge of a chain descending from one.

    An edge with exactly one higher-ranked adjacent edge, its ``parent``, is accepted if and only if
    that edge is rejected. ``agrees`` records whether an edge has the same outcome as its parent.
    Chains are resolved by pointer jumping: each iteration replaces the parent with the grandparent.
    """
    ranked = edges.selectExpr("struct(-weight, a, b, struct(*) AS edge) AS rank")
    endpoints = ranked.selectExpr("explode(array(rank.a, rank.b)) AS node", "rank")
    outranked = endpoints.join(
        aggregate_by_key(endpoints, "node", F.min("rank").alias("best")), "node"
    )
    outranked = materialize(outranked.filter("rank <> best"))
    conflicts = outranked.join(
        aggregate_by_key(outranked, "node", F.min("rank").alias("second")), "node"
    )
    outcomes = (
        union_by_name(
            [
                ranked,
                conflicts.selectExpr("rank", "best", "IF(rank = second, 1, 2) AS n"),
            ]
        )
        .groupBy("rank")
        .agg(F.expr("coalesce(sum(n), 0) AS n"), F.min("best").alias("parent"))
        .filter("n <= 1")
        .selectExpr("rank", "parent", "n = 0 AS agrees")
    )
    while True:
        outcomes, n_unresolved = materialize_counted(outcomes, "parent IS NOT NULL")
        if not n_unresolved:
            return outcomes.filter("agrees").select("rank.edge.*")
        with_grandparent = outcomes.join(
            outcomes.toDF("parent", "grandparent", "parent_agrees"), "parent"
        )
        outcomes = outcomes.filter("parent IS NULL").union(
            with_grandparent.selectExpr("rank", "grandparent", "agrees = parent_agrees")
        )


def greedy_matching(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Return the greedy matching: accept edges in rank order, using each node at most once.

    Edges must be distinct, and are ranked by ``weight`` descending, then ``a``, then ``b``. Large
    components are split by repeatedly removing the guaranteed matches and their adjacent edges.
    """
    columns, accepted = edges.columns, []
    while True:
        small, large = _split_by_component_size(edges, task_edges)
        conflicting_edges = (
            small.filter("n_edges > 1")
            .repartition("component")
            .sortWithinPartitions("component", F.desc("weight"), "a", "b")
        )
        accepted.append(small.filter("n_edges = 1"))
        accepted.append(
            conflicting_edges.mapInArrow(
                graph_tasks.accept_in_order, conflicting_edges.schema
            )
        )
        if large is None:
            return union_by_name(df.select(*columns) for df in accepted)
        large = large.select(*columns)
        guaranteed = _find_guaranteed_matches(large)
        accepted.append(guaranteed)
        edges = materialize(
            drop_members(drop_members(large, guaranteed, "a"), guaranteed, "b")
        )
