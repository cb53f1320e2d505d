"""Executor-side graph algorithms for subgraphs already known to fit in a single task.

Edges connect the nodes ``a`` and ``b``. This module imports nothing from its package, so that it
can be pickled by value and sent to executors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]
Node = str | int

_BATCH_ROWS = 10_000


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(rows: Iterable[tuple], **types: pa.DataType) -> Batches:
    rows = iter(rows)
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=pa.schema(types))


def find_roots(edges: Batches) -> Batches:
    """Run union-find on ``(a, b)`` edges and return ``(node, root)``, one root per component."""
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    node_type = None
    for batch in edges:
        node_type = batch.schema.types[0]
        for a, b in _rows([batch]):
            low, high = sorted((find_root(a), find_root(b)))
            parents[high] = low
    return _to_record_batches(
        ((node, find_root(node)) for node in parents), node=node_type, root=node_type
    )


def _multi_source_dijkstra(edges: Iterable[tuple]) -> Iterator[tuple[str, int, int]]:
    neighbours, heap = defaultdict(list), []
    for _, a, b, length, hops, source in edges:
        neighbours[a].append((b, length))
        neighbours[b].append((a, length))
        if source is not None:
            heap += [(hops, source, a), (hops, source, b)]
    heapify(heap)
    while heap:
        hops, source, node = heappop(heap)
        if node in neighbours:
            yield node, hops, source
            for neighbour, length in neighbours.pop(node):
                heappush(heap, (hops + length, source, neighbour))


def spread_from_sources(edges: Batches) -> Batches:
    """Return ``(node, hops, source)`` with the nearest source of each reachable node.

    Input rows are ``(component, a, b, length, hops, source)`` and must be grouped by component.
    """
    distances = (
        row
        for _, group in groupby(_rows(edges), itemgetter(0))
        for row in _multi_source_dijkstra(group)
    )
    return _to_record_batches(
        distances, node=pa.string(), hops=pa.int32(), source=pa.int64()
    )


def accept_in_order(edges: Batches) -> Batches:
    """Keep each edge whose nodes are both unmatched. Input must be sorted by component and rank."""
    current_component, matched_nodes = None, set()
    for batch in edges:
        mask = []
        for component, a, b in _rows([batch.select(["component", "a", "b"])]):
            if component != current_component:
                current_component = component
                matched_nodes = set()
            mask.append(a not in matched_nodes and b not in matched_nodes)
            if mask[-1]:
                matched_nodes.update((a, b))
        yield batch.filter(pa.array(mask, pa.bool_()))
