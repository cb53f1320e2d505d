"""Build a prefix trie over conversations to measure the tokens saved by prefix sharing.

Each node is a distinct prefix of turns. Its id is derived from running sums, in two 64-bit lanes,
of hashes of each turn's SHA-256 and position. Unlike a chained hash, a sum can be carried across
range partitions, so even a single very long conversation is distributed over multiple tasks. Texts
are hashed map-side and are shuffled only to break ties in turn order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortgate.llm.band_rollup import (
    BAND_HEIGHT,
    compute_subtree_totals,
    with_band_paths,
)
from cohortgate.llm.execution import map_partition_rows, sanitize_text
from cohortgate.operators.joins import drop_members, keep_members
from cohortgate.operators.ordering import (
    in_ranges,
    with_running_total,
    with_running_totals,
)
from cohortgate.operators.tablesets import union_by_name
from cohortgate.workspace import discard, materialize

# Number of salt buckets (``lot``) for a node's children, to avoid skew in the join to their parent.
_CHILD_BUCKETS = 1024
# A node's conversation ids are grouped into segments spanning 2**_SEGMENT_BITS consecutive ids.
_SEGMENT_BITS = 16
_HASH_LANES = ("first_lane", "second_lane")


def _hash_node_id(depth: Column, lane_sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", depth, *lane_sums)))


def _number_turns(turns: DataFrame, cost: Column) -> DataFrame:
    """Compute each turn's ``digest``, ``cost`` and 1-based ``depth``, in ``place`` order."""
    message = F.struct(
        sanitize_text("role").alias("role"), sanitize_text().alias("text")
    )
    serialized_sql = "concat_ws(':', octet_length(said.role), said.role, said.text)"
    hashed_turns = (
        turns.filter("conv_id IS NOT NULL")
        .select(
            F.struct(F.col("conv_id").cast("long").alias("walk"), "turn").alias("slot"),
            message.alias("said"),
            F.coalesce(cost.cast("long"), F.lit(0)).alias("cost"),
        )
        .withColumn("digest", F.expr(f"unhex(sha2({serialized_sql}, 256))"))
    )
    digests = rows = materialize(hashed_turns.drop("said"))
    sort_keys = ["slot.walk", "slot.turn"]
    duplicate_keys = digests.groupBy("slot").count().filter("count > 1")
    if not duplicate_keys.isEmpty():
        # Identical turns are interchangeable, so the row index can spread them across partitions.
        tied_turns = materialize(keep_members(hashed_turns, duplicate_keys, "slot"))
        tied_turns = tied_turns.withColumn(
            "said", F.struct("said.*", "_metadata.row_index")
        )
        rows = union_by_name(
            [drop_members(digests, duplicate_keys, "slot"), tied_turns]
        )
        sort_keys.append("said")
    range_partitioned = in_ranges(rows, sort_keys).selectExpr(
        "* EXCEPT (slot)", "slot.walk", "monotonically_increasing_id() AS place"
    )
    discard(digests)
    return with_running_total(
        range_partitioned.drop("said"), ["walk"], "place", F.lit(1), "depth"
    )


def _build_trie_paths(
    turns: DataFrame, conv_ids: DataFrame | None, cost: Column
) -> DataFrame:
    """Return each conversation's path from the root: ``depth``, ``node``, ``parent``, ``cost``."""
    numbered_turns = _number_turns(turns, cost)
    depth = F.col("depth")
    lane_hashes = {
        lane: F.xxhash64(F.lit(lane), depth, "digest").cast("decimal(20)")
        for lane in _HASH_LANES
    }
    non_root_steps = with_running_totals(
        numbered_turns, ["walk"], "place", lane_hashes
    ).select(
        "walk",
        "depth",
        _hash_node_id(depth, [F.col(lane) for lane in _HASH_LANES]).alias("node"),
        _hash_node_id(
            depth - 1, [F.col(lane) - lane_hashes[lane] for lane in _HASH_LANES]
        ).alias("parent"),
        "cost",
    )
    all_conv_ids = numbered_turns.select("walk")
    zero = F.lit(0).cast("long")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(
            conv_ids.selectExpr("bigint(conv_id)").dropna()
        )
    root_columns = {
        "depth": zero,
        "node": _hash_node_id(zero, [zero] * len(_HASH_LANES)),
        "cost": zero,
    }
    return union_by_name(
        [non_root_steps, all_conv_ids.distinct().withColumns(root_columns)]
    )


def _aggregate_nodes(steps: DataFrame) -> DataFrame:
    """Return one row per node, with its own metrics and its children's salt buckets (``lots``)."""
    nodes = materialize(
        steps.groupBy("node", "depth", "parent", "path", "band_root").agg(
            F.min("walk").alias("conv_id"),
            F.count("*").alias("n_convs"),
            ((F.count("*") - 1) * F.min("cost")).alias("saved_tokens"),
        )
    )
    salted_nodes = nodes.withColumn(
        "lot", F.pmod(F.hash("node"), F.lit(_CHILD_BUCKETS))
    )
    child_stats = (
        salted_nodes.groupBy("parent", "lot")
        .count()
        .groupBy(F.col("parent").alias("node"))
        .agg(F.sum("count").alias("n_children"), F.collect_list("lot").alias("lots"))
    )
    node_stats = materialize(
        salted_nodes.join(child_stats, "node", "left").fillna(0, ["n_children"])
    )
    discard(nodes)
    return node_stats.withColumn("n_leaves", F.expr("bigint(n_children = 0)"))


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, and ``endings`` mapping each ``conv_id`` to its terminal ``node``.

    A node's *members* are the conversations that have it as a prefix. ``nodes`` contains:

    - ``node`` and ``parent`` (binary ids), and ``depth`` (0 for the root);
    - ``conv_id`` and ``parent_conv_id``, the smallest member id of the node and of its parent;
    - ``n_convs`` (the member count) and ``n_children``;
    - ``n_leaves`` and ``saved_tokens``, summed over the subtree including the node itself. Each
      node saves the cost of its last turn multiplied by ``n_convs - 1``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or
    text is treated as empty, and a duplicate row counts as an additional turn. Rows with a null
    ``conv_id`` and extra columns are ignored. Empty input produces no nodes, not even the root.
    Only the digest and cost of each text are retained, regardless of its length.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        cost: Column | None = None,
        band_height: int = BAND_HEIGHT,
    ) -> PrefixTrie:
        """Build the trie from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

        ``conv_ids`` may list additional conversations, which end at the root if they have no turns.
        ``cost`` is a turn's token count, approximated by default as its text length in code points.
        """
        if band_height < 2:
            raise ValueError("a band needs at least two levels")
        cost = F.char_length(sanitize_text()) if cost is None else cost
        observation = Observation()
        steps = with_band_paths(_build_trie_paths(turns, conv_ids, cost), band_height)
        steps = materialize(
            steps.observe(observation, F.expr("coalesce(max(depth), 0) AS deepest"))
        )
        nodes = _aggregate_nodes(steps)
        rollup_columns = ["n_leaves", "saved_tokens"]
        subtree_totals = compute_subtree_totals(
            nodes, steps, rollup_columns, observation.get["deepest"], band_height
        )
        parents = nodes.selectExpr(
            "node AS parent", "explode(lots) AS lot", "conv_id AS parent_conv_id"
        )
        # Force sort-merge joins: Spark's size estimates ignore explode and could cause a broadcast.
        enriched_nodes = (
            nodes.drop(*rollup_columns)
            .join(parents.hint("merge"), ["parent", "lot"], "left")
            .join(subtree_totals.hint("merge"), "node")
        )
        node_columns = [
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
        ]
        terminal_node = F.max_by("node", "depth").alias("node")
        endings = steps.groupBy(F.col("walk").alias("conv_id")).agg(terminal_node)
        return cls(enriched_nodes.select(*node_columns, *rollup_columns), endings)

    def ending_digests(self) -> DataFrame:
        """Return ``ends_sha256``, a digest of the conversation ids ending at each terminal ``node``.

        The ids are sorted ascending and comma-separated. A node may have a very large number of
        them, so they are sorted and serialized in parallel segments. Only the hashing is
        sequential: it streams through a node's segments in order, holding one in memory at a time.
        """
        segments = (
            self.endings.groupBy(
                "node", F.shiftright("conv_id", _SEGMENT_BITS).alias("stretch")
            )
            .agg(
                F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
            )
            .repartition("node")
            .sortWithinPartitions("node", "stretch")
        )
        return map_partition_rows(
            segments, _hash_segments, "node binary, ends_sha256 string"
        )


def _hash_segments(rows: Iterator[dict]) -> Iterator[tuple[bytes, str]]:
    for node, segments in groupby(rows, itemgetter("node")):
        digest = hashlib.sha256(next(segments)["ids"].encode())
        for segment in segments:
            digest.update(f",{segment['ids']}".encode())
        yield node, digest.hexdigest()
