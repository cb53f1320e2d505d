"""Best-fit packing of documents into training sequences, planned from a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on counts (Krell et al.,
"Efficient sequence packing", 2021). The plan's size depends only on the sequence length. Each
piece is then assigned a slot based on its length and its rank among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.llm.arrays import (
    Batches,
    compute_checksums,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_text_chunks,
    to_binary,
)
from cohortgate.llm.encoding import MAX_CHUNK_BYTES, broadcast_encoder
from cohortgate.llm.execution import select_id_and_text, map_batches
from cohortgate.operators.ordering import in_ranges, with_running_total
from cohortgate.workspace import materialize

SEQUENCE_TOKENS = 2048


class SlotRange(NamedTuple):
    """A range of slots for pieces of one ``length``, with ranks starting at ``first_rank``.

    Each sequence from ``first_sequence`` onward holds ``per_sequence`` of these pieces, starting at
    ``first_offset``.
    """

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on ``{length: count}``, filling runs of identical sequences in bulk.

    Each length adds at most two runs, so ``capacity`` bounds the plan size regardless of counts.
    """
    plan, open_runs, n_sequences = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = bisect_left(open_runs, (length,))
            if best_fit == len(open_runs):
                n_new = -(-(count - rank) // (capacity // length))
                open_runs.append((capacity, n_sequences, n_new))
                n_sequences += n_new
            free_space, first_sequence, run_size = open_runs.pop(best_fit)
            per_sequence = min(free_space // length, count - rank)
            n_filled = min(run_size, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(
                open_runs,
                (free_space - per_sequence * length, first_sequence, n_filled),
            )
            if n_filled < run_size:
                insort(
                    open_runs,
                    (free_space, first_sequence + n_filled, run_size - n_filled),
                )
            rank += n_filled * per_sequence
    return plan


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize into ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    Only documents longer than ``capacity`` are split: the remainder comes first, then full-length
    pieces. A null or empty text yields one piece containing only ``end_id``. All rows are
    processed, including those with a null or duplicate id. ``ids`` are little-endian uint32.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], MAX_CHUNK_BYTES):
                ids, offsets = encoder().encode(batch["text"][chunk])
                piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
                doc_indices = offsets_to_row_indices(piece_offsets)
                piece_indices = np.arange(len(doc_indices))
                ends = (
                    offsets[doc_indices + 1]
                    - (piece_offsets[doc_indices + 1] - 1 - piece_indices) * capacity
                )
                bounds = np.append(0, ends)
                columns = {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "piece": (piece_indices - piece_offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "start": bounds[:-1] - offsets[doc_indices],
                    "length": np.diff(bounds),
                    "ids_crc32": compute_checksums(ids, bounds),
                }
                if with_ids:
                    columns["ids"] = to_binary(ids, bounds)
                yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_batches(
        select_id_and_text(docs), tokenize_batches, schema + ", ids binary" * with_ids
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each piece's zero-based ``sequence_id`` and its ``offset`` in that sequence.

    Every row must have a ``length`` between 1 and ``capacity``. Pieces of equal length are ranked
    by row hash, which randomizes document order and spreads a frequent length over many tasks to
    avoid skew. Identical rows get consecutive ranks, and empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = F.struct("*")
    sort_key = F.struct(
        F.xxhash64(row).alias("draw"), F.monotonically_increasing_id().alias("tie")
    )
    keyed_pieces = materialize(
        pieces.select("length", sort_key.alias("order"), row.alias("row"))
    )
    histogram = dict(
        keyed_pieces.groupBy(F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    )
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slots = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(slots.T), names=SlotRange._fields)
    )
    keys = in_ranges(keyed_pieces.select("length", "order"), ["length", "order"])
    assignments = (
        with_running_total(keys, ["length"], "order", F.lit(1), "place")
        .join(F.broadcast(plan), "length")
        .withColumn("slot", F.expr("place - 1 - first_rank"))
        .filter("slot >= 0 AND slot < n_slots")
        .selectExpr(
            "order",
            "first_sequence + slot DIV per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )
    return keyed_pieces.join(assignments, "order").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, with ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
