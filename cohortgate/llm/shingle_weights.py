"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

Texts are read once, in blocks. Each block sends its distinct shingles to the buckets that count
them, so even the most frequent shingle is shuffled only once per block. Buckets return counts only
for shingles that occur in multiple documents. The rest cannot produce a match, so each document
keeps only their total weight.

Shingles are shuffled in packed arrays, at about ten bytes each. If every block wrote to every
bucket, those arrays would shrink to single shingles as the corpus grows. Each sender therefore
writes to at most ``FAN_OUT`` buckets. Larger bucket counts use a multi-hop shuffle in which each
hop resolves one digit of the bucket address. One hop supports 32 GB of text, and two support 256 TB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.llm.arrays import (
    Batches,
    hash_tuples,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    batches_to_rows,
    run_offsets,
    iter_text_chunks,
    to_binary,
    word_hashes,
)
from cohortgate.llm.execution import map_batches, get_shuffle_partitions

# Maximum text per block, unless it is one oversized document. A block has at most 2**16 documents.
BLOCK_BYTES = 2**22
# Amount of text per counting bucket, typically about half a million shingles.
BUCKET_BYTES = 2**22
FAN_OUT = 2**13

# Chunk size for processing long shingle arrays.
_STRETCH = 2**19
# Prime stride that distributes one task's blocks across the buckets.
_BLOCK_STRIDE = 1_000_003
_MESSAGES = (
    "bucket long, shingles binary, counts binary, holders binary, repeats binary, blocks binary,"
    " run_sizes binary, home long, doc_ids binary, masses binary"
)
_PACKED = {"shingles": "<u8", "counts": "<u4", "holders": "<u2", "repeats": "<u4"}


class Postings(NamedTuple):
    """Shingle postings stored as parallel arrays.

    Each posting has a shingle hash (``shingles``), its document frequency (``counts``), the index
    of a document containing it (``holders``), its term frequency in that document (``repeats``)
    and that document's block (``blocks``).
    """

    shingles: np.ndarray
    counts: np.ndarray
    holders: np.ndarray
    repeats: np.ndarray
    blocks: np.ndarray

    @classmethod
    def unpack(cls, messages: list[dict]) -> Postings:
        def decode_column(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(b"".join(message[name] for message in messages), dtype)

        blocks = np.repeat(
            decode_column("blocks", "<i8"), decode_column("run_sizes", "<u4")
        )
        return cls(*map(decode_column, _PACKED, _PACKED.values()), blocks)

    def take(self, indices: np.ndarray | slice) -> Postings:
        return Postings(*(column[indices] for column in self))

    def send(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Group the postings by destination and pack one message per bucket."""
        order = (
            np.argsort(buckets, kind="stable")
            if (np.diff(buckets) < 0).any()
            else slice(None)
        )
        offsets = run_offsets(buckets[order])
        return self.take(order).pack(offsets, buckets[order][offsets[:-1]])

    def pack(
        self, offsets: np.ndarray, buckets: np.ndarray, **home: int | bytes
    ) -> pa.RecordBatch:
        """Serialize the postings into one message per range of ``offsets``."""
        columns = {"bucket": buckets}
        for (name, dtype), column in zip(_PACKED.items(), self):
            columns[name] = to_binary(column.astype(dtype, copy=False), offsets)
        runs = np.union1d(run_offsets(self.blocks), offsets)
        message_offsets = np.searchsorted(runs, offsets)
        columns["blocks"] = to_binary(self.blocks[runs[:-1]], message_offsets)
        columns["run_sizes"] = to_binary(np.diff(runs).astype("<u4"), message_offsets)
        for name, arrow_type in (
            ("home", pa.int64()),
            ("doc_ids", pa.binary()),
            ("masses", pa.binary()),
        ):
            columns[name] = pa.repeat(
                pa.scalar(home.get(name), arrow_type), len(buckets)
            )
        return pa.record_batch(columns)


@dataclass(frozen=True)
class ShuffleNetwork:
    """Multi-hop shuffle topology whose bucket addresses have ``n_hops`` digits in ``base``."""

    base: int
    n_hops: int

    @classmethod
    def of_at_least(cls, n_buckets: int) -> ShuffleNetwork:
        n_hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_buckets)
        return cls(ceil(n_buckets ** (1 / n_hops)), n_hops)

    def counting(self, postings: Postings) -> np.ndarray:
        """Return the bucket that counts each shingle."""
        return ((postings.shingles >> 32) * self.base**self.n_hops >> 32).view(np.int64)

    def home(self, blocks: np.ndarray | int) -> np.ndarray | int:
        """Return each block's home bucket, where it receives its document frequencies."""
        return (
            (blocks >> 32) + (blocks & 0xFFFFFFFF) * _BLOCK_STRIDE
        ) % self.base**self.n_hops

    def next_stop(self, targets: np.ndarray, sender: int, hop: int) -> np.ndarray:
        """Return the next bucket: the target's first ``hop`` digits, then the sender's others."""
        modulus = self.base ** (self.n_hops - hop)
        return (
            targets if modulus == 1 else targets // modulus * modulus + sender % modulus
        )


class DocumentVector(NamedTuple):
    """A document's shared shingles, their weights and the total weight of all its shingles.

    ``rarity`` is the mean IDF of all its shingles. Among near-duplicates, it is lowest for the
    least modified document.
    """

    doc_id: int
    shingles: np.ndarray
    weights: np.ndarray
    total: float
    rarity: float


def sublinear_tf(repeats: np.ndarray) -> np.ndarray:
    return (1 + np.log(repeats, dtype=np.float64)).astype(np.float32)


def smoothed_idf(counts: np.ndarray | int, n_texts: int) -> np.ndarray:
    """Return the smoothed IDF ``1 + log(N / df)`` in base ``N``, from 1 (all texts) to 2 (one).

    With a fixed base, text shared by a large cluster of near-duplicates would lose weight relative
    to their edits as the corpus grows, until the most duplicated texts escaped deduplication.
    """
    return 2 - np.log(counts, dtype=np.float64) / np.log(max(n_texts, 2))


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and the number of shingles in each text.

    A text with fewer than ``n_words`` words, including an empty one, produces a single shingle.
    """
    hashes, offsets = word_hashes(texts)
    hashes = np.insert(hashes, offsets[1:].repeat(n_words), 0)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, n_words)
    for start in range(0, len(windows), 2**15):
        chunk_hashes = hash_tuples(windows[start : start + 2**15].T)
        hashes[start : start + len(chunk_hashes)] = chunk_hashes
    counts = np.maximum(np.diff(offsets) - n_words + 1, 1)
    if len(texts) == 1:
        return hashes[: counts[0]], counts
    return (
        hashes[concat_ranges(offsets[:-1] + n_words * np.arange(len(texts)), counts)],
        counts,
    )


def _build_postings(
    block: int, hashes: np.ndarray, lengths: np.ndarray
) -> Iterator[Postings]:
    """Yield sorted postings, one per shingle-document pair.

    A shingle's first posting carries its document frequency within the block; the rest carry zero.
    """
    if len(lengths) == 1:
        # A single text can be very long, so sort it in place and process it in chunks.
        hashes.sort()
        for chunk in np.split(
            hashes, np.searchsorted(hashes, hashes[_STRETCH::_STRETCH])
        ):
            runs = run_offsets(chunk)
            ones = np.ones(len(runs) - 1, np.int64)
            yield Postings(
                chunk[runs[:-1]], ones, 0 * ones, np.diff(runs), block * ones
            )
        return
    distinct, inverse = np.unique(hashes, return_inverse=True)
    pairs, repeats = np.unique(
        inverse << 16 | offsets_to_row_indices(lengths_to_offsets(lengths)),
        return_counts=True,
    )
    shingle_offsets = run_offsets(pairs >> 16)
    counts = np.zeros(len(pairs), np.uint32)
    counts[shingle_offsets[:-1]] = np.diff(shingle_offsets)
    blocks = np.broadcast_to(block, len(pairs))
    yield Postings(distinct[pairs >> 16], counts, pairs & 0xFFFF, repeats, blocks)


def _emit_block_postings(
    block: int, docs: pa.RecordBatch, n_words: int, network: ShuffleNetwork
) -> Batches:
    """Route each shingle's first posting to its counting bucket and the rest to the home bucket."""
    home = network.home(block)
    tf_sums = np.zeros(len(docs))
    remaining_chunks = []
    for postings in _build_postings(block, *hash_shingles(docs["text"], n_words)):
        tf_sums += np.bincount(
            postings.holders, sublinear_tf(postings.repeats), len(docs)
        )
        remaining_chunks.append(postings.take(np.flatnonzero(postings.counts == 0)))
        first_postings = postings.take(np.flatnonzero(postings.counts))
        yield first_postings.send(
            network.next_stop(network.counting(first_postings), home, 1)
        )
    remaining = Postings(*map(np.concatenate, zip(*remaining_chunks)))
    yield remaining.pack(
        lengths_to_offsets([len(remaining.shingles)]),
        np.array([home]),
        home=block,
        doc_ids=docs["doc_id"].to_numpy().tobytes(),
        masses=tf_sums.tobytes(),
    )


def _read_bucket_messages(
    rows: Iterable[dict],
) -> Iterator[tuple[int, list[dict], Postings]]:
    """Yield each bucket, the messages of blocks whose home it is, and all its other postings."""
    for bucket, group in groupby(rows, itemgetter("bucket")):
        home_messages, routed_messages = [], []
        for message in group:
            (routed_messages if message["home"] is None else home_messages).append(
                message
            )
        postings = Postings.unpack(routed_messages)
        routed_messages.clear()
        yield bucket, home_messages, postings


def _count_shared_postings(postings: Postings) -> Postings:
    """Return the postings of shared shingles with their corpus-wide document frequencies.

    The input must include every block's posting for each shingle it contains.
    """
    _, inverse = np.unique(postings.shingles, return_inverse=True)
    counts = np.minimum(np.bincount(inverse, postings.counts), 2**32 - 1)[inverse]
    return postings._replace(counts=counts).take(np.flatnonzero(counts > 1))


def _route_postings(network: ShuffleNetwork, hop: int, batches: Batches) -> Batches:
    """Forward postings by one hop.

    The first ``n_hops`` hops lead to the counting buckets, and the next ``n_hops`` lead back to
    the home buckets.
    """
    return_hop = hop - network.n_hops
    for bucket, home_messages, postings in _read_bucket_messages(
        batches_to_rows(batches)
    ):
        postings = _count_shared_postings(postings) if return_hop == 1 else postings
        targets = (
            network.home(postings.blocks)
            if return_hop > 0
            else network.counting(postings)
        )
        outgoing = postings.send(
            network.next_stop(targets, bucket, return_hop if return_hop > 0 else hop)
        )
        yield from (
            outgoing,
            pa.RecordBatch.from_pylist(home_messages, outgoing.schema),
        )


def count_block_shingles(texts: DataFrame, n_words: int, n_bytes: int) -> DataFrame:
    """Compute the per-block shingle counts consumed by :func:`compute_tfidf_vectors`.

    ``texts`` must have ``doc_id`` and ``text`` columns, and ``n_bytes`` is its size in bytes.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    network = ShuffleNetwork.of_at_least(
        n_partitions * max(1, -(-n_bytes // (BUCKET_BYTES * n_partitions)))
    )

    def emit_postings(batches: Batches) -> Batches:
        block_counter = count()
        for batch in batches:
            for chunk in iter_text_chunks(
                batch["text"], BLOCK_BYTES, row_bytes=max(BLOCK_BYTES >> 16, 1)
            ):
                block = batch["task"][0].as_py() << 32 | next(block_counter)
                yield from _emit_block_postings(block, batch[chunk], n_words, network)

    def map_and_shuffle(
        rows: DataFrame, map_fn: Callable[[Batches], Batches]
    ) -> DataFrame:
        messages = map_batches(rows, map_fn, _MESSAGES)
        partitioned_df = messages.repartitionById(
            n_partitions, F.expr(f"int(bucket % {n_partitions})")
        )
        return partitioned_df.sortWithinPartitions("bucket")

    # Sort so that a task retried after executor loss produces the same blocks.
    sorted_df = texts.sortWithinPartitions("doc_id", "text")
    messages = map_and_shuffle(
        sorted_df.withColumn("task", F.spark_partition_id()), emit_postings
    )
    for hop in range(2, 2 * network.n_hops + 1):
        messages = map_and_shuffle(messages, partial(_route_postings, network, hop))
    return messages


def compute_tfidf_vectors(
    rows: Iterable[dict], n_texts: int, min_shared: float
) -> Iterator[DocumentVector]:
    """Yield TF-IDF vectors from one partition of the :func:`count_block_shingles` output.

    Documents that share less than ``min_shared`` of their weight with other documents are skipped,
    since that fraction is an upper bound on their similarity to any other document.
    """
    for _, home_messages, postings in _read_bucket_messages(rows):
        for home in home_messages:
            indices = np.flatnonzero(postings.blocks == home["home"])
            block_postings = postings.take(
                indices[np.argsort(postings.shingles[indices], kind="stable")]
            )
            yield from _compute_block_vectors(home, block_postings, n_texts, min_shared)


def _compute_block_vectors(
    home: dict, postings: Postings, n_texts: int, min_shared: float
) -> Iterator[DocumentVector]:
    doc_ids = np.frombuffer(home["doc_ids"], np.int64)
    tf_sums = np.frombuffer(home["masses"])
    if len(doc_ids) > 1:
        remaining = Postings.unpack([home])
        counts = postings.counts[np.searchsorted(postings.shingles, remaining.shingles)]
        postings = Postings(
            *map(np.concatenate, zip(postings, remaining._replace(counts=counts)))
        )
        postings = postings.take(np.argsort(postings.holders, kind="stable"))
    tf = sublinear_tf(postings.repeats)
    weights = (tf * smoothed_idf(postings.counts, n_texts)).astype(np.float32)
    shared_weights = np.bincount(postings.holders, weights, len(doc_ids))
    unshared_tf = tf_sums - np.bincount(postings.holders, tf, len(doc_ids))
    totals = shared_weights + unshared_tf * smoothed_idf(1, n_texts)
    offsets = lengths_to_offsets(np.bincount(postings.holders, minlength=len(doc_ids)))
    for doc in np.flatnonzero(shared_weights >= min_shared * totals):
        doc_slice = slice(offsets[doc], offsets[doc + 1])
        mean_idf = totals[doc] / tf_sums[doc]
        yield DocumentVector(
            doc_ids[doc],
            postings.shingles[doc_slice],
            weights[doc_slice],
            totals[doc],
            mean_idf,
        )
