"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

A text is represented as its k-mers of code points, each tagged with its occurrence number so that
duplicates stay distinct. Each hash function selects the few k-mers with the smallest hashes. These
are sorted by position and hashed as a tuple, so two texts match only if they have the same k-mers
in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName
from cohortgate.llm.arrays import (
    Batches,
    CodePointArray,
    hash_tuples,
    lots,
    splitmix64,
    lengths_to_offsets,
    run_offsets,
    generate_seeds,
    iter_text_chunks,
    to_binary,
)
from cohortgate.llm.execution import (
    compute_id_ranges,
    select_id_and_text,
    map_batches,
    make_text_udf,
)

# Texts longer than this are processed in windows of this size.
WINDOW_CHARS = 2**20

_SHARE_BITS = 3
_VALUE_BYTES = 4
_CELLS_AT_ONCE = 2**17


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints of ``n_hashes`` values, each from ``tuple_size`` k-mers of ``k`` code points."""

    k: int = 10
    tuple_size: int = 2
    n_hashes: int = 64

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the binary fingerprint of a text. Identical texts have identical fingerprints.

        Null is treated as empty, and a text shorter than ``k`` is padded to a single k-mer. Very
        long texts are processed in windows and need about three extra bytes per character.
        """
        return make_text_udf(self.sketch, "binary")(text)

    def likeness(self, fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching hash values.

        It is 1 for identical texts and decreases as the edit distance grows.
        """
        positions = F.lit(list(range(1, self.n_hashes * _VALUE_BYTES, _VALUE_BYTES)))
        matches = F.filter(
            positions,
            lambda pos: F.substring(fingerprint, pos, _VALUE_BYTES)
            == F.substring(other, pos, _VALUE_BYTES),
        )
        return F.size(matches) / self.n_hashes

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for an Arrow array of non-null texts."""
        multipliers = generate_seeds(self.n_hashes, stream=self.k)[:, None]
        lengths = pc.utf8_length(texts)
        tuples = [
            (
                self._choose_in_windows(texts[chunk.start].as_py(), multipliers)[None]
                if lengths[chunk.start].as_py() > WINDOW_CHARS
                else self._choose(texts[chunk], multipliers)
            )
            for chunk in lots(lengths_to_offsets(lengths.to_numpy()), WINDOW_CHARS)
        ]
        values = (hash_tuples(np.concatenate(tuples).swapaxes(0, 1)) >> 32).astype(
            "<u4"
        )
        return to_binary(values, np.arange(len(texts) + 1) * self.n_hashes)

    def _kmers(self, texts: pa.Array) -> list[np.ndarray]:
        code_points = CodePointArray(pc.utf8_rpad(texts, self.k, "\uffff"))
        size = len(code_points.codes)
        offsets = code_points.offsets
        kmers = code_points.span_hasher()(slice(size - self.k), slice(self.k, size))
        return [kmers[start : end - self.k] for start, end in zip(offsets, offsets[1:])]

    def _choose(self, texts: pa.Array, multipliers: np.ndarray) -> np.ndarray:
        """Select the k-mer occurrences with the smallest hashes, in text order.

        The result has shape ``(len(texts), tuple_size, n_hashes)``.
        """
        selected = []
        for kmers in self._kmers(texts):
            positions, occurrences = _rank_kmer_occurrences(kmers)
            min_indices = self._smallest(
                _hash_kmer_occurrences(kmers[positions], occurrences), multipliers
            )
            selected.append(kmers[np.sort(positions[min_indices], axis=0)])
        return np.stack(selected)

    def _choose_in_windows(self, text: str, multipliers: np.ndarray) -> np.ndarray:
        """Like :meth:`_choose` for one long text, keeping only each window's smallest hashes.

        Occurrence numbers need a running count of every k-mer, so the k-mers are hash-partitioned
        into buckets and each pass over the windows counts one bucket.
        """
        candidates = []
        for bucket in range(2**_SHARE_BITS):
            counter = _KmerCounter()
            for start in range(0, len(text) - self.k + 1, WINDOW_CHARS):
                [kmers] = self._kmers(
                    pa.array([text[start : start + WINDOW_CHARS + self.k - 1]])
                )
                bucket_positions = np.flatnonzero(kmers >> (64 - _SHARE_BITS) == bucket)
                positions = bucket_positions[
                    np.argsort(kmers[bucket_positions], kind="stable")
                ]
                if len(positions):
                    keys = _hash_kmer_occurrences(
                        kmers[positions], counter.number(kmers[positions])
                    )
                    min_indices = np.unique(self._smallest(keys, multipliers))
                    candidates.append(
                        (
                            keys[min_indices],
                            start + positions[min_indices],
                            kmers[positions[min_indices]],
                        )
                    )
        keys, positions, kmers = map(np.concatenate, zip(*candidates))
        order = np.argsort(positions)
        return kmers[order][np.sort(self._smallest(keys[order], multipliers), axis=0)]

    def _smallest(self, keys: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the indices of the lowest-hashing keys, with shape ``(tuple_size, n_hashes)``."""
        indices = np.empty((self.tuple_size, self.n_hashes), np.int64)
        step = max(1, _CELLS_AT_ONCE // len(keys))
        for start in range(0, self.n_hashes, step):
            hashes = multipliers[start : start + step] * keys
            for row in indices:
                row[start : start + step] = min_indices = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), min_indices] = 2**32 - 1
        return indices


def _hash_kmer_occurrences(kmers: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    return splitmix64(kmers + occurrences).astype(np.uint32) | 1


def _rank_kmer_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's positions grouped by k-mer, and the zero-based occurrence number of each."""
    indices = np.arange(len(kmers), dtype=np.uint64)
    index_bits = len(kmers).bit_length()
    sorted_keys = np.sort(kmers << index_bits | indices)
    group_offsets = run_offsets(sorted_keys >> index_bits)
    occurrences = indices - np.repeat(group_offsets[:-1], np.diff(group_offsets)).view(
        np.uint64
    )
    return (sorted_keys & (2**index_bits - 1)).view(np.int64), occurrences


class _KmerCounter:
    """Running occurrence counts per k-mer."""

    def __init__(self) -> None:
        self._kmers = np.array([2**64 - 1], np.uint64)
        self._counts = np.zeros(1, np.uint32)

    def number(self, kmers: np.ndarray) -> np.ndarray:
        """Add sorted k-mers to the counts and return how many times each occurred before."""
        offsets = run_offsets(kmers)
        distinct = kmers[offsets[:-1]]
        run_lengths = np.diff(offsets)
        indices = np.searchsorted(self._kmers, distinct)
        is_known = self._kmers[indices] == distinct
        prior_counts = np.repeat(
            self._counts[indices] * is_known - offsets[:-1], run_lengths
        ) + np.arange(len(kmers))
        self._counts[indices[is_known]] += run_lengths[is_known].astype(np.uint32)
        self._kmers = np.insert(self._kmers, indices[~is_known], distinct[~is_known])
        self._counts = np.insert(
            self._counts, indices[~is_known], run_lengths[~is_known]
        )
        return prior_counts.view(np.uint64)


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by id, appending a copy of the next range's first document to each.

    The copy is flagged as ``visitor``. This overlap lets every document read its ``next_text`` from
    its own partition after a single shuffle.
    """
    texts = select_id_and_text(docs)
    id_range, n_ranges = compute_id_ranges(texts)
    window = Window.partitionBy("range").orderBy("visitor", "doc_id", "text")
    return (
        texts.withColumn("place", id_range)
        .withColumn(
            "visitor", F.expr("explode(if(place.lowest, array(0, 1), array(0)))")
        )
        .withColumn("range", F.expr(f"pmod(place.number - visitor, {n_ranges})"))
        .drop("place")
        .repartitionById(n_ranges, "range")
        .withColumn("next_text", F.lead("text", default="").over(window))
    )


def measure_edit_sensitivity(
    docs: DataFrame, sketcher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Measure how well fingerprints distinguish a heavily edited text from an unrelated one.

    The edit replaces the last half of a text, rounded down, with an equally long prefix of the next
    document by ``doc_id``, wrapping around from last to first. Each output row has ``doc_id``,
    ``text``, ``edited``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Null ids sort first, and duplicate ids are ordered by text. A single document is paired with
    itself, empty input gives empty output, and other columns are ignored.
    """

    def add_fingerprints(batches: Batches) -> Batches:
        carryover = []
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ):
            rows = rows.append_column("fingerprint", sketcher.sketch(rows["text"]))
            rows = rows.append_column(
                "edited_fingerprint", sketcher.sketch(rows["edited"])
            )
            rows = pa.concat_batches([*carryover, rows])
            carryover = [rows[-1:]]
            yield rows[:-1].append_column("next_fingerprint", rows["fingerprint"][1:])

    edited_df = (
        _range_partition_by_id(docs)
        .withColumn("size", F.char_length("text"))
        .withColumn(
            "edited",
            F.expr("left(text, size - size DIV 2) || left(next_text, size DIV 2)"),
        )
        .select("visitor", "doc_id", "text", "edited")
    )
    fingerprint_ddl = (
        "fingerprint binary, edited_fingerprint binary, next_fingerprint binary"
    )
    return (
        map_batches(
            edited_df,
            add_fingerprints,
            f"{edited_df.schema.toDDL()}, {fingerprint_ddl}",
        )
        .filter("visitor = 0")
        .withColumn(
            "near_edited", sketcher.likeness("fingerprint", "edited_fingerprint")
        )
        .withColumn("near_next", sketcher.likeness("fingerprint", "next_fingerprint"))
        .drop("visitor", "next_fingerprint")
    )
