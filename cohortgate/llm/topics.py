"""Coarse topic clustering for an unlabelled corpus, using k-means over hashed word counts.

On raw word counts the clusters would just separate languages, so each document vector is centred
on its language mean before it is compared with the topic centroids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import ColumnOrName
from cohortgate.llm.arrays import (
    Batches,
    from_binary,
    offsets_to_row_indices,
    to_binary,
    word_hashes,
)
from cohortgate.llm.execution import make_text_udf

N_TOPICS = 8
N_ITERATIONS = 4
# Hash languages into a fixed number of buckets to bound the model size at any cardinality.
_LANGUAGE_BUCKETS = 1024
_DIMENSIONS = 64


def profile_words(texts: pa.Array) -> pa.StructArray:
    hashes, offsets = word_hashes(texts)
    flat_indices = offsets_to_row_indices(offsets) * _DIMENSIONS + (
        hashes % _DIMENSIONS
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(texts) * _DIMENSIONS).reshape(
        len(texts), -1
    )
    scaled = 255 * np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])
    packed = to_binary(scaled.astype(np.uint8), np.arange(len(texts) + 1) * _DIMENSIONS)
    return pa.StructArray.from_arrays(
        [np.diff(offsets), packed], ["n_words", "profile"]
    )


def word_profile(text: ColumnOrName = "text") -> Column:
    """Return a struct of the full text's ``n_words`` and ``profile``, a quantised unit vector."""
    return make_text_udf(profile_words, "n_words long, profile binary")(text)


def _language_bucket(lang: ColumnOrName) -> Column:
    return F.pmod(F.xxhash64(lang), F.lit(_LANGUAGE_BUCKETS))


def _decode_profiles(profiles: pa.Array) -> np.ndarray:
    return from_binary(profiles, np.uint8)[0].reshape(-1, _DIMENSIONS).astype(np.int64)


@dataclass(frozen=True)
class TopicModel:
    """Mean profiles per language bucket, and topic centroids (``centres``) relative to them.

    Integer arithmetic keeps topic assignments independent of how the rows are partitioned.
    """

    language_means: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        profiles: DataFrame,
        n_topics: int = N_TOPICS,
        n_iterations: int = N_ITERATIONS,
    ) -> TopicModel:
        """Cluster all ``lang``/``profile`` rows, scanning the input once per iteration."""
        bucketed = profiles.select(_language_bucket("lang").alias("slot"), "profile")
        initial_centres = (
            np.arange(_DIMENSIONS) % n_topics == np.arange(n_topics)[:, None]
        )
        model = cls(
            np.zeros((_LANGUAGE_BUCKETS, _DIMENSIONS), np.int64),
            initial_centres.astype(np.int64),
        )
        sums, counts = model._totals(bucketed)
        model = cls(
            sums.sum(axis=1) // np.maximum(counts.sum(axis=1), 1), model.centres
        )
        for _ in range(n_iterations - 1):
            sums, counts = model._totals(bucketed)
            centred_sums = (sums - counts * model.language_means[:, None]).sum(axis=0)
            centres = np.rint(centred_sums / np.maximum(counts.sum(axis=0), 1)).astype(
                np.int64
            )
            model = cls(model.language_means, centres)
        return model

    def topic(self, lang: ColumnOrName, profile: ColumnOrName) -> Column:
        """Return the index of the nearest topic by cosine similarity; the lowest wins ties."""

        @F.arrow_udf("long")
        def assign_topics(buckets: pa.Array, profiles: pa.Array) -> pa.Array:
            return pa.array(
                self._nearest(buckets.to_numpy(), _decode_profiles(profiles))
            )

        return assign_topics(_language_bucket(lang), profile)

    def topic_of_text(self, lang: ColumnOrName, text: ColumnOrName) -> Column:
        """Apply :func:`word_profile` and :meth:`topic` in one Python worker instead of two."""

        def assign_topics(texts: pa.Array, buckets: pa.Array) -> pa.Array:
            vectors = _decode_profiles(profile_words(texts).field("profile"))
            return pa.array(self._nearest(buckets.to_numpy(), vectors))

        return make_text_udf(assign_topics, "long")(text, _language_bucket(lang))

    def _nearest(self, buckets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        norms = np.maximum(np.linalg.norm(self.centres, axis=1), 1)
        return (
            (vectors - self.language_means[buckets]) @ self.centres.T / norms
        ).argmax(axis=1)

    def _totals(self, df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return profile sums and counts, grouped by language bucket and nearest topic."""
        shape = (_LANGUAGE_BUCKETS, len(self.centres), _DIMENSIONS + 1)

        def aggregate_partition(batches: Batches) -> Batches:
            totals = np.zeros(shape, np.int64)
            for batch in batches:
                buckets = batch["slot"].to_numpy()
                vectors = _decode_profiles(batch["profile"])
                vectors_with_count = np.pad(
                    vectors, ((0, 0), (0, 1)), constant_values=1
                )
                np.add.at(
                    totals,
                    (buckets, self._nearest(buckets, vectors)),
                    vectors_with_count,
                )
            flat_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": flat_indices, "total": totals.flat[flat_indices]}
            )

        cell_totals = (
            df.mapInArrow(aggregate_partition, "cell long, total long")
            .groupBy("cell")
            .sum("total")
            .toArrow()
        )
        totals = np.zeros(shape, np.int64)
        totals.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
        return totals[:, :, :-1], totals[:, :, -1:]
