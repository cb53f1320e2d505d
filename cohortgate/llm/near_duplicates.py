"""Clusters near-duplicate documents using weighted MinHash over TF-IDF word shingles.

Exact duplicates are collapsed first. The remaining texts are MinHashed into LSH buckets, and a
candidate pair is linked if its exact weighted Jaccard similarity reaches the threshold. Candidate
pairs are never materialized:

1. Each bucket's most central member is its leader, and every member is compared with the leader.
2. Members that end up outside their leader's cluster are compared with its other members.

Every candidate pair is therefore either compared or already in the same cluster. Comparisons run in
tiles of bounded size, and a tile emits at most one edge for each cluster that it merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortgate.functions.columns import quoted
from cohortgate.llm.arrays import hash_tuples, lengths_to_offsets
from cohortgate.llm.execution import (
    select_id_and_text,
    map_partition_rows,
    releasing_shuffles,
    get_shuffle_partitions,
)
from cohortgate.llm.shingle_weights import count_block_shingles, compute_tfidf_vectors
from cohortgate.llm.weighted_minhash import WeightedSampler
from cohortgate.operators.graph import connected_components, relabel
from cohortgate.operators.joins import measured, aggregate_by_key, hide_partitioning
from cohortgate.workspace import materialize, materialize_counted

# Minimum size, in shingles, that a document counts for when sizing tiles.
_MIN_SIZE = 128
# Below this size, populating a tile costs more than running its comparisons.
_MIN_TILE_SIZE = 10_000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds texts whose ``n_words``-word shingles have a similarity of at least ``threshold``.

    With the default bands, LSH misses a pair at the threshold with probability 1 in 20,000.
    ``tile_shingles`` bounds how much data a task holds at once and does not affect the result.

    Text is lowercased and split on whitespace. A text with fewer than ``n_words`` words is a single
    shingle, so null, empty and blank texts form one cluster. Rows with the same ``doc_id`` count as
    one document, rows with a null id are ignored, and other columns are not read. Very long texts
    are processed in chunks and need about 20 bytes of memory per word, plus 100 bytes per shingle
    shared with another text.
    """

    n_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5
    tile_shingles: int = 200_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``class_id`` (the smallest id in the cluster) and ``n_rows`` per ``doc_id``."""
        texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
        texts = texts.withColumn("digest", F.sha2("text", 256))
        with releasing_shuffles(docs.sparkSession):
            digests = materialize(
                texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
            )
            digest_groups = materialize(
                digests.groupBy("digest").agg(
                    F.min("doc_id").alias("original"),
                    F.count("*").alias("n"),
                    F.max("size").alias("size"),
                )
            )
            n_texts, n_bytes = digest_groups.agg(F.count("*"), F.sum("size")).first()
            duplicate_digests = measured(
                digest_groups.filter("n > 1").select("digest", "original")
            )
            unique_texts = texts.join(duplicate_digests, "digest", "left_anti")
            representatives = hide_partitioning(
                texts.join(duplicate_digests, "digest")
            ).dropDuplicates(["digest"])
            distinct_texts = unique_texts.select("doc_id", "text").union(
                representatives.select("original", "text")
            )
            components = self._link(self._sign(distinct_texts, n_texts, n_bytes or 0))
        min_ids = components.join(
            aggregate_by_key(components, "root", F.min("node").alias("least")), "root"
        )
        exact_clusters = digests.join(duplicate_digests, "digest", "left").selectExpr(
            "doc_id", "coalesce(original, doc_id) AS class_id"
        )
        return (
            relabel(exact_clusters, "class_id", min_ids.select("node", "least"))
            .groupBy("doc_id")
            .agg(F.min("class_id").alias("class_id"), F.count("*").alias("n_rows"))
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate, keeping the row with the smallest id per cluster and all null-id rows.

        If several rows share that id, the one with the longest text is kept, with ties broken
        deterministically.
        """
        duplicates = materialize(
            self.classes(docs).filter("doc_id <> class_id OR n_rows > 1")
        )
        deduplicated = docs.join(
            measured(duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        repeated_ids = duplicates.filter("doc_id = class_id")
        if not repeated_ids.isEmpty():
            row = F.struct(*map(quoted, deduplicated.columns))
            longest_row = F.max_by(
                row, F.struct(F.length("text"), F.xxhash64(F.to_json(row)))
            )
            rows_by_id = docs.join(repeated_ids, "doc_id", "left_semi").groupBy(
                "doc_id"
            )
            deduplicated = deduplicated.union(
                rows_by_id.agg(longest_row.alias("row")).select("row.*")
            )
        return deduplicated.select(*map(quoted, docs.columns))

    def _sign(self, texts: DataFrame, n_texts: int, n_bytes: int) -> DataFrame:
        """Compute weighted shingles and LSH band keys for texts that could have a duplicate."""
        sampler = WeightedSampler(self.n_bands, self.band_size)
        threshold = self.threshold

        def compute_signatures(rows: Iterator[dict]) -> Iterator[tuple]:
            for doc_id, shingles, weights, total, rarity in compute_tfidf_vectors(
                rows, n_texts, threshold
            ):
                vector_fields = (
                    shingles.tobytes(),
                    weights.tobytes(),
                    max(len(shingles), _MIN_SIZE),
                )
                # Shingles unique to this document are sampled as one document-specific feature.
                if (unique_weight := total - weights.sum(dtype=np.float64)) > 0:
                    unique_feature = hash_tuples([np.array([doc_id]).view(np.uint64)])
                    shingles = np.append(shingles, unique_feature)
                    weights = np.append(weights, unique_weight)
                yield doc_id, *vector_fields, total, rarity, sampler.bands(
                    shingles, weights
                )

        schema = (
            "doc_id long, shingles binary, weights binary, size long, total double, rarity double,"
            " bands array<long>"
        )
        return materialize(
            map_partition_rows(
                count_block_shingles(texts, self.n_words, n_bytes),
                compute_signatures,
                schema,
                256,
            )
        )

    def _link(self, vectors: DataFrame) -> DataFrame:
        """Return connected components as ``(node, root)`` for every text with a near-duplicate."""
        banded = vectors.select(
            F.explode("bands").alias("band"), "doc_id", "rarity", "size"
        )
        leader_expr = F.expr("min(struct(rarity, doc_id)).doc_id AS leader")
        leaders = aggregate_by_key(
            banded, "band", leader_expr, F.count("*").alias("n")
        ).filter("n > 1")
        members = (
            banded.join(leaders, "band").select("leader", "doc_id", "size").distinct()
        )
        members = materialize(members).withColumn("label", F.col("doc_id"))
        with_leader_probes = members.withColumn("probe", F.expr("doc_id = leader"))
        edges = materialize(self._verify(with_leader_probes, vectors))
        components = materialize(connected_components(edges))

        labeled = members.withColumn("led_by", F.col("leader"))
        labeled = relabel(relabel(labeled, "label", components), "led_by", components)
        non_leaders = labeled.filter("doc_id <> leader").withColumn(
            "probe", F.expr("label <> led_by")
        )
        extra_edges, n_extra_edges = materialize_counted(
            self._verify(materialize(non_leaders), vectors)
        )
        return (
            materialize(connected_components(edges.union(extra_edges)))
            if n_extra_edges
            else components
        )

    def _grids(self, members: DataFrame) -> DataFrame:
        """Compute each leader's tile grid dimensions, with tiles small enough to use every task."""
        group_sizes = aggregate_by_key(
            members,
            "leader",
            F.expr("double(sum(if(probe, size, 0))) AS probes"),
            F.expr("double(sum(size)) AS targets"),
            F.count("*").alias("n"),
        ).filter("probes > 0 AND n > 1")
        total_cost = group_sizes.agg(F.expr("sum(probes * targets)")).first()[0] or 0
        balanced_size = int(
            (total_cost / get_shuffle_partitions(members.sparkSession)) ** 0.5
        )
        tile_size = min(max(balanced_size, _MIN_TILE_SIZE), self.tile_shingles)
        return group_sizes.selectExpr(
            "leader",
            f"ceil(probes / {tile_size}) AS height",
            f"ceil(targets / {tile_size}) AS width",
        )

    def _verify(self, members: DataFrame, vectors: DataFrame) -> DataFrame:
        """Compare each ``probe`` with its leader's members and return label edges ``(a, b)``."""
        tiles = (
            hide_partitioning(members.join(self._grids(members), "leader"))
            .selectExpr(
                "*",
                "pmod(xxhash64(doc_id), height) AS y",
                "pmod(xxhash64(doc_id), width) AS x",
            )
            .selectExpr(
                "*",
                """explode(array_union(
                    sequence(x, height * width - 1, width),
                    if(probe, sequence(y * width, (y + 1) * width - 1), array())
                )) AS tile""",
            )
            .selectExpr(
                "leader",
                "tile",
                "doc_id",
                "label",
                "probe AND tile DIV width = y AS probe",
                "tile % width = x AS target",
            )
        )
        tile_vectors = (
            tiles.hint("shuffle_hash")
            .join(vectors.select("doc_id", "shingles", "weights", "total"), "doc_id")
            .repartition(get_shuffle_partitions(members.sparkSession), "leader", "tile")
            .sortWithinPartitions("leader", "tile")
        )
        return map_partition_rows(
            tile_vectors,
            partial(_link_tiles, threshold=self.threshold),
            "a long, b long",
        )


def _link_tiles(rows: Iterator[dict], threshold: float) -> Iterator[tuple[int, int]]:
    for _, tile in groupby(rows, itemgetter("leader", "tile")):
        yield from _link_tile(list(tile), threshold)


def _link_tile(docs: list[dict], threshold: float) -> Iterator[tuple[int, int]]:
    """Compare each probe with the targets outside its cluster, merging clusters as they match."""
    labels, totals, is_probe, is_target = (
        np.array([doc[name] for doc in docs])
        for name in ("label", "total", "probe", "target")
    )
    shingles = np.frombuffer(b"".join(doc["shingles"] for doc in docs), np.uint64)
    weights = np.frombuffer(
        b"".join(doc["weights"] for doc in docs), np.float32
    ).astype(np.float64)
    offsets = lengths_to_offsets([len(doc["weights"]) // 4 for doc in docs])
    vocabulary, vocab_indices = np.unique(shingles, return_inverse=True)
    dense_probe = np.zeros(len(vocabulary))
    for probe in np.flatnonzero(is_probe):
        is_candidate = is_target & (labels != labels[probe])
        if not is_candidate.any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        dense_probe[vocab_indices[probe_slice]] = weights[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(dense_probe.take(vocab_indices), weights), offsets[:-1]
        )
        dense_probe[vocab_indices[probe_slice]] = 0
        matched_labels = np.unique(
            labels[
                is_candidate
                & (intersection / (totals[probe] + totals - intersection) >= threshold)
            ]
        )
        yield from ((labels[probe], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[probe]
