import math
from collections import Counter
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cohortgate.llm import shingle_weights
from cohortgate.llm.arrays import splitmix64
from cohortgate.llm.near_duplicates import NearDuplicateDetector
from cohortgate.llm.weighted_minhash import WeightedSampler
from cohortgate.operators.joins import measured
from tests.llm.corpora import documents, make_edge_case_rows, prose, words


def compute_weighted_shingles(texts):
    counts_by_text = {}
    for text in texts:
        tokens = text.lower().split()
        counts_by_text[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
    doc_freq = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    return {
        text: {
            shingle: (1 + math.log(n))
            * (2 - math.log(doc_freq[shingle], max(len(texts), 2)))
            for shingle, n in counts.items()
        }
        for text, counts in counts_by_text.items()
    }


def brute_force_clusters(rows):
    texts = {doc_id: text or "" for doc_id, text in rows if doc_id is not None}
    vectors, clusters = compute_weighted_shingles(set(texts.values())), {
        doc_id: doc_id for doc_id in texts
    }
    totals = {text: sum(vector.values()) for text, vector in vectors.items()}
    for id_a, id_b in combinations(texts, 2):
        a, b = vectors[texts[id_a]], vectors[texts[id_b]]
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        if (
            intersection / (totals[texts[id_a]] + totals[texts[id_b]] - intersection)
            >= 0.8
        ):
            low, high = sorted((clusters[id_a], clusters[id_b]))
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def make_near_duplicate_chains():
    """Return chains of edited copies, with many pairs linked only transitively or just missed."""
    rng, texts = Random(0), []
    for seed, size in enumerate([2, 2, 3, 5, 12, 150]):
        members = [words(rng.randint(70, 160), seed)]
        while len(members) < size:
            variant = list(rng.choice(members))
            for _ in range(rng.randint(0, 3)):
                variant[rng.randrange(len(variant))] = rng.choice(
                    ["changed", "altered"]
                )
            members.append(variant)
        texts += map(" ".join, members)
    texts += [f"{prose(60, 'notice')} {prose(25, 100 + i)}" for i in range(40)]
    texts += [texts[0].upper(), texts[2] * 3, texts[2] * 4]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("tile_shingles", "broadcast_bytes"), [(200_000, 2**26), (2_000, 0)]
)
def test_clusters_match_brute_force(spark, monkeypatch, tile_shingles, broadcast_bytes):
    measured_with_limit = partial(measured, max_bytes=broadcast_bytes)
    monkeypatch.setattr("cohortgate.llm.near_duplicates.measured", measured_with_limit)
    rows = make_near_duplicate_chains()
    clusters_df = NearDuplicateDetector(tile_shingles=tile_shingles).classes(
        documents(spark, rows)
    )
    expected = brute_force_clusters(rows)
    assert {row.doc_id: row.class_id for row in clusters_df.collect()} == expected
    assert 50 < len(set(expected.values())) < 120


@pytest.mark.parametrize(
    "rows",
    [
        [*make_edge_case_rows(), (5000, prose(29_900, "long"))],
        make_edge_case_rows()[:1],
        [],
    ],
)
def test_keeps_one_row_per_cluster(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = NearDuplicateDetector().drop(docs)
    expected_ids = {None, *brute_force_clusters(rows).values()}
    assert deduplicated_df.columns == docs.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        {row for row in docs.collect() if row.doc_id in expected_ids}
    )


def test_keeps_longest_text_for_duplicate_ids(spark):
    docs = documents(
        spark, [(1, "short"), (1, "the longer text"), (1, None), (2, "other")]
    )
    deduplicated_df = NearDuplicateDetector().drop(docs).select("doc_id", "text")
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, "the longer text"),
        (2, "other"),
    ]


@pytest.mark.parametrize("n_bytes", [1, 1000 * 8 * shingle_weights.BUCKET_BYTES])
def test_multi_hop_shuffle_preserves_weights_with_1000x_buckets(
    spark, monkeypatch, n_bytes
):
    monkeypatch.setattr(shingle_weights, "FAN_OUT", 20)
    rows = list(enumerate({text for _, text in make_near_duplicate_chains()}))
    texts = documents(spark, rows).select("doc_id", "text")
    messages = (
        shingle_weights.count_block_shingles(texts, 5, n_bytes).toArrow().to_pylist()
    )
    actual = {
        v.doc_id: v.total
        for v in shingle_weights.compute_tfidf_vectors(messages, len(rows), 0)
    }
    expected = compute_weighted_shingles([text for _, text in rows])
    assert actual == pytest.approx(
        {doc_id: sum(expected[text].values()) for doc_id, text in rows}
    )


@pytest.mark.parametrize("n_buckets", [200, 200_000, 200_000_000])
def test_routing_reaches_target_with_bounded_fan_out(n_buckets):
    network = shingle_weights.ShuffleNetwork.of_at_least(n_buckets)
    rng = np.random.default_rng(0)
    targets = rng.integers(n_buckets, size=500_000)
    assert (
        len(np.unique(network.next_stop(targets, 12_345, 1))) <= shingle_weights.FAN_OUT
    )
    for target in targets[:20]:
        bucket = network.home(77 << 32 | 3)
        for hop in range(network.n_hops):
            bucket = network.next_stop(target, bucket, hop + 1)
        assert bucket == target


@pytest.mark.parametrize("noise", [0.05, 0.4, 2.0])
def test_collision_rate_approximates_weighted_jaccard(noise):
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(1000, 5)
    features = splitmix64(np.arange(1, 301, dtype=np.uint64))
    a = rng.uniform(0.2, 9, 300)
    b = a * np.exp(rng.normal(0, noise, 300))
    collision_rate = (
        sampler.samples(features, a) == sampler.samples(features[:19:-1], b[:19:-1])
    ).mean()
    b[:20] = 0
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02
    )
