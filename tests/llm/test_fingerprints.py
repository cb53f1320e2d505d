from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortgate.llm.arrays import (
    CodePointArray,
    hash_tuples,
    splitmix64,
    generate_seeds,
)
from cohortgate.llm.fingerprints import OrderMinHash, measure_edit_sensitivity
from tests.llm.corpora import documents, sort_by_id, make_edge_case_rows, prose

HIGH_PRECISION_SKETCHER = OrderMinHash(n_hashes=512)


def likeness(text_a, text_b, sketcher=HIGH_PRECISION_SKETCHER):
    a, b = (
        np.frombuffer(sketch, "<u4")
        for sketch in sketcher.sketch(pa.array([text_a, text_b])).to_pylist()
    )
    return (a == b).mean()


def reference_fingerprint(text, sketcher):
    starts = np.arange(len(text) - sketcher.k + 1)
    kmers = CodePointArray(pa.array([text])).span_hasher()(starts, starts + sketcher.k)
    kmer_counts, occurrences = Counter(), []
    for start in starts:
        occurrences.append(kmer_counts[text[start : start + sketcher.k]])
        kmer_counts[text[start : start + sketcher.k]] += 1
    keys = (
        splitmix64(kmers + np.array(occurrences, np.uint64)).astype(np.uint32) | 1
    ).tolist()
    signature = []
    for multiplier in generate_seeds(sketcher.n_hashes, sketcher.k).tolist():
        min_hash_starts = sorted(
            starts, key=lambda pos: keys[pos] * multiplier % 2**32
        )[: sketcher.tuple_size]
        signature.append(hash_tuples(kmers[sorted(min_hash_starts), None])[0] >> 32)
    return np.array(signature, "<u4").tobytes()


@pytest.mark.parametrize(
    "sketcher", [OrderMinHash(), OrderMinHash(k=3, tuple_size=4, n_hashes=9)]
)
def test_sketch_matches_brute_force(sketcher):
    texts = [prose(40, 1), "abcde" * 50, "😀é" * 9 + prose(700, 2)]
    assert sketcher.sketch(pa.array(texts)).to_pylist() == [
        reference_fingerprint(t, sketcher) for t in texts
    ]


def test_similarity_decreases_with_edit_distance():
    text = prose(600, 3)
    edit_positions = Random(0).sample(range(len(text)), 300)
    scores = [
        likeness(
            text,
            "".join(
                "#" if i in edit_positions[:n_edits] else char
                for i, char in enumerate(text)
            ),
        )
        for n_edits in (0, 10, 60, 300)
    ]
    assert scores[0] == 1 and scores[0] > scores[1] > scores[2] > scores[3] > likeness(
        text, prose(600, 4)
    )


def test_similarity_is_sensitive_to_kmer_order_and_multiplicity():
    first, second = prose(400, 5), prose(400, 6)
    assert 0.4 < likeness(first + second, second + first) < 0.6
    assert likeness(first * 2, first * 4) < 0.35


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_edge_case_rows()[:1], make_edge_case_rows()[7:9], []],
)
def test_edit_sensitivity_splices_each_document_with_the_next(spark, rows):
    sorted_rows = sort_by_id(rows)
    sketcher = OrderMinHash()
    expected = Counter()
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        text, next_text = text or "", next_text or ""
        edited = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        fingerprints = sketcher.sketch(pa.array([text, edited])).to_pylist()
        similarities = likeness(text, edited, sketcher), likeness(
            text, next_text, sketcher
        )
        expected[(doc_id, text, edited, *fingerprints, *similarities)] += 1
    assert (
        Counter(map(tuple, measure_edit_sensitivity(documents(spark, rows)).collect()))
        == expected
    )


def test_fingerprint_column_treats_null_as_empty(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "tie"), (4, "tie")])
    sketcher = OrderMinHash()
    actual = dict(docs.select("doc_id", sketcher.fingerprint("text")).collect())
    [expected] = sketcher.sketch(pa.array(["tie"])).to_pylist()
    assert actual[1] == actual[2] != actual[3] == actual[4] == expected
