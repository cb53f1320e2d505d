"""Test that windowing long synthetic texts preserves results and bounds memory usage."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cohortgate.llm import arrays, convnet, fingerprints, shingle_weights, span_tagger
from cohortgate.llm.encoding import DocumentEncoder
from cohortgate.llm.personal_data import find_all_spans
from cohortgate.llm.personal_data_examples import generate_synthetic_examples
from cohortgate.llm.topics import profile_words
from tests.llm.corpora import BYTE_BPE, prose


@pytest.fixture(scope="module")
def kernels():
    lines, spans = zip(*generate_synthetic_examples(500))
    tagger = span_tagger.SpanTagger.train(pa.array(lines), spans, epochs=3)
    keys, offsets = convnet.word_keys(pa.array(lines))
    model = convnet.train(np.split(keys, offsets[1:-1]), np.arange(500) % 2, steps=20)
    encoder = DocumentEncoder(Path(BYTE_BPE).read_text("utf-8"), 0)

    def compute_postings_checksum(texts):
        docs = pa.record_batch({"doc_id": [1], "text": texts[:1]})
        network = shingle_weights.ShuffleNetwork.of_at_least(8)
        postings = (
            batch["shingles"]
            for batch in shingle_weights._emit_block_postings(1, docs, 5, network)
        )
        return (
            sum(
                int(arrays.from_binary(shingles, np.uint64)[0].sum())
                for shingles in postings
            )
            % 2**64
        )

    return {
        "fingerprints": lambda texts: fingerprints.OrderMinHash()
        .sketch(texts)
        .to_pylist(),
        "personal data": lambda texts: find_all_spans(texts, tagger),
        "tokens": lambda texts: encoder.count(texts).tolist(),
        "topics": lambda texts: profile_words(texts).to_pylist(),
        "toxicity": lambda texts: model.score(texts).round(5).tolist(),
        "shingles": compute_postings_checksum,
    }


KERNELS = ["fingerprints", "personal data", "tokens", "topics", "toxicity", "shingles"]


def patch_window_size(monkeypatch, size):
    for module, name in [
        (arrays, "SLICE_BYTES"),
        (fingerprints, "WINDOW_CHARS"),
        (span_tagger, "WINDOW_CHARS"),
    ]:
        monkeypatch.setattr(module, name, size)
    monkeypatch.setattr(convnet, "STRETCH_WORDS", size // 8)
    monkeypatch.setattr(shingle_weights, "_STRETCH", size // 8)


@pytest.mark.parametrize("name", KERNELS)
def test_windowed_results_match_full_text_results(kernels, monkeypatch, name):
    lines = [line for line, _ in generate_synthetic_examples(200, seed=5)]
    texts = pa.array(
        [" ".join(lines * 2), "", "short", "\n".join(lines), "é😀 ab " * 900]
    )
    expected = kernels[name](texts)
    patch_window_size(monkeypatch, 701)
    assert kernels[name](texts) == expected


def test_text_without_spaces_splits_on_character_boundaries_only_when_forced(
    monkeypatch,
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 10)
    texts = pa.array(["漢字" * 4 + " end", ""])
    chunks, offsets = arrays.split_texts(texts)
    assert (chunks.to_pylist(), offsets.tolist()) == (
        ["漢字漢", "字漢字", "漢字 end", ""],
        [0, 3, 4],
    )
    assert arrays.split_texts(texts, force=False)[0] == texts


@pytest.mark.parametrize("name", KERNELS)
def test_peak_memory_growth_per_input_byte_is_bounded(kernels, name):
    rng = np.random.default_rng(0)
    vocabulary = np.array(prose(3000, 1).split())

    def measure_peak_memory(n_words):
        texts = pa.array([" ".join(rng.choice(vocabulary, n_words))])
        tracemalloc.start()
        kernels[name](texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return np.array([peak_bytes, texts.nbytes])

    memory_delta, input_delta = measure_peak_memory(1_600_000) - measure_peak_memory(
        800_000
    )
    assert memory_delta < 8 * input_delta
