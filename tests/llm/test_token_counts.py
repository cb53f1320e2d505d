from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from cohortgate.llm.token_counts import SentencePieceEncoder, count_tokens
from tests.llm.corpora import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    PIECE_BPE,
    WORD_BPE,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    prose,
)

SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(model_file=PIECE_BPE)
# Long character runs have no stable token boundary, so the chunk overlap must grow several times.
CHUNK_BOUNDARY_TEXTS = [
    prose(30, 1) + " " * 1500 + prose(30, 2),
    "=" * 2001,
    "x" + "a" * 700 + " end " + "-" * 333,
    "𝒜😀漢" * 300,
    " ".join(filter(None, EDGE_CASE_TEXTS[:-1])) * 20,
    "y" * 100,
]


def expected_token_counts(rows, path):
    encode = (
        SENTENCEPIECE_TOKENIZER.encode
        if path == PIECE_BPE
        else lambda text: reference_token_ids(text, path)
    )
    return Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("path", [PIECE_BPE, BYTE_BPE, WORD_BPE])
def test_small_chunk_size_matches_unchunked_count(spark, path):
    rows = [
        *make_edge_case_rows()[:-2],
        *enumerate(CHUNK_BOUNDARY_TEXTS),
        (None, CHUNK_BOUNDARY_TEXTS[0]),
    ]
    counts = count_tokens(documents(spark, rows), path, chunk_chars=50, overlap_chars=2)
    assert Counter(map(tuple, counts.collect())) == expected_token_counts(rows, path)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), make_edge_case_rows()[:3], []])
def test_default_chunk_size_matches_unchunked_count(spark, rows):
    counts = count_tokens(documents(spark, rows), PIECE_BPE)
    assert Counter(map(tuple, counts.collect())) == expected_token_counts(
        rows, PIECE_BPE
    )


def test_stable_boundaries_are_independent_of_context():
    encoder = SentencePieceEncoder(Path(PIECE_BPE).read_bytes())
    text = prose(40, 3) + "=" * 80 + prose(9, 4)
    stable_offsets = {
        offset for offset in range(len(text)) if encoder.is_stable(text, offset)
    }
    assert stable_offsets and not any(
        text[offset - 1 : offset + 1] == "==" for offset in stable_offsets
    )
    for context in ("", "x", "   ", "inter", "===="):
        assert stable_offsets <= {
            start - len(context) for start in encoder.starts(context + text + context)
        }
