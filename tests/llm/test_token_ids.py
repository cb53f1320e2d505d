import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortgate.llm.encoding import DocumentEncoder
from cohortgate.llm.grammar import compress
from cohortgate.llm.token_shards import (
    read_documents,
    read_token_range,
    write_token_shards,
)
from tests.llm.corpora import (
    BYTE_BPE,
    WORD_BPE,
    documents,
    sort_by_id,
    reference_token_ids,
    make_edge_case_rows,
    prose,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!aZé×1漢😀\u0085  \x1c",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def forgetful_encoder(request):
    return request.param, DocumentEncoder(
        Path(request.param).read_text("utf-8"), 0, memo_bytes=2000
    )


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_encoder_matches_reference_tokenizer(forgetful_encoder, texts):
    path, encoder = forgetful_encoder
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [[*reference_token_ids(text, path), 0] for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 40))),
    st.data(),
)
def test_grammar_decodes_any_range_losslessly(runs, data):
    ids = np.array(
        [value for run, repeats in runs for value in run * repeats] + [50_000], "<u4"
    )
    grammar = compress(ids, min_count=data.draw(st.integers(2, 5)))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_more_frequent_overlapping_pair_is_merged_first():
    ids = np.array(
        [value for separator in range(10, 18) for value in (1, 2, 3, separator)]
        + [2, 3],
        "<u4",
    )
    grammar = compress(ids)
    assert grammar.terminals[grammar.rules[0]].tolist() == [2, 3]
    assert grammar.lengths.tolist() == [2, 3]


def reference_re_pair(symbols, min_count):
    """Run Re-Pair one pair at a time; return the rule expansions and the remaining symbols."""
    symbols, rules = [(symbol,) for symbol in symbols], []
    while (most_frequent := Counter(zip(symbols, symbols[1:])).most_common(1)[0])[
        1
    ] >= min_count:
        rules.append(most_frequent[0][0] + most_frequent[0][1])
        merged = []
        for symbol in symbols:
            merged += [
                (
                    merged.pop() + symbol
                    if (*merged[-1:], symbol) == most_frequent[0]
                    else symbol
                )
            ]
        symbols = merged
    return rules, symbols


def test_grammar_size_is_close_to_reference_re_pair():
    rng = np.random.default_rng(0)
    phrases = [reference_token_ids(f" {prose(3, seed)}.") for seed in range(40)]
    ids = np.concatenate([phrases[n] for n in rng.zipf(1.3, 600) % 40]).astype("<u4")
    grammar, (rules, symbols) = compress(ids), reference_re_pair(ids.tolist(), 5)
    assert max(Counter(zip(grammar.symbols, grammar.symbols[1:])).values()) < 2 * 5
    size = len(grammar.symbols) + 2 * len(grammar.rules)
    assert size == pytest.approx(len(symbols) + 2 * len(rules), rel=0.1)


def test_retry_completes_write_interrupted_before_indexing(
    spark, tmp_path, monkeypatch
):
    args = documents(spark, [(1, "one"), (2, "two")]), str(tmp_path), BYTE_BPE
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("cohortgate.llm.token_shards.in_ranges", None)
        write_token_shards(*args)
    write_token_shards(*args)
    assert sorted(
        row[:3] for row in read_documents(spark, str(tmp_path)).collect()
    ) == [
        (1, 0, 2),
        (2, 2, 2),
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(*args)


def test_repetitive_input_compresses_to_few_symbols():
    passage = np.random.default_rng(0).permutation(40_000)
    assert len(compress(np.zeros(100_000, "<u4")).symbols) < 30
    grammar = compress(np.tile(passage, 6))
    assert len(grammar.symbols) < 60 and grammar.symbols.itemsize == 4
    assert grammar.extract(39_990, 40_010).tolist() == [*passage[-10:], *passage[:10]]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_shards_round_trip_in_doc_id_order(spark, tmp_path, rows):
    write_token_shards(
        documents(spark, rows), str(tmp_path), BYTE_BPE, shard_tokens=500
    )
    stream, expected = b"", Counter()
    for doc_id, text in sort_by_id(rows):
        ids = np.array([*reference_token_ids(text), 0], "<u4").tobytes()
        expected[doc_id, len(stream) // 4, len(ids) // 4, zlib.crc32(ids), ids] += 1
        stream += ids
    assert (
        Counter(map(tuple, read_documents(spark, str(tmp_path)).collect())) == expected
    )
    for start, stop in [(3, 9000), (20_001, 20_002), (5, 5)]:
        parts = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert b"".join(part.ids for part in parts) == stream[4 * start : 4 * stop]
