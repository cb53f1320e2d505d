import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortgate.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_slots,
)
from tests.llm.corpora import (
    BYTE_BPE,
    documents,
    reference_token_ids,
    make_edge_case_rows,
)


def best_fit_decreasing(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], Counter()
    for length, first_rank, n_slots, sequence_id, per_sequence, offset in plan_slots(
        histogram, 24
    ):
        assert first_rank == ranks[length]
        ranks[length] += n_slots
        placements += [
            (
                sequence_id + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for n in range(n_slots)
        ]
    assert ranks == histogram
    assert get_contiguous_fills(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_large_counts():
    histogram = {length: 10**12 // length + length for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 20_000


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(n, "same text") for n in range(300)], []]
)
def test_splitting_and_packing_preserves_all_tokens(spark, rows):
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 0]
        ends = list(range(len(ids), 0, -256))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            content = np.array(ids[start:end], "<u4").tobytes()
            expected[
                doc_id, piece, start, end - start, zlib.crc32(content), content
            ] += 1
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), BYTE_BPE, 256), 256
    )
    actual = packed_df.collect()
    assert Counter(row[:6] for row in actual) == expected
    fills = get_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == best_fit_decreasing([row.length for row in actual], 256)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(3,), (length,)], "length long"), 8)
